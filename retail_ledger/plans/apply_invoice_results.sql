-- Invoice keys changed by replies to invoices and credit notes.
WITH replies AS (
  SELECT *,
    CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(json_extract_string(body, '$.DocNum') AS BIGINT) END AS num,
    CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(json_extract_string(body, '$.DocEntry') AS BIGINT) END AS entry,
    CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN json_extract_string(body, '$.error.message.value') END AS msg
  FROM erp_replies
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY doc_kind, doc_key ORDER BY attempt DESC, received_at DESC, reply_id DESC) AS rn
  FROM replies WHERE doc_kind IN ('Invoices', 'CreditNotes')
),
l AS (
  SELECT doc_kind, split_part(doc_key, '|', 1) AS card_code, TRY_CAST(split_part(doc_key, '|', 2) AS DATE) AS doc_date,
    split_part(doc_key, '|', 3) AS trans_type,
    coalesce(http_status BETWEEN 200 AND 299 AND num IS NOT NULL AND entry IS NOT NULL, false) AS ok,
    num, entry, coalesce(msg, body) AS err
  FROM latest WHERE rn = 1
),
eff AS (
  SELECT *, row_number() OVER (PARTITION BY card_code, doc_date, trans_type
    ORDER BY CASE WHEN ok THEN 0 WHEN doc_kind = 'Invoices' THEN 1 ELSE 2 END) AS rn
  FROM l WHERE NOT (ok AND doc_kind = 'CreditNotes')
)
SELECT e.card_code, e.doc_date, e.trans_type,
  CASE WHEN e.ok THEN e.num ELSE CAST(-1 AS BIGINT) END AS invoice_num,
  CASE WHEN e.ok THEN e.entry ELSE i.invoice_entry END AS invoice_entry,
  CASE WHEN NOT e.ok THEN e.err END AS message
FROM eff e LEFT JOIN daily_invoices i
  ON i.card_code = e.card_code AND i.doc_date = e.doc_date AND i.trans_type = e.trans_type
WHERE e.rn = 1 AND (e.ok OR NOT coalesce(i.invoice_num > 0, false))
