-- Invoice keys whose latest incoming-payment reply was accepted.
WITH replies AS (
  SELECT *,
    CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(json_extract_string(body, '$.DocNum') AS BIGINT) END AS num,
    CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(json_extract_string(body, '$.DocEntry') AS BIGINT) END AS entry,
    CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN json_extract_string(body, '$.error.message.value') END AS msg
  FROM erp_replies
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY attempt DESC, received_at DESC, reply_id DESC) AS rn
  FROM replies WHERE doc_kind = 'IncomingPayments'
),
acc AS (
  SELECT split_part(doc_key, '|', 1) AS card_code, TRY_CAST(split_part(doc_key, '|', 2) AS DATE) AS doc_date,
    split_part(doc_key, '|', 3) AS trans_type, num AS payment_num
  FROM latest WHERE rn = 1 AND http_status BETWEEN 200 AND 299 AND num IS NOT NULL
)
SELECT a.card_code, a.doc_date, a.trans_type, a.payment_num FROM acc a
WHERE EXISTS (SELECT 1 FROM daily_invoices i
              WHERE i.card_code = a.card_code AND i.doc_date = a.doc_date AND i.trans_type = a.trans_type)
