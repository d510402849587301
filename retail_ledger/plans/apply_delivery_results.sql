-- Latest delivery or return reply per transaction, applied to every sales line of it.
WITH r AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_json FROM erp_replies
  WHERE doc_kind IN ('DeliveryNotes', 'Returns')
),
v AS (
  SELECT *,
    CASE WHEN is_json THEN TRY_CAST(json_extract_string(body, '$.DocNum') AS BIGINT) END AS num,
    CASE WHEN is_json THEN TRY_CAST(json_extract_string(body, '$.DocEntry') AS BIGINT) END AS entry,
    row_number() OVER (PARTITION BY doc_key ORDER BY attempt DESC, received_at DESC, reply_id DESC) AS rn
  FROM r
),
latest AS (
  SELECT doc_key, coalesce(http_status BETWEEN 200 AND 299 AND num IS NOT NULL AND entry IS NOT NULL, false) AS ok,
    num, entry
  FROM v WHERE rn = 1
)
SELECT s.txn_key, s.line_no,
  CASE WHEN l.ok THEN l.num ELSE CAST(-1 AS BIGINT) END AS doc_num,
  CASE WHEN l.ok THEN l.entry ELSE s.doc_entry END AS doc_entry
FROM store_sales s JOIN latest l ON l.doc_key = s.txn_key
