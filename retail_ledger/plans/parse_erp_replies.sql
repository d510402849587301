-- ERP create replies decoded into success or failure.
WITH r AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_json FROM erp_replies
),
v AS (
  SELECT *,
    CASE WHEN is_json THEN TRY_CAST(json_extract_string(body, '$.DocNum') AS BIGINT) END AS num,
    CASE WHEN is_json THEN TRY_CAST(json_extract_string(body, '$.DocEntry') AS BIGINT) END AS entry,
    CASE WHEN is_json THEN json_extract_string(body, '$.error.message.value') END AS msg
  FROM r
)
SELECT reply_id, doc_kind, doc_key, attempt,
  coalesce(http_status BETWEEN 200 AND 299 AND num IS NOT NULL AND entry IS NOT NULL, false) AS ok,
  CASE WHEN http_status BETWEEN 200 AND 299 AND num IS NOT NULL AND entry IS NOT NULL THEN num END AS doc_num,
  CASE WHEN http_status BETWEEN 200 AND 299 AND num IS NOT NULL AND entry IS NOT NULL THEN entry END AS doc_entry,
  CASE WHEN http_status BETWEEN 200 AND 299 AND num IS NOT NULL AND entry IS NOT NULL THEN NULL
       ELSE coalesce(msg, body) END AS error
FROM v
