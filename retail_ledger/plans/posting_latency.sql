-- Days from business date to an accepted delivery or return, per store and month.
WITH r AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_json
  FROM erp_replies WHERE doc_kind IN ('DeliveryNotes', 'Returns')
),
v AS (
  SELECT *,
    CASE WHEN is_json THEN TRY_CAST(json_extract_string(body, '$.DocNum') AS BIGINT) END AS num,
    CASE WHEN is_json THEN TRY_CAST(json_extract_string(body, '$.DocEntry') AS BIGINT) END AS entry,
    row_number() OVER (PARTITION BY doc_key ORDER BY attempt DESC, received_at DESC, reply_id DESC) AS rn
  FROM r
),
posted AS (
  SELECT doc_key AS txn_key, CAST(received_at AS DATE) AS posted_day FROM v
  WHERE rn = 1 AND http_status BETWEEN 200 AND 299 AND num IS NOT NULL AND entry IS NOT NULL
),
txns AS (
  SELECT txn_key, arg_min(store, (line_no, business_date, store)) AS store,
    min(CAST(business_date AS DATE)) AS business_day
  FROM store_sales GROUP BY txn_key
),
x AS (SELECT t.store, t.business_day, CAST(p.posted_day - t.business_day AS INTEGER) AS days
      FROM txns t JOIN posted p USING (txn_key))
SELECT store, strftime(business_day, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS transactions,
  avg(days) AS avg_days, max(days) AS max_days
FROM x GROUP BY 1, 2
