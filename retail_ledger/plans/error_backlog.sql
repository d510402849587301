-- Open delivery errors by kind, store and age bucket at the run time.
WITH e AS (
  SELECT *,
    CASE WHEN regexp_matches(message, '^\[[^\]]*\]') THEN regexp_extract(message, '^(\[[^\]]*\])', 1) ELSE 'other' END AS kind,
    CAST(trunc((epoch(TIMESTAMP '2026-01-01 06:00:00') - epoch(created_at)) / 86400) AS INTEGER) AS age_days
  FROM delivery_errors
)
SELECT kind, store,
  CASE WHEN age_days <= 2 THEN '0-2' WHEN age_days <= 7 THEN '3-7' WHEN age_days <= 30 THEN '8-30' ELSE '31+' END AS age_bucket,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT txn_key) AS BIGINT) AS transactions, min(created_at) AS oldest
FROM e GROUP BY 1, 2, 3
