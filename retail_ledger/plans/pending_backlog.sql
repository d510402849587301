-- Unposted sales lines per store and day.
SELECT store, CAST(business_date AS DATE) AS business_day,
  CAST(count(*) FILTER (WHERE doc_num IS NULL) AS BIGINT) AS pending,
  CAST(count(*) FILTER (WHERE doc_num = -1) AS BIGINT) AS failed,
  CAST(count(DISTINCT txn_key) AS BIGINT) AS transactions, CAST(sum(ext_amount) AS DECIMAL(28,4)) AS amount
FROM store_sales WHERE doc_num IS NULL OR doc_num = -1
GROUP BY 1, 2
