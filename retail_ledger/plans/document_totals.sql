-- Totals of each posted delivery or return document.
WITH s AS (SELECT *, coalesce(upper(trim(sku)) = 'ECOFEE', false) AS fee FROM store_sales WHERE doc_num > 0)
SELECT txn_key, doc_num, max(doc_entry) AS doc_entry,
  arg_min(modifier, (line_no, business_date, sku, modifier)) = 1 AS is_return,
  CAST(count(*) FILTER (WHERE NOT fee) AS BIGINT) AS lines,
  CAST(coalesce(sum(abs(qty)) FILTER (WHERE NOT fee), 0) AS DECIMAL(28,4)) AS quantity,
  CAST(coalesce(sum(abs(ext_amount)) FILTER (WHERE NOT fee), 0) AS DECIMAL(28,4)) AS amount,
  CAST(coalesce(sum(abs(ext_amount)) FILTER (WHERE fee), 0) AS DECIMAL(28,4)) AS fee
FROM s GROUP BY txn_key, doc_num
