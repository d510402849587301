-- Transactions with both sale and return lines.
SELECT txn_key, CAST(count(*) FILTER (WHERE modifier = 0) AS BIGINT) AS sale_lines,
  CAST(count(*) FILTER (WHERE modifier = 1) AS BIGINT) AS return_lines,
  arg_min(modifier, (line_no, business_date, sku, modifier)) = 1 AS first_is_return
FROM store_sales GROUP BY txn_key
HAVING count(*) FILTER (WHERE modifier = 0) > 0 AND count(*) FILTER (WHERE modifier = 1) > 0
