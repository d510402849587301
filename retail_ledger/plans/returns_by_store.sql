-- Return rate per store.
WITH r AS (SELECT DISTINCT * FROM pos_lines WHERE view_type = 'RetailTransactionStockView'
    AND upper(action) IN ('SELL', 'RETURN')
    AND coalesce(trim(sku), '') <> ''
    AND coalesce(trim(store), '') <> ''
    AND coalesce(trim(txn_kind), '') <> ''),
a AS (
  SELECT store, count(*) FILTER (WHERE upper(action) = 'SELL') AS sale_lines,
    count(*) FILTER (WHERE upper(action) = 'RETURN') AS return_lines,
    CAST(coalesce(sum(abs(ext_amount)) FILTER (WHERE upper(action) = 'RETURN'), 0) AS DECIMAL(28,4)) AS return_amount
  FROM r GROUP BY store
)
SELECT store, CAST(sale_lines AS BIGINT) AS sale_lines, CAST(return_lines AS BIGINT) AS return_lines, return_amount,
  CAST(return_lines AS DOUBLE) / (sale_lines + return_lines) AS return_rate
FROM a
