-- The ten best-selling SKUs of each store by quantity.
WITH r AS (SELECT DISTINCT * FROM pos_lines WHERE view_type = 'RetailTransactionStockView'
    AND upper(action) IN ('SELL', 'RETURN')
    AND coalesce(trim(sku), '') <> ''
    AND coalesce(trim(store), '') <> ''
    AND coalesce(trim(txn_kind), '') <> '' AND upper(action) = 'SELL'),
p AS (
  SELECT store, upper(trim(sku)) AS sku, sum(qty) AS qty, sum(ext_amount) AS revenue
  FROM r WHERE NOT coalesce(upper(trim(sku)) = 'ECOFEE', false) GROUP BY 1, 2
),
k AS (SELECT *, row_number() OVER (PARTITION BY store ORDER BY qty DESC, sku) AS rank FROM p)
SELECT store, CAST(rank AS INTEGER) AS rank, sku, CAST(qty AS DECIMAL(28,4)) AS qty,
  CAST(revenue AS DECIMAL(28,4)) AS revenue
FROM k WHERE rank <= 10
