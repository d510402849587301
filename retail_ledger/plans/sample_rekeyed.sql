-- The first five sales rows after the re-key.
SELECT coalesce(store || drawer || CAST(seq AS VARCHAR), txn_key) AS txn_key, line_no, store, drawer, seq
FROM store_sales
ORDER BY 1, line_no, business_date, sku, qty
LIMIT 5
