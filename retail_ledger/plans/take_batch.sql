-- The oldest 500 eligible POS lines.
SELECT transaction_id, item_line_id, line_no, business_date, sku, qty
FROM pos_lines
WHERE view_type = 'RetailTransactionStockView'
    AND upper(action) IN ('SELL', 'RETURN')
    AND coalesce(trim(sku), '') <> ''
    AND coalesce(trim(store), '') <> ''
    AND coalesce(trim(txn_kind), '') <> ''
ORDER BY business_date, transaction_id, line_no, item_line_id, qty
LIMIT 500
