-- Eligible duty-free lines of duty-paid transactions, fee SKU excepted.
SELECT transaction_id, item_line_id, sku, duty_type
FROM pos_lines
WHERE view_type = 'RetailTransactionStockView'
    AND upper(action) IN ('SELL', 'RETURN')
    AND coalesce(trim(sku), '') <> ''
    AND coalesce(trim(store), '') <> ''
    AND coalesce(trim(txn_kind), '') <> ''
  AND CASE WHEN upper(trans_type) IN ('DUTYFREE', 'DF') THEN 'DF' ELSE 'DP' END = 'DP'
  AND CASE WHEN upper(duty_type) IN ('DUTYFREE', 'DF') THEN 'DF' ELSE 'DP' END = 'DF'
  AND NOT coalesce(upper(trim(sku)) = 'ECOFEE', false)
