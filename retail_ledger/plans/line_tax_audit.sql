-- Transactions whose line taxes differ from the header tax.
WITH r AS (SELECT DISTINCT * FROM pos_lines WHERE view_type = 'RetailTransactionStockView'
    AND upper(action) IN ('SELL', 'RETURN')
    AND coalesce(trim(sku), '') <> ''
    AND coalesce(trim(store), '') <> ''
    AND coalesce(trim(txn_kind), '') <> ''),
h AS (
  SELECT transaction_id, grand_total - net_total AS header_tax FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY item_line_id, grand_total - net_total NULLS FIRST) AS rn FROM r) WHERE rn = 1
),
l AS (SELECT transaction_id, sum(ext_amount - untaxed_amount) AS line_tax FROM r GROUP BY 1)
SELECT l.transaction_id, CAST(l.line_tax AS DECIMAL(28,4)) AS line_tax, CAST(h.header_tax AS DECIMAL(18,4)) AS header_tax,
  CAST(h.header_tax - l.line_tax AS DECIMAL(28,4)) AS difference
FROM l JOIN h USING (transaction_id)
WHERE h.header_tax IS NULL OR h.header_tax <> l.line_tax
