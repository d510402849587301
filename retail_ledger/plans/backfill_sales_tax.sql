-- Null sales tax from the POS header totals, else 0.
WITH h AS (SELECT drawer, seq, min(grand_total - net_total) AS pos_tax FROM pos_lines GROUP BY 1, 2)
SELECT s.txn_key, s.line_no, CAST(coalesce(h.pos_tax, 0) AS DECIMAL(18,4)) AS sales_tax
FROM store_sales s LEFT JOIN h ON h.drawer = s.drawer AND h.seq = s.seq
WHERE s.sales_tax IS NULL
