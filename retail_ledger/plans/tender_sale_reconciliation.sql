-- Transactions whose tendered amount differs from their grand total.
WITH tot AS (SELECT transaction_id, min(grand_total) AS grand_total FROM pos_lines GROUP BY 1),
td AS (
  SELECT transaction_id,
    CAST(coalesce(sum(amount) FILTER (WHERE NOT coalesce(is_change, false)), 0) AS DECIMAL(28,4)) AS tendered,
    CAST(coalesce(sum(amount) FILTER (WHERE coalesce(is_change, false)), 0) AS DECIMAL(28,4)) AS change
  FROM (SELECT DISTINCT * FROM pos_tenders) GROUP BY 1
)
SELECT transaction_id, grand_total, tendered, change,
  CAST(tendered + change - grand_total AS DECIMAL(28,4)) AS difference
FROM tot JOIN td USING (transaction_id)
WHERE grand_total IS NULL OR tendered + change - grand_total <> 0
