-- Tenders without POS lines or without a loaded sale to match.
WITH seqs AS (SELECT DISTINCT transaction_id, seq FROM pos_lines),
sales AS (SELECT DISTINCT drawer, seq, CAST(business_date AS DATE) AS day FROM store_sales),
r AS (
  SELECT t.transaction_id, t.tender_id, t.amount,
    CASE WHEN NOT EXISTS (SELECT 1 FROM seqs s WHERE s.transaction_id = t.transaction_id) THEN 'no_lines'
         WHEN NOT EXISTS (SELECT 1 FROM seqs s JOIN sales x ON x.seq = s.seq
                          WHERE s.transaction_id = t.transaction_id AND x.drawer = t.drawer
                            AND x.day = CAST(t.business_date AS DATE)) THEN 'no_sale' END AS reason
  FROM pos_tenders t
)
SELECT * FROM r WHERE reason IS NOT NULL
