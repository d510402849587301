-- Tenders of the window matched to loaded sales and not loaded before.
WITH t AS (SELECT DISTINCT * FROM (SELECT transaction_id, tender_id, amount, currency, line_type, coalesce(is_change, false) AS is_change, site,
  CAST(drawer AS VARCHAR) AS drawer, CAST(business_date AS DATE) AS business_date
FROM pos_tenders
WHERE CAST(business_date AS DATE) BETWEEN DATE '2025-12-02' AND DATE '2025-12-31')),
seqs AS (SELECT DISTINCT transaction_id, seq FROM pos_lines),
sales AS (
  SELECT drawer, business_date, seq, txn_key, company FROM (
    SELECT drawer, CAST(business_date AS DATE) AS business_date, seq, txn_key, company,
      row_number() OVER (PARTITION BY drawer, CAST(business_date AS DATE), seq ORDER BY txn_key, company) AS rn
    FROM store_sales) WHERE rn = 1
),
m AS (
  SELECT t.*, s.txn_key, s.company AS sale_company
  FROM t JOIN seqs q ON q.transaction_id = t.transaction_id
  JOIN sales s ON s.drawer = t.drawer AND s.business_date = t.business_date AND s.seq = q.seq
)
SELECT CASE WHEN regexp_full_match(trim(sale_company), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(sale_company) AS INTEGER), 0) ELSE 0 END AS company, txn_key, transaction_id, coalesce(tender_id, '') AS tender_id, amount,
  coalesce(currency, '') AS currency, coalesce(line_type, '') AS line_type, is_change, coalesce(site, '') AS site,
  coalesce(drawer, '') AS drawer, business_date
FROM m
WHERE NOT EXISTS (SELECT 1 FROM store_payments p WHERE upper(p.txn_key) = upper(m.txn_key))
