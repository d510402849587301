-- Delivered lines that daily invoicing will never bill.
WITH accounts AS (SELECT DISTINCT upper(drawer) AS kd, store AS ks, upper(duty_type) AS kt, card_code FROM store_map),
sales_acc AS (
  SELECT s.*, a.card_code, CAST(s.business_date AS DATE) AS doc_date
  FROM store_sales s JOIN accounts a ON a.kd = upper(s.drawer) AND a.ks = CASE WHEN regexp_full_match(trim(s.store), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(s.store) AS INTEGER), 0) ELSE 0 END AND a.kt = upper(s.trans_type)
),
posted_keys AS (SELECT DISTINCT card_code, doc_date, trans_type FROM daily_invoices WHERE invoice_num > 0),
lines AS (
  SELECT s.*, p.card_code IS NOT NULL AS invoiced
  FROM sales_acc s LEFT JOIN posted_keys p
    ON p.card_code = s.card_code AND p.doc_date = s.doc_date AND p.trans_type = s.trans_type
  WHERE s.doc_num > 0 AND s.doc_entry IS NOT NULL AND s.doc_entry <> 99999999
),
r AS (
  SELECT txn_key, line_no, card_code, doc_date AS business_day,
    CASE WHEN modifier = 1 AND doc_date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31' AND invoiced
           THEN 'return_after_invoice'
         WHEN doc_date < DATE '2025-12-02' AND NOT invoiced THEN 'outside_window' END AS reason
  FROM lines
)
SELECT * FROM r WHERE reason IS NOT NULL
