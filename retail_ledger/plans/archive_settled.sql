-- Transactions that are delivered, invoiced and paid, with the rows that move to the archive.
WITH accounts AS (SELECT DISTINCT upper(drawer) AS kd, store AS ks, upper(duty_type) AS kt, card_code FROM store_map),
sales AS (
  SELECT *, CAST(business_date AS DATE) AS doc_date, row_number() OVER () AS rid,
    CASE WHEN regexp_full_match(trim(store), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(store) AS INTEGER), 0) ELSE 0 END AS store_no
  FROM store_sales
),
lines AS (
  SELECT s.rid, a.card_code,
    EXISTS (SELECT 1 FROM daily_invoices i WHERE i.card_code = a.card_code AND i.doc_date = s.doc_date
            AND i.trans_type = s.trans_type AND i.invoice_num > 0 AND i.payment_num IS NOT NULL) AS paid
  FROM sales s JOIN accounts a ON a.kd = upper(s.drawer) AND a.ks = s.store_no AND a.kt = upper(s.trans_type)
),
billed AS (SELECT rid FROM lines GROUP BY rid HAVING bool_and(paid)),
closed AS (
  SELECT txn_key, count(*) AS lines, max(doc_date) AS last_day FROM sales
  GROUP BY txn_key
  HAVING bool_and(doc_date < DATE '2025-12-02' AND coalesce(
    doc_num = -2 OR (doc_num > 0 AND doc_entry IS NOT NULL AND rid IN (SELECT rid FROM billed)), false))
),
awaited AS (
  SELECT DISTINCT p.txn_key
  FROM store_payments p
  JOIN sales s ON s.txn_key = p.txn_key
  JOIN accounts a ON a.kd = upper(s.drawer) AND a.ks = s.store_no AND a.kt = upper(s.trans_type)
  JOIN daily_invoices i ON i.card_code = a.card_code AND i.doc_date = p.business_date AND i.trans_type = s.trans_type
  WHERE i.invoice_num > 0 AND i.invoice_entry IS NOT NULL AND i.payment_num IS NULL
    AND p.line_type = 'TenderMerch' AND NOT coalesce(p.is_change, false)
)
SELECT c.txn_key, c.lines, (SELECT count(*) FROM store_payments p WHERE p.txn_key = c.txn_key) AS payments, c.last_day
FROM closed c
WHERE c.txn_key NOT IN (SELECT txn_key FROM delivery_errors) AND c.txn_key NOT IN (SELECT txn_key FROM awaited)
