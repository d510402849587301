-- Posted invoices: delivered amount against tenders paid.
WITH accounts AS (SELECT DISTINCT upper(drawer) AS kd, store AS ks, upper(duty_type) AS kt, card_code FROM store_map),
sales_acc AS (
  SELECT s.*, a.card_code, CAST(s.business_date AS DATE) AS doc_date
  FROM store_sales s JOIN accounts a ON a.kd = upper(s.drawer) AND a.ks = CASE WHEN regexp_full_match(trim(s.store), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(s.store) AS INTEGER), 0) ELSE 0 END AND a.kt = upper(s.trans_type)
),
lines AS (SELECT * FROM sales_acc WHERE doc_num > 0),
inv AS (SELECT card_code, doc_date, trans_type FROM daily_invoices WHERE invoice_num > 0),
invd AS (SELECT card_code, doc_date, trans_type, sum(ext_amount) AS invoiced FROM lines GROUP BY 1, 2, 3),
txns AS (SELECT DISTINCT card_code, doc_date, trans_type, txn_key FROM lines),
pays AS (
  SELECT card_code, doc_date, trans_type, sum(amount) AS paid FROM (
    SELECT DISTINCT x.card_code, x.doc_date, x.trans_type, p.payment_id, p.amount
    FROM store_payments p JOIN txns x ON x.txn_key = p.txn_key AND x.doc_date = p.business_date
    WHERE p.line_type = 'TenderMerch' AND NOT coalesce(p.is_change, false))
  GROUP BY 1, 2, 3
)
SELECT i.card_code, i.doc_date, i.trans_type,
  CAST(coalesce(d.invoiced, 0) AS DECIMAL(28,4)) AS invoiced, CAST(coalesce(p.paid, 0) AS DECIMAL(28,4)) AS paid,
  CAST(coalesce(p.paid, 0) - coalesce(d.invoiced, 0) AS DECIMAL(28,4)) AS difference
FROM inv i
LEFT JOIN invd d ON d.card_code = i.card_code AND d.doc_date = i.doc_date AND d.trans_type = i.trans_type
LEFT JOIN pays p ON p.card_code = i.card_code AND p.doc_date = i.doc_date AND p.trans_type = i.trans_type
