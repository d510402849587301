-- Posted sales and returns per account, day and duty type.
WITH accounts AS (SELECT DISTINCT upper(drawer) AS kd, store AS ks, upper(duty_type) AS kt, card_code FROM store_map),
sales_acc AS (
  SELECT s.*, a.card_code, CAST(s.business_date AS DATE) AS doc_date
  FROM store_sales s JOIN accounts a ON a.kd = upper(s.drawer) AND a.ks = CASE WHEN regexp_full_match(trim(s.store), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(s.store) AS INTEGER), 0) ELSE 0 END AND a.kt = upper(s.trans_type)
),
posted_keys AS (SELECT DISTINCT card_code, doc_date, trans_type FROM daily_invoices WHERE invoice_num > 0)
SELECT card_code, doc_date AS business_day, trans_type,
  CAST(sum(ext_amount) FILTER (WHERE modifier = 0) AS DECIMAL(28,4)) AS sales,
  CAST(sum(abs(ext_amount)) FILTER (WHERE modifier = 1) AS DECIMAL(28,4)) AS returns,
  CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT txn_key) AS BIGINT) AS transactions
FROM sales_acc WHERE doc_num > 0
GROUP BY 1, 2, 3
