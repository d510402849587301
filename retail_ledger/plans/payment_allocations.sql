-- Cash, card and check entries of ready incoming payments.
WITH accounts AS (SELECT DISTINCT upper(drawer) AS kd, store AS ks, upper(duty_type) AS kt, card_code FROM store_map),
sales_acc AS (
  SELECT s.*, a.card_code, CAST(s.business_date AS DATE) AS doc_date
  FROM store_sales s JOIN accounts a ON a.kd = upper(s.drawer) AND a.ks = CASE WHEN regexp_full_match(trim(s.store), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(s.store) AS INTEGER), 0) ELSE 0 END AND a.kt = upper(s.trans_type)
),
txn_acc AS (SELECT DISTINCT txn_key, card_code, trans_type FROM sales_acc),
unpaid AS (
  SELECT card_code, doc_date, trans_type, invoice_entry FROM daily_invoices
  WHERE invoice_num > 0 AND invoice_entry IS NOT NULL AND payment_num IS NULL
),
pays AS (
  SELECT DISTINCT p.payment_id, a.card_code, a.trans_type, p.business_date AS doc_date, p.tender_id, p.amount
  FROM store_payments p JOIN txn_acc a ON a.txn_key = p.txn_key
  WHERE p.line_type = 'TenderMerch' AND NOT coalesce(p.is_change, false)
),
ip AS (
  SELECT u.card_code, u.doc_date, u.trans_type, upper(p.tender_id) AS tender_key, sum(p.amount) AS amount
  FROM unpaid u JOIN pays p ON p.card_code = u.card_code AND p.doc_date = u.doc_date AND p.trans_type = u.trans_type
  GROUP BY 1, 2, 3, 4
),
tm AS (SELECT upper(tender_id) AS tender_key, account, upper(payment_type) AS ptype FROM tender_map),
mt AS (
  SELECT ip.*, tm.account, tm.ptype,
    (tm.ptype IS NULL OR tm.ptype NOT IN ('CASH', 'CREDITCARD', 'CHECK', 'TRANSFER')
     OR (tm.ptype IN ('CASH', 'CHECK', 'TRANSFER') AND coalesce(trim(tm.account), '') = '')
     OR (tm.ptype = 'CREDITCARD' AND NOT coalesce(regexp_full_match(trim(tm.account), '[+-]?[0-9]+')
                                               AND TRY_CAST(trim(tm.account) AS INTEGER) IS NOT NULL, false))) AS invalid
  FROM ip LEFT JOIN tm ON tm.tender_key = ip.tender_key
),
per AS (
  SELECT card_code, doc_date, trans_type, sum(amount) AS total, bool_or(invalid) AS any_invalid,
    sum(CASE WHEN ptype = 'CASH' THEN amount ELSE 0 END) AS cash,
    sum(CASE WHEN ptype = 'CREDITCARD' THEN amount ELSE 0 END) AS card,
    sum(CASE WHEN ptype IN ('CHECK', 'TRANSFER') THEN amount ELSE 0 END) AS chk
  FROM mt GROUP BY 1, 2, 3
),
st AS (
  SELECT u.*, per.total, per.cash, per.card, per.chk,
    CASE WHEN per.total IS NULL THEN 'no_payments' WHEN (SELECT count(*) FROM tender_map) = 0 THEN 'no_mapping'
         WHEN per.total <= 0 THEN 'not_positive' WHEN per.any_invalid THEN 'invalid_tender' ELSE 'ready' END AS status
  FROM unpaid u LEFT JOIN per ON per.card_code = u.card_code AND per.doc_date = u.doc_date AND per.trans_type = u.trans_type
),
t AS (
  SELECT mt.*, st.cash AS cash_sum FROM mt JOIN st
    ON st.card_code = mt.card_code AND st.doc_date = mt.doc_date AND st.trans_type = mt.trans_type
  WHERE st.status = 'ready'
)
SELECT card_code, doc_date, trans_type, 'cash' AS method, arg_max(account, tender_key) AS account,
  CAST(NULL AS VARCHAR) AS tender_id, CAST(any_value(cash_sum) AS DECIMAL(18,4)) AS amount
FROM t WHERE ptype = 'CASH' GROUP BY 1, 2, 3
UNION ALL
SELECT card_code, doc_date, trans_type, 'card', CAST(TRY_CAST(trim(account) AS INTEGER) AS VARCHAR),
  CAST(NULL AS VARCHAR), CAST(sum(amount) AS DECIMAL(18,4))
FROM t WHERE ptype = 'CREDITCARD' GROUP BY 1, 2, 3, 5
UNION ALL
SELECT card_code, doc_date, trans_type, 'check', account, tender_key, CAST(amount AS DECIMAL(18,4))
FROM t WHERE ptype IN ('CHECK', 'TRANSFER')
