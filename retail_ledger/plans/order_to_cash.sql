-- The stage every POS transaction has reached, from the till to the incoming payment.
WITH pos AS (
  SELECT DISTINCT * FROM pos_lines
  WHERE view_type = 'RetailTransactionStockView' AND upper(action) IN ('SELL', 'RETURN')
    AND trim(sku) <> '' AND trim(store) <> '' AND trim(txn_kind) <> ''
),
txn AS (
  SELECT store, drawer, seq, CAST(min(business_date) AS DATE) AS business_day,
    CAST(sum(ext_amount) AS DECIMAL(28, 4)) AS amount,
    count(DISTINCT line_no) FILTER (NOT EXISTS (
      SELECT 1 FROM store_sales s
      WHERE s.store = pos.store AND s.drawer = pos.drawer AND s.seq = pos.seq AND s.line_no = pos.line_no
    )) AS unloaded_lines
  FROM pos GROUP BY ALL
),
accounts AS (SELECT DISTINCT upper(drawer) AS kd, store AS ks, upper(duty_type) AS kt, card_code FROM store_map),
billed AS (
  SELECT s.store, s.drawer, s.seq, i.invoice_num IS NOT NULL AS billed,
    i.invoice_num IS NOT NULL AND i.payment_num IS NULL AS unpaid
  FROM store_sales s
  LEFT JOIN accounts a ON a.kd = upper(s.drawer) AND a.kt = upper(s.trans_type)
    AND a.ks = CASE WHEN regexp_full_match(trim(s.store), '[+-]?[0-9]+')
                    THEN coalesce(TRY_CAST(trim(s.store) AS INTEGER), 0) ELSE 0 END
  LEFT JOIN daily_invoices i ON i.card_code = a.card_code AND i.doc_date = CAST(s.business_date AS DATE)
    AND i.trans_type = s.trans_type AND i.invoice_num > 0
  WHERE s.doc_num > 0 AND s.modifier = 0
)
SELECT store, drawer, seq, business_day, amount, unloaded_lines,
  CASE
    WHEN NOT EXISTS (SELECT 1 FROM store_sales s
                     WHERE s.store = t.store AND s.drawer = t.drawer AND s.seq = t.seq) THEN 'not_loaded'
    WHEN EXISTS (SELECT 1 FROM store_sales s WHERE s.store = t.store AND s.drawer = t.drawer AND s.seq = t.seq
                 AND coalesce(s.doc_num, -1) = -1) THEN 'open'
    WHEN NOT EXISTS (SELECT 1 FROM store_sales s WHERE s.store = t.store AND s.drawer = t.drawer AND s.seq = t.seq
                     AND s.doc_num <> -2) THEN 'fee_only'
    WHEN NOT EXISTS (SELECT 1 FROM billed b
                     WHERE b.store = t.store AND b.drawer = t.drawer AND b.seq = t.seq) THEN 'returned'
    WHEN EXISTS (SELECT 1 FROM billed b WHERE b.store = t.store AND b.drawer = t.drawer AND b.seq = t.seq
                 AND NOT b.billed) THEN 'delivered'
    WHEN EXISTS (SELECT 1 FROM billed b WHERE b.store = t.store AND b.drawer = t.drawer AND b.seq = t.seq
                 AND b.unpaid) THEN 'invoiced'
    ELSE 'paid'
  END AS stage
FROM txn t
