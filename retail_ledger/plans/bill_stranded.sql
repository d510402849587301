-- Late invoices and credit notes for delivered lines that daily invoicing never bills.
WITH accounts AS (SELECT DISTINCT upper(drawer) AS kd, store AS ks, upper(duty_type) AS kt, card_code FROM store_map),
sales_acc AS (
  SELECT s.*, a.card_code, CAST(s.business_date AS DATE) AS doc_date
  FROM store_sales s JOIN accounts a ON a.kd = upper(s.drawer) AND a.ks = CASE WHEN regexp_full_match(trim(s.store), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(s.store) AS INTEGER), 0) ELSE 0 END AND a.kt = upper(s.trans_type)
),
posted_keys AS (SELECT DISTINCT card_code, doc_date, trans_type FROM daily_invoices WHERE invoice_num > 0),
cand AS (
  SELECT *, CASE WHEN modifier = 1 THEN 'RET' ELSE 'SAL' END AS doc_type FROM (
    SELECT s.*, EXISTS (SELECT 1 FROM posted_keys p WHERE p.card_code = s.card_code AND p.doc_date = s.doc_date
                        AND p.trans_type = s.trans_type) AS invoiced
    FROM sales_acc s
    WHERE doc_num > 0 AND doc_entry IS NOT NULL AND doc_entry <> 99999999)
  WHERE (modifier = 1 AND invoiced AND doc_date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31')
    OR (NOT invoiced AND doc_date < DATE '2025-12-02')
),
docs AS (
  SELECT DISTINCT card_code, doc_date, trans_type, doc_type, doc_entry,
    CASE WHEN doc_type = 'RET' THEN 'Returns' ELSE 'DeliveryNotes' END AS base_kind
  FROM cand
),
base_lines AS (
  SELECT DISTINCT base_kind, doc_entry, l.LineNum AS base_line FROM (
    SELECT doc_kind AS base_kind, doc_entry,
      unnest(CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN from_json(json_extract(body, '$.DocumentLines'), '[{"LineNum":"INTEGER","ItemCode":"VARCHAR","LineStatus":"VARCHAR"}]') END) AS l
    FROM base_docs WHERE http_status = 200)
  WHERE l.LineStatus IS DISTINCT FROM 'bost_Close'
),
readable AS (SELECT DISTINCT base_kind, doc_entry FROM base_lines),
groups AS (
  SELECT d.card_code, d.doc_date, d.trans_type, d.doc_type, CAST(count(*) AS INTEGER) AS doc_count,
    bool_or(r.doc_entry IS NULL) AS base_failed
  FROM docs d LEFT JOIN readable r ON r.base_kind = d.base_kind AND r.doc_entry = d.doc_entry
  GROUP BY 1, 2, 3, 4
),
pending AS (SELECT DISTINCT card_code, doc_date, trans_type FROM sales_acc WHERE doc_num IS NULL OR doc_num = -1),
erred AS (
  SELECT DISTINCT s.card_code, s.doc_date FROM sales_acc s
  WHERE EXISTS (SELECT 1 FROM delivery_errors e WHERE e.txn_key = s.txn_key AND e.line_no = s.line_no)
),
status AS (
  SELECT g.*,
    CASE WHEN p.card_code IS NOT NULL THEN 'blocked_pending' WHEN e.card_code IS NOT NULL THEN 'blocked_errors'
         WHEN g.base_failed THEN 'failed_base' ELSE 'ready' END AS status
  FROM groups g
  LEFT JOIN pending p ON p.card_code = g.card_code AND p.doc_date = g.doc_date AND p.trans_type = g.trans_type
  LEFT JOIN erred e ON e.card_code = g.card_code AND e.doc_date = g.doc_date
),
amounts AS (
  SELECT card_code, doc_date, trans_type, doc_type, CAST(sum(abs(ext_amount)) AS DECIMAL(28,4)) AS amount
  FROM cand GROUP BY 1, 2, 3, 4
)
SELECT card_code, doc_date, trans_type, doc_type, status, doc_count, amount
FROM status JOIN amounts USING (card_code, doc_date, trans_type, doc_type)
