-- Tendered amount per store, month and payment type.
WITH t AS (SELECT DISTINCT * FROM pos_tenders WHERE line_type = 'TenderMerch' AND NOT coalesce(is_change, false)),
st AS (
  SELECT transaction_id, store FROM (
    SELECT transaction_id, store,
      row_number() OVER (PARTITION BY transaction_id ORDER BY item_line_id, store NULLS FIRST) AS rn
    FROM pos_lines) WHERE rn = 1
),
tm AS (SELECT upper(tender_id) AS k, payment_type FROM tender_map)
SELECT st.store, strftime(t.business_date, '%Y-%m') AS month, coalesce(tm.payment_type, 'unmapped') AS payment_type,
  CAST(sum(t.amount) AS DECIMAL(28,4)) AS amount, CAST(count(*) AS BIGINT) AS tenders
FROM t JOIN st ON st.transaction_id = t.transaction_id LEFT JOIN tm ON tm.k = upper(t.tender_id)
GROUP BY 1, 2, 3
