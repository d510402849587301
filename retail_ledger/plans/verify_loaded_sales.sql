-- Loaded sales lines that differ from the POS view as it reads now.
WITH sales AS (SELECT *, row_number() OVER () AS id FROM store_sales),
checked AS (
  SELECT s.id, s.txn_key, s.line_no, bool_or(p.line_no IS NOT NULL) AS in_pos,
    bool_or(s.qty IS NOT DISTINCT FROM p.qty AND s.ext_amount IS NOT DISTINCT FROM p.ext_amount) AS amounts_ok,
    bool_or(s.trans_type IS NOT DISTINCT FROM CASE WHEN upper(p.trans_type) IN ('DUTYFREE', 'DF') THEN 'DF' ELSE 'DP' END
      AND s.duty_type IS NOT DISTINCT FROM CASE WHEN upper(p.duty_type) IN ('DUTYFREE', 'DF') THEN 'DF' ELSE 'DP' END) AS duty_ok,
    bool_or(s.sales_tax IS NOT DISTINCT FROM p.grand_total - p.net_total) AS tax_ok,
    bool_or(s.ticket_no IS NOT DISTINCT FROM concat(p.site, p.drawer, p.ticket)) AS ticket_ok
  FROM sales s LEFT JOIN pos_lines p
    ON p.store = s.store AND p.drawer = s.drawer AND p.seq = s.seq AND p.line_no = s.line_no
  GROUP BY 1, 2, 3
)
SELECT txn_key, line_no, in_pos,
  CASE WHEN in_pos THEN amounts_ok END AS amounts_ok, CASE WHEN in_pos THEN duty_ok END AS duty_ok,
  CASE WHEN in_pos THEN tax_ok END AS tax_ok, CASE WHEN in_pos THEN ticket_ok END AS ticket_ok
FROM checked WHERE NOT (in_pos AND amounts_ok AND duty_ok AND tax_ok AND ticket_ok)
