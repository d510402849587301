-- Sales rows an ingest run appends.
WITH eligible AS (
  SELECT *,
    concat_ws('', store, drawer, CAST(seq AS VARCHAR)) AS txn_key,
    CASE WHEN upper(trans_type) IN ('DUTYFREE', 'DF') THEN 'DF' ELSE 'DP' END AS tt,
    CASE WHEN upper(duty_type) IN ('DUTYFREE', 'DF') THEN 'DF' ELSE 'DP' END AS dt,
    coalesce(upper(trim(sku)) = 'ECOFEE', false) AS is_fee,
    CASE WHEN regexp_full_match(trim(store), '[+-]?[0-9]+')
         THEN coalesce(TRY_CAST(trim(store) AS INTEGER), 0) ELSE 0 END AS store_n
  FROM pos_lines
  WHERE view_type = 'RetailTransactionStockView'
    AND upper(action) IN ('SELL', 'RETURN')
    AND coalesce(trim(sku), '') <> ''
    AND coalesce(trim(store), '') <> ''
    AND coalesce(trim(txn_kind), '') <> ''
),
loaded AS (SELECT DISTINCT upper(txn_key) AS k, line_no FROM store_sales),
fresh AS (
  SELECT e.*, row_number() OVER (
      PARTITION BY upper(e.txn_key), e.line_no
      ORDER BY transaction_id NULLS FIRST, item_line_id NULLS FIRST, qty NULLS FIRST, ext_amount NULLS FIRST, untaxed_amount NULLS FIRST, list_price NULLS FIRST, grand_total NULLS FIRST, net_total NULLS FIRST, business_date NULLS FIRST, seq NULLS FIRST, line_number NULLS FIRST, ticket NULLS FIRST, site NULLS FIRST, store NULLS FIRST, drawer NULLS FIRST, trans_type NULLS FIRST, duty_type NULLS FIRST, action NULLS FIRST, sku NULLS FIRST, description NULLS FIRST, tax_code NULLS FIRST, orig_drawer NULLS FIRST, orig_ticket NULLS FIRST, inventory_location NULLS FIRST, view_type NULLS FIRST, txn_kind NULLS FIRST) AS rn
  FROM eligible e
  WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.k = upper(e.txn_key) AND l.line_no = e.line_no)
    AND NOT (e.tt = 'DP' AND e.dt = 'DF' AND NOT e.is_fee)
    AND EXISTS (SELECT 1 FROM store_map m WHERE upper(m.drawer) = upper(e.drawer) AND m.store = e.store_n AND upper(m.duty_type) = e.tt)
),
mapping AS (
  SELECT kd, ks, kt, company FROM (
    SELECT upper(drawer) AS kd, store AS ks, upper(duty_type) AS kt, company,
      row_number() OVER (PARTITION BY upper(drawer), store, upper(duty_type)
                         ORDER BY warehouse, card_code, company) AS rn
    FROM store_map) WHERE rn = 1
),
new_rows AS (
  SELECT f.*, m.company,
    CASE WHEN upper(f.action) = 'RETURN' THEN 1 ELSE 0 END AS modifier,
    CAST(f.grand_total - f.net_total AS DECIMAL(18,4)) AS sales_tax
  FROM fresh f
  JOIN mapping m ON m.kd = upper(f.drawer) AND m.ks = f.store_n AND m.kt = f.tt
  WHERE f.rn = 1 AND NOT (f.tt = 'DP' AND f.dt = 'DF' AND NOT f.is_fee)
)
SELECT txn_key, line_no, company, business_date, store, drawer, sku, qty, ext_amount,
  tt AS trans_type, dt AS duty_type, modifier, sales_tax
FROM new_rows
