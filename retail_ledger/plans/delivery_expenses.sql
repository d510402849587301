-- Sales-tax and fee expenses of ready documents, rounded half to even to cents.
WITH open_lines AS (
  SELECT * FROM store_sales s
  WHERE (doc_num IS NULL OR doc_num = -1)
    AND NOT EXISTS (SELECT 1 FROM delivery_errors e WHERE e.txn_key = s.txn_key)
),
pending AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_key, line_no ORDER BY business_date NULLS FIRST, sku NULLS FIRST,
      qty NULLS FIRST, ext_amount NULLS FIRST, untaxed_amount NULLS FIRST, list_price NULLS FIRST,
      modifier NULLS FIRST, warehouse NULLS FIRST, sales_tax NULLS FIRST, trans_type NULLS FIRST,
      duty_type NULLS FIRST, company NULLS FIRST) AS rn
    FROM open_lines) WHERE rn = 1
),
hdr AS (
  SELECT txn_key, modifier AS h_mod, trans_type AS h_tt, business_date AS h_date, drawer AS h_drawer,
    store AS h_store, sales_tax AS h_tax
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_key ORDER BY line_no) AS rn FROM pending) WHERE rn = 1
),
lines AS (
  SELECT p.*, h.h_mod = 1 AS is_return,
    coalesce(upper(trim(p.sku)) = 'ECOFEE', false) AS is_fee,
    coalesce(upper(trim(p.sku)) IN ('GIFTWRAP', 'SVC-ASSEMBLY'), false) AS is_exempt,
    upper(coalesce(p.duty_type, p.trans_type, 'DF')) AS line_duty,
    CASE WHEN regexp_full_match(trim(p.store), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(p.store) AS INTEGER), 0) ELSE 0 END AS store_n
  FROM pending p JOIN hdr h USING (txn_key)
),
lists AS (
  SELECT upper(drawer) AS kd, store AS ks, upper(duty_type) AS kt,
    list_sort(list_distinct(list(upper(trim(warehouse))) FILTER (WHERE upper(trim(warehouse)) <> ''))) AS warehouses
  FROM store_map GROUP BY 1, 2, 3
),
parsed_stock AS (
  SELECT sku, warehouse, http_status = 200 AND m IS NOT NULL AS found, m
  FROM (
    SELECT sku, warehouse, http_status,
      CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN list_filter(
        from_json(json_extract(body, '$.ItemWarehouseInfoCollection'),
                  '[{"WarehouseCode":"VARCHAR","InStock":"DECIMAL(18,4)","Committed":"DECIMAL(18,4)"}]'),
        lambda x: upper(x.WarehouseCode) = upper(warehouse))[1] END AS m
    FROM stock_replies)
),
stock_rows AS (
  SELECT sku, warehouse, coalesce(found, false) AS found,
    CASE WHEN found THEN m.InStock END AS in_stock,
    CASE WHEN found THEN m.Committed END AS committed,
    CAST(CASE WHEN found THEN coalesce(m.InStock, 0) - coalesce(m.Committed, 0) ELSE 0 END AS DECIMAL(18,4)) AS available
  FROM parsed_stock
),
stock AS (
  SELECT upper(trim(sku)) AS sku_code, upper(trim(warehouse)) AS wh, max(available) AS available
  FROM stock_rows GROUP BY 1, 2
),
base AS (
  SELECT l.*, ls.warehouses,
    coalesce(trim(l.warehouse) <> '', false) AS has_override,
    coalesce(len(ls.warehouses) > 0, false) AS has_list
  FROM lines l LEFT JOIN lists ls ON ls.kd = upper(l.drawer) AND ls.ks = l.store_n AND ls.kt = l.line_duty
  WHERE NOT l.is_fee
),
cand AS (
  SELECT txn_key, line_no, qty, upper(trim(sku)) AS sku_code,
    unnest(warehouses) AS wh, generate_subscripts(warehouses, 1) AS pos
  FROM base WHERE NOT has_override AND has_list AND NOT is_return AND NOT is_exempt
),
chosen AS (
  SELECT c.txn_key, c.line_no, arg_min(c.wh, c.pos) AS stock_wh
  FROM cand c LEFT JOIN stock s ON s.sku_code = c.sku_code AND s.wh = c.wh
  WHERE coalesce(s.available, 0) >= c.qty
  GROUP BY 1, 2
),
assigned AS (
  SELECT b.*, ch.stock_wh,
    CASE WHEN has_override THEN 'override' WHEN NOT has_list THEN 'unmapped' WHEN is_return THEN 'return'
         WHEN is_exempt THEN 'exempt' WHEN stock_wh IS NOT NULL THEN 'stock' ELSE 'short' END AS rule,
    CASE WHEN has_override THEN trim(b.warehouse) WHEN NOT has_list THEN NULL
         WHEN is_return OR is_exempt THEN b.warehouses[1] ELSE stock_wh END AS chosen_wh
  FROM base b LEFT JOIN chosen ch USING (txn_key, line_no)
),
mapping AS (
  SELECT kd, ks, kt, card_code, company FROM (
    SELECT upper(drawer) AS kd, store AS ks, upper(duty_type) AS kt, card_code, company,
      row_number() OVER (PARTITION BY upper(drawer), store, upper(duty_type)
                         ORDER BY warehouse, card_code, company) AS rn
    FROM store_map) WHERE rn = 1
),
txns AS (
  SELECT txn_key, bool_and(is_fee) AS fee_only,
    bool_or(modifier = 0) AND bool_or(modifier = 1) AS is_mixed,
    CAST(count(*) FILTER (WHERE NOT is_fee) AS INTEGER) AS doc_lines,
    sum(ext_amount) FILTER (WHERE is_fee) AS fee_total,
    any_value(is_return) AS is_return
  FROM lines GROUP BY txn_key
),
flags AS (
  SELECT txn_key, bool_or(rule = 'unmapped') AS any_unmapped, bool_or(rule = 'short') AS any_short
  FROM assigned GROUP BY txn_key
),
outcomes AS (
  SELECT t.*, h.*, m.card_code, m.company,
    CASE WHEN m.card_code IS NULL THEN 'unmapped_header' WHEN t.fee_only THEN 'fee_only'
         WHEN coalesce(f.any_unmapped, false) THEN 'unmapped_line'
         WHEN coalesce(f.any_short, false) THEN 'short' ELSE 'ready' END AS outcome
  FROM txns t JOIN hdr h USING (txn_key) LEFT JOIN flags f USING (txn_key)
  LEFT JOIN mapping m ON m.kd = upper(h.h_drawer) AND m.ks = CASE WHEN regexp_full_match(trim(h.h_store), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(h.h_store) AS INTEGER), 0) ELSE 0 END
    AND m.kt = upper(coalesce(h.h_tt, 'DF'))
),
amounts AS (
  SELECT txn_key, 1 AS expense_code, abs(coalesce(h_tax, 0)) AS amount FROM outcomes WHERE outcome = 'ready'
  UNION ALL
  SELECT txn_key, 2, abs(coalesce(fee_total, 0)) FROM outcomes WHERE outcome = 'ready'
),
scaled AS (SELECT txn_key, expense_code, CAST(amount * 10000 AS HUGEINT) AS a FROM amounts WHERE amount > 0)
SELECT txn_key, CAST(expense_code AS INTEGER) AS expense_code,
  CAST(CAST(a // 100 + CASE WHEN a % 100 > 50 THEN 1 WHEN a % 100 = 50 AND (a // 100) % 2 = 1 THEN 1 ELSE 0 END
       AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS line_total,
  'dNone' AS distribution_method
FROM scaled
