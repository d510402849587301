-- Stock re-check of lines held for insufficient inventory.
WITH held AS (
  SELECT txn_key, line_no, CAST(max(abs(qty)) AS DECIMAL(18,4)) AS required
  FROM delivery_errors WHERE contains(message, 'Insufficient Inventory') GROUP BY 1, 2
),
sl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY txn_key, line_no ORDER BY business_date NULLS FIRST, sku NULLS FIRST,
      qty NULLS FIRST, ext_amount NULLS FIRST, untaxed_amount NULLS FIRST, list_price NULLS FIRST,
      modifier NULLS FIRST, warehouse NULLS FIRST, sales_tax NULLS FIRST, trans_type NULLS FIRST,
      duty_type NULLS FIRST, company NULLS FIRST) AS rn
    FROM store_sales s
    WHERE EXISTS (SELECT 1 FROM held h WHERE h.txn_key = s.txn_key AND h.line_no = s.line_no))
  WHERE rn = 1
),
lines AS (
  SELECT h.required, s.*, upper(coalesce(s.duty_type, s.trans_type, 'DF')) AS line_duty,
    CASE WHEN regexp_full_match(trim(s.store), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(s.store) AS INTEGER), 0) ELSE 0 END AS store_n,
    coalesce(upper(trim(s.sku)) IN ('GIFTWRAP', 'SVC-ASSEMBLY'), false) AS is_exempt,
    trim(s.warehouse) AS override, coalesce(trim(s.warehouse) <> '', false) AS has_override
  FROM held h JOIN sl s ON s.txn_key = h.txn_key AND s.line_no = h.line_no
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
  SELECT l.*, ls.warehouses FROM lines l
  LEFT JOIN lists ls ON ls.kd = upper(l.drawer) AND ls.ks = l.store_n AND ls.kt = l.line_duty
),
cand AS (
  SELECT txn_key, line_no, upper(trim(sku)) AS sku_code, required, unnest(c) AS wh, generate_subscripts(c, 1) AS pos
  FROM (SELECT *, CASE WHEN has_override THEN [upper(override)] ELSE warehouses END AS c FROM base WHERE NOT is_exempt)
),
chosen AS (
  SELECT c.txn_key, c.line_no, arg_min(c.wh, c.pos) AS stock_wh
  FROM cand c LEFT JOIN stock s ON s.sku_code = c.sku_code AND s.wh = c.wh
  WHERE c.wh IS NOT NULL AND coalesce(s.available, 0) >= c.required
  GROUP BY 1, 2
),
checked AS (
  SELECT b.*, ch.stock_wh, b.is_exempt OR ch.stock_wh IS NOT NULL AS passed
  FROM base b LEFT JOIN chosen ch ON ch.txn_key = b.txn_key AND ch.line_no = b.line_no
)
SELECT txn_key, line_no, required,
  CASE WHEN passed THEN CASE WHEN is_exempt THEN warehouses[1] WHEN has_override THEN override ELSE stock_wh END END AS warehouse,
  passed, bool_and(passed) OVER (PARTITION BY txn_key) AS released
FROM checked
