-- Days that each store's first warehouse can still serve each SKU, at the pace of the last 30 days.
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
fresh AS (
  SELECT e.*, row_number() OVER (
      PARTITION BY upper(e.txn_key), e.line_no
      ORDER BY transaction_id NULLS FIRST, item_line_id NULLS FIRST, qty NULLS FIRST, ext_amount NULLS FIRST, untaxed_amount NULLS FIRST, list_price NULLS FIRST, grand_total NULLS FIRST, net_total NULLS FIRST, business_date NULLS FIRST, seq NULLS FIRST, line_number NULLS FIRST, ticket NULLS FIRST, site NULLS FIRST, store NULLS FIRST, drawer NULLS FIRST, trans_type NULLS FIRST, duty_type NULLS FIRST, action NULLS FIRST, sku NULLS FIRST, description NULLS FIRST, tax_code NULLS FIRST, orig_drawer NULLS FIRST, orig_ticket NULLS FIRST, inventory_location NULLS FIRST, view_type NULLS FIRST, txn_kind NULLS FIRST) AS rn
  FROM eligible e
  WHERE NOT (e.tt = 'DP' AND e.dt = 'DF' AND NOT e.is_fee)
    AND EXISTS (SELECT 1 FROM store_map m WHERE upper(m.drawer) = upper(e.drawer) AND m.store = e.store_n AND upper(m.duty_type) = e.tt)
),
lists AS (
  SELECT upper(drawer) AS kd, store AS ks, upper(duty_type) AS kt, min(upper(trim(warehouse))) AS wh
  FROM store_map WHERE trim(warehouse) <> '' GROUP BY 1, 2, 3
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
pace AS (
  SELECT upper(trim(f.sku)) AS sku, l.wh AS warehouse,
    CAST(coalesce(sum(f.qty) FILTER (WHERE CAST(f.business_date AS DATE) BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'), 0) AS DECIMAL(28,4)) AS sold,
    CAST(coalesce(sum(f.qty) FILTER (WHERE NOT EXISTS (
      SELECT 1 FROM store_sales s WHERE s.doc_num > 0 AND s.store = f.store AND s.drawer = f.drawer AND s.seq = f.seq AND s.line_no = f.line_no)), 0) AS DECIMAL(28,4)) AS unposted
  FROM fresh f JOIN lists l ON l.kd = upper(f.drawer) AND l.ks = f.store_n AND l.kt = f.dt
  WHERE f.rn = 1 AND upper(trim(f.sku)) NOT IN ('ECOFEE', 'GIFTWRAP', 'SVC-ASSEMBLY')
  GROUP BY 1, 2
)
SELECT p.sku, p.warehouse, p.sold, p.unposted, s.available,
  CASE WHEN s.available IS NOT NULL THEN greatest(0, CAST(s.available - p.unposted AS DOUBLE) / (CAST(p.sold AS DOUBLE) / 30)) END AS days_left
FROM pace p LEFT JOIN stock s ON s.sku_code = p.sku AND s.wh = p.warehouse
WHERE p.sold > 0
