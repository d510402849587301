-- Stock replies flattened to the requested warehouse's quantities.
WITH parsed_stock AS (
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
)
SELECT sku, warehouse, found, in_stock, committed, available FROM stock_rows
