-- Store keys of eligible lines without a mapping row.
WITH lines AS (
  SELECT drawer,
    CASE WHEN regexp_full_match(trim(store), '[+-]?[0-9]+')
         THEN coalesce(TRY_CAST(trim(store) AS INTEGER), 0) ELSE 0 END AS store_n,
    CASE WHEN upper(trans_type) IN ('DUTYFREE', 'DF') THEN 'DF' ELSE 'DP' END AS tt,
    transaction_id
  FROM pos_lines
  WHERE view_type = 'RetailTransactionStockView'
    AND upper(action) IN ('SELL', 'RETURN')
    AND coalesce(trim(sku), '') <> ''
    AND coalesce(trim(store), '') <> ''
    AND coalesce(trim(txn_kind), '') <> ''
),
keys AS (SELECT DISTINCT upper(drawer) AS kd, store AS ks, upper(duty_type) AS kt FROM store_map)
SELECT drawer, store_n AS store, tt AS trans_type,
  CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT transaction_id) AS BIGINT) AS transactions
FROM lines
WHERE NOT EXISTS (SELECT 1 FROM keys WHERE kd = upper(lines.drawer) AND ks = lines.store_n AND kt = lines.tt)
GROUP BY drawer, store_n, tt
