-- Keys rewritten by the re-key in each table, with row counts.
WITH own AS (SELECT txn_key AS old_key, store || drawer || CAST(seq AS VARCHAR) AS new_key FROM store_sales),
keymap AS (SELECT old_key, min(new_key) AS mapped_key FROM own WHERE new_key IS NOT NULL GROUP BY old_key),
rows AS (
  SELECT 'store_sales' AS table_name, old_key, new_key FROM own
  UNION ALL
  SELECT 'delivery_errors', e.txn_key, k.mapped_key FROM delivery_errors e JOIN keymap k ON k.old_key = e.txn_key
  UNION ALL
  SELECT 'store_payments', p.txn_key, k.mapped_key FROM store_payments p JOIN keymap k ON k.old_key = p.txn_key
)
SELECT table_name, old_key, new_key, CAST(count(*) AS BIGINT) AS rows
FROM rows WHERE new_key IS NOT NULL AND new_key <> old_key
GROUP BY 1, 2, 3
