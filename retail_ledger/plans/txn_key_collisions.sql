-- Transaction keys produced by two or more (store, drawer, seq) triples.
SELECT concat_ws('', store, drawer, CAST(seq AS VARCHAR)) AS txn_key,
  CAST(count(DISTINCT (store, drawer, seq)) AS INTEGER) AS sources,
  CAST(count(DISTINCT transaction_id) AS BIGINT) AS transactions
FROM pos_lines
WHERE store IS NOT NULL AND drawer IS NOT NULL AND seq IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT (store, drawer, seq)) >= 2
