-- Posted document numbers held by two or more transactions.
SELECT doc_num, CAST(count(DISTINCT txn_key) AS BIGINT) AS transactions, bool_or(modifier = 0) AS has_sale,
  bool_or(modifier = 1) AS has_return, CAST(count(DISTINCT doc_entry) AS INTEGER) AS entries
FROM store_sales WHERE doc_num > 0
GROUP BY doc_num HAVING count(DISTINCT txn_key) >= 2
