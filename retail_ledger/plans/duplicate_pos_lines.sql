-- POS line keys delivered more than once, with copies and distinct versions.
WITH versions AS (SELECT *, count(*) AS c FROM pos_lines GROUP BY ALL)
SELECT transaction_id, item_line_id, CAST(sum(c) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM versions
GROUP BY transaction_id, item_line_id
HAVING sum(c) >= 2
