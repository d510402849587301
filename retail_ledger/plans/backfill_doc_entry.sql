-- Missing document entries resolved from lookups of the right kind.
WITH targets AS (
  SELECT doc_num, max(modifier) = 1 AS is_return FROM store_sales
  WHERE doc_num > 0 AND doc_entry IS NULL GROUP BY doc_num
),
found AS (
  SELECT doc_kind, doc_num, max(doc_entry) AS doc_entry FROM (
    SELECT doc_kind, doc_num,
      CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(json_extract_string(body, '$.value[0].DocEntry') AS BIGINT) END AS doc_entry
    FROM doc_lookups)
  WHERE doc_entry IS NOT NULL GROUP BY 1, 2
),
counts AS (SELECT doc_num, count(*) AS rows_updated FROM store_sales GROUP BY doc_num)
SELECT t.doc_num, t.is_return, f.doc_entry, CAST(c.rows_updated AS BIGINT) AS rows_updated
FROM targets t
JOIN found f ON f.doc_num = t.doc_num AND f.doc_kind = CASE WHEN t.is_return THEN 'Returns' ELSE 'DeliveryNotes' END
JOIN counts c ON c.doc_num = t.doc_num
