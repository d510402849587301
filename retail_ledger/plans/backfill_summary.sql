-- Documents and rows that the document-entry and ticket backfills fill, skip or miss.
WITH targets AS (
  SELECT doc_num, CASE WHEN max(modifier) = 1 THEN 'Returns' ELSE 'DeliveryNotes' END AS kind
  FROM store_sales WHERE doc_num > 0 AND doc_entry IS NULL GROUP BY doc_num
),
found AS (
  SELECT DISTINCT doc_kind, doc_num FROM doc_lookups
  WHERE CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.value[0].DocEntry') AS BIGINT) END IS NOT NULL
),
tickets AS (
  SELECT upper(trim(drawer)) AS k, seq, count(DISTINCT (site, ticket)) AS n FROM pos_lines GROUP BY 1, 2
)
SELECT 'doc_entry' AS backfill, CASE WHEN f.doc_num IS NULL THEN 'missed' ELSE 'updated' END AS outcome, count(*) AS n
FROM targets t LEFT JOIN found f ON f.doc_kind = t.kind AND f.doc_num = t.doc_num GROUP BY ALL
UNION ALL
SELECT 'ticket_no', CASE WHEN t.n > 1 THEN 'conflict' WHEN t.n = 1 THEN 'updated' ELSE 'missed' END, count(*)
FROM store_sales s LEFT JOIN tickets t ON t.k = upper(trim(s.drawer)) AND t.seq = s.seq
WHERE coalesce(s.ticket_no, '') = '' GROUP BY ALL
