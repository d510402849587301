-- Lines of readable posted deliveries and returns.
SELECT DISTINCT doc_kind, doc_entry, doc_num, l.LineNum AS line_num, l.ItemCode AS item_code,
  l.LineStatus AS line_status, l.LineStatus IS DISTINCT FROM 'bost_Close' AS is_open
FROM (
  SELECT doc_kind, doc_entry,
    CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(json_extract_string(body, '$.DocNum') AS BIGINT) END AS doc_num,
    unnest(CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN from_json(json_extract(body, '$.DocumentLines'), '[{"LineNum":"INTEGER","ItemCode":"VARCHAR","LineStatus":"VARCHAR"}]') END) AS l
  FROM base_docs WHERE http_status = 200)
