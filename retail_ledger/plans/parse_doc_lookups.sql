-- Entry of the first document each number lookup returned.
SELECT DISTINCT doc_kind, doc_num,
  CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(json_extract_string(body, '$.value[0].DocEntry') AS BIGINT) END AS doc_entry
FROM doc_lookups
