-- ERP document lines against the sales lines posted to each document.
WITH docs AS (
  SELECT doc_kind, doc_entry, max(coalesce(len(lines), 0)) AS erp_lines,
    max(coalesce(len(list_filter(lines, lambda x: x.LineStatus = 'bost_Close')), 0)) AS closed_lines
  FROM (
    SELECT doc_kind, doc_entry,
      CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN from_json(json_extract(body, '$.DocumentLines'), '[{"LineNum":"INTEGER","ItemCode":"VARCHAR","LineStatus":"VARCHAR"}]') END AS lines
    FROM base_docs WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
  GROUP BY 1, 2
),
kinds AS (
  SELECT txn_key,
    CASE WHEN arg_min(modifier, (line_no, business_date, sku, modifier)) = 1 THEN 'Returns' ELSE 'DeliveryNotes' END AS doc_kind
  FROM store_sales GROUP BY txn_key
),
counted AS (
  SELECT k.doc_kind, s.doc_entry, count(*) AS sales_lines
  FROM store_sales s JOIN kinds k USING (txn_key)
  WHERE s.doc_num > 0 AND NOT coalesce(upper(trim(s.sku)) = 'ECOFEE', false)
  GROUP BY 1, 2
)
SELECT d.doc_kind, d.doc_entry, CAST(d.erp_lines AS INTEGER) AS erp_lines,
  CAST(d.closed_lines AS INTEGER) AS closed_lines, CAST(coalesce(c.sales_lines, 0) AS BIGINT) AS sales_lines,
  d.erp_lines = coalesce(c.sales_lines, 0) AS matches
FROM docs d LEFT JOIN counted c ON c.doc_kind = d.doc_kind AND c.doc_entry = d.doc_entry
