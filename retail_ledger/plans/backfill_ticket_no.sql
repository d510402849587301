-- Missing ticket numbers from unambiguous POS (drawer, seq) keys.
WITH lk AS (
  SELECT upper(trim(drawer)) AS kd, seq, count(DISTINCT (site, ticket)) AS tickets,
    arg_min(site || drawer || CAST(ticket AS VARCHAR), (site, ticket, drawer)) AS ticket_no
  FROM (SELECT DISTINCT drawer, seq, site, ticket FROM pos_lines)
  GROUP BY 1, 2
)
SELECT s.txn_key, s.line_no, lk.ticket_no
FROM store_sales s JOIN lk ON lk.kd = upper(trim(s.drawer)) AND lk.seq = s.seq
WHERE (s.ticket_no IS NULL OR s.ticket_no = '') AND lk.tickets = 1
