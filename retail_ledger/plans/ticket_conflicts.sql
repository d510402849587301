-- (drawer, seq) keys of the POS view that carry more than one (site, ticket).
SELECT upper(trim(drawer)) AS drawer, seq,
  CAST(count(DISTINCT (site, ticket)) AS INTEGER) AS tickets,
  CAST(count(DISTINCT {'s': store}) AS INTEGER) AS stores
FROM pos_lines
GROUP BY 1, 2
HAVING count(DISTINCT (site, ticket)) >= 2
