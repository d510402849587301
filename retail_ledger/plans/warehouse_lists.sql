-- Candidate warehouses per store key, trimmed, upper-cased, distinct and ascending.
SELECT drawer, store, upper(duty_type) AS duty_type,
  coalesce(list_sort(list_distinct(list(upper(trim(warehouse))) FILTER (WHERE upper(trim(warehouse)) <> ''))),
           CAST([] AS VARCHAR[])) AS warehouses
FROM store_map GROUP BY 1, 2, 3
