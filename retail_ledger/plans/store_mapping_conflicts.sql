-- Store keys naming two or more accounts, with the first row by (warehouse, card_code).
SELECT drawer, store, upper(duty_type) AS duty_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT upper(card_code)) AS INTEGER) AS accounts,
  arg_min(warehouse, (warehouse, card_code)) AS first_warehouse,
  arg_min(card_code, (warehouse, card_code)) AS first_card_code
FROM store_map
GROUP BY 1, 2, 3
HAVING count(DISTINCT upper(card_code)) >= 2
