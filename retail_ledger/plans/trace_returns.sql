-- Each returned line against the sales of the ticket it names.
WITH pos AS (
  SELECT DISTINCT * FROM pos_lines
  WHERE view_type = 'RetailTransactionStockView' AND upper(action) IN ('SELL', 'RETURN')
    AND trim(sku) <> '' AND trim(store) <> '' AND trim(txn_kind) <> ''
),
sales AS (SELECT drawer, ticket, upper(trim(sku)) AS code, qty FROM pos WHERE upper(action) = 'SELL'),
refs AS (
  SELECT *, upper(trim(sku)) AS code, coalesce(trim(orig_drawer), '') = '' OR coalesce(trim(orig_ticket), '') = '' AS blank,
    CASE WHEN regexp_full_match(trim(orig_ticket), '[+-]?[0-9]+') THEN TRY_CAST(trim(orig_ticket) AS INTEGER) END AS number
  FROM pos WHERE upper(action) = 'RETURN'
),
summed AS (
  SELECT r.*,
    EXISTS (SELECT 1 FROM sales s WHERE s.drawer = r.orig_drawer AND s.ticket = r.number) AS known,
    (SELECT sum(s.qty) FROM sales s WHERE s.drawer = r.orig_drawer AND s.ticket = r.number AND s.code = r.code) AS sold,
    sum(abs(qty)) OVER (PARTITION BY orig_drawer, number, code) AS returned
  FROM refs r
)
SELECT transaction_id, item_line_id, sku,
  CAST(CASE WHEN NOT blank AND known THEN coalesce(sold, 0) END AS DECIMAL(28, 4)) AS sold_qty,
  CAST(CASE WHEN NOT blank AND known THEN returned END AS DECIMAL(28, 4)) AS returned_qty,
  CASE WHEN blank THEN 'no_reference' WHEN NOT known THEN 'unknown_ticket' WHEN sold IS NULL THEN 'sku_not_sold'
       WHEN returned > sold THEN 'over_returned' ELSE 'matched' END AS status
FROM summed
