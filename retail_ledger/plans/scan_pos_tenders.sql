-- Tenders of the invoice window, normalised.
SELECT transaction_id, tender_id, amount, currency, line_type, coalesce(is_change, false) AS is_change, site,
  CAST(drawer AS VARCHAR) AS drawer, CAST(business_date AS DATE) AS business_date
FROM pos_tenders
WHERE CAST(business_date AS DATE) BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'
