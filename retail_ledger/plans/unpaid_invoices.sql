-- Posted sales invoices awaiting payment, with age.
SELECT card_code, doc_date, trans_type, invoice_entry, CAST(DATE '2026-01-01' - doc_date AS INTEGER) AS days_open
FROM daily_invoices
WHERE invoice_num > 0 AND invoice_entry IS NOT NULL AND payment_num IS NULL
