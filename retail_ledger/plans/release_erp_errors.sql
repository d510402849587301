-- Transactions with an ERP rejection, released for another attempt.
SELECT DISTINCT txn_key FROM delivery_errors WHERE contains(message, '[SAP Error]')
