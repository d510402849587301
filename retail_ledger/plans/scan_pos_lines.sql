-- The POS line view, every row, txn_kind left out.
SELECT * EXCLUDE (txn_kind) FROM pos_lines
