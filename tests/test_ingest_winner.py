"""Which POS line loads where several share a key."""

from retail_ledger.config import DEFAULT
from retail_ledger.operators.ingest import classify_pos_lines
from retail_ledger.sources.tables import Tables
from tests.tables import empty_tables, store_row


def _line(transaction_id, store, seq, duty_type="DF", trans_type="DF"):
    return {
        "transaction_id": transaction_id, "item_line_id": 1, "line_no": 1, "store": store, "drawer": "1", "seq": seq,
        "view_type": "RetailTransactionStockView", "action": "SELL", "sku": "A", "txn_kind": "SALE",
        "trans_type": trans_type, "duty_type": duty_type,
    }


def test_a_line_that_cannot_load_never_keeps_another_from_loading(spark):
    # The first four share a key; store 10 is mapped for duty-free sales only.
    lines = [_line(1, "10", 5, "DF", "DP"), _line(2, "10", 5, "DP", "DP"), _line(3, "10", 5), _line(4, "10", 5), _line(5, "10", 6, "DP", "DP")]
    t = Tables(spark, empty_tables(spark, ["store_sales"], pos_lines=lines, store_map=[store_row("W1")]))
    rows = classify_pos_lines(t.pos_lines, t.store_sales, t.store_map, DEFAULT).collect()
    assert {r.transaction_id: r.disposition for r in rows} == {1: "duplicate", 2: "duplicate", 3: "new", 4: "duplicate", 5: "unmapped"}
