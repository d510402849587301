"""Documents due to be sent, on hand-built tables; every ERP reply here is made up for the test."""

import dataclasses
import json
from retail_ledger.plans import backfills
from tests.tables import base_doc, empty_tables, invoice, payment, sale, stock, store_row, tender
from tests.test_runs_and_backfills import pos

ALL = ["tender_map", "store_payments", "daily_invoices", "base_docs", "erp_replies", "stock_replies", "delivery_errors"]


def reply(reply_id, kind, key, ok=True, attempt=1):
    body = {"DocEntry": 4000 + reply_id, "DocNum": 900 + reply_id} if ok else {"error": {"message": {"value": "Closed"}}}
    return {"reply_id": reply_id, "doc_kind": kind, "doc_key": key, "attempt": attempt, "http_status": 201 if ok else 400,
            "received_at": "2026-01-01T00:00:00", "body": json.dumps(body)}


def case(spark):
    def on(day):
        return f"2025-12-{day}T00:00:00"

    return empty_tables(
        spark, ALL,
        store_map=[store_row("W1")],
        stock_replies=[stock("P1", "W1", 100)],
        store_sales=[
            sale("NEW", 1, "P1", 2, business_date=on(10)),
            sale("ACCEPTED", 1, "P1", 1, business_date=on(11)),
            sale("REJECTED", 1, "P1", 1, business_date=on(12)),
            sale("BILLED", 1, "P1", 5, business_date=on(13), doc_num=1, doc_entry=70),
            sale("OPEN", 1, "P1", 1000, business_date=on(13)),
        ],
        base_docs=[base_doc("DeliveryNotes", 4001, [(0, "bost_Open")])],
        store_payments=[payment(1, "BILLED", "CA", -1, doc_date="2025-12-13", is_change=True),
                        payment(2, "BILLED", "CA", 5, doc_date="2025-12-13")],
        tender_map=[tender("CA", "100", "Cash")],
        erp_replies=[
            reply(1, "DeliveryNotes", "ACCEPTED"), reply(2, "DeliveryNotes", "REJECTED", ok=False),
            reply(3, "Invoices", "C10|2025-12-13|DF"),
        ],
    )


def test_repeated_sales_keys_are_filled_from_their_own_pos_lines(spark):
    sales = [
        sale("K", 1, "P1", 1, seq=1, duty_type=None, sales_tax=None, ticket_no=None),
        sale("K", 1, "P1", 1, seq=2, duty_type=None, sales_tax=None, ticket_no=None),
        sale("K", 1, "P1", 1, seq=3, duty_type="DP", sales_tax=9, ticket_no="KEEP"),
    ]
    lines = [pos("1", 1, 1, "DutyFree"), pos("1", 2, 1, "DutyPaid", ticket=8, grand_total=7)]
    root = empty_tables(spark, [], store_sales=sales, pos_lines=lines)

    def after(step, column):
        return {r.seq: r[column] for r in backfills.next_sales(spark, root, step).collect()}

    assert after("duty_type", "duty_type") == {1: "DF", 2: "DP", 3: "DP"}
    assert after("duty_repair", "duty_type") == {1: "DF", 2: "DP", 3: "DP"}
    assert after("sales_tax", "sales_tax") == {1: 1, 2: 3, 3: 9}
    assert after("ticket_no", "ticket_no") == {1: "S117", 2: "S118", 3: "KEEP"}
