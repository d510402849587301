"""Small hand-written tables written as Parquet, so that jobs run on them as on real data."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

from retail_ledger.schemas import TABLES


def _coerce(value, data_type):
    name = data_type.typeName()
    if value is None:
        return None
    if name == "decimal" and not isinstance(value, Decimal):
        return Decimal(str(value))
    if name in ("timestamp_ntz", "timestamp") and isinstance(value, str):
        return datetime.fromisoformat(value)
    if name == "date" and isinstance(value, str):
        return date.fromisoformat(value)
    return value


def write_tables(spark, **tables: list[dict]) -> str:
    """Write each ``name=[row dicts]`` as ``<root>/<name>.parquet``; unset columns are null."""
    root = tempfile.mkdtemp(prefix="retail-ledger-case-")
    for name, rows in tables.items():
        schema = TABLES[name]
        data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def empty_tables(spark, names: list[str], **tables: list[dict]) -> str:
    """As :func:`write_tables`, with the tables in ``names`` present but empty unless given."""
    return write_tables(spark, **{**{n: [] for n in names}, **tables})


def sale(txn_key, line_no, sku, qty, **kw) -> dict:
    """A pending sales line of store 10, drawer 1, duty free, unless overridden."""
    row = {
        "txn_key": txn_key, "line_no": line_no, "company": "3", "seq": 1, "void_flag": 0, "modifier": 0,
        "business_date": "2025-12-10T00:00:00", "store": "10", "drawer": "1", "sku": sku, "qty": qty,
        "list_price": 1, "ext_amount": qty, "untaxed_amount": qty, "orig_ticket": "-1", "orig_drawer": "0",
        "trans_type": "DF", "tax_code": "T", "duty_type": "DF", "ticket_no": "T1", "sales_tax": 0,
    }
    row.update(kw)
    return row


def stock(sku, warehouse, in_stock, committed=0) -> dict:
    body = (
        '{"ItemCode": "%s", "ItemWarehouseInfoCollection": [{"WarehouseCode": "%s", "InStock": %s, "Committed": %s}]}'
        % (sku, warehouse, in_stock, committed)
    )
    return {"sku": sku, "warehouse": warehouse, "fetched_at": "2025-12-20T00:00:00", "http_status": 200, "body": body}


def store_row(warehouse, card_code="C10", drawer="1", store=10, company="3", duty_type="DF") -> dict:
    return {"warehouse": warehouse, "card_code": card_code, "drawer": drawer, "store": store, "company": company,
            "duty_type": duty_type}


def base_doc(kind, entry, lines, expenses=None, status=200) -> dict:
    """A stored ERP reply for a posted document: ``lines`` are (LineNum, LineStatus) pairs."""
    import json

    body = {"DocEntry": entry, "DocNum": entry - 1000, "DocumentLines": [
        {"LineNum": n, "ItemCode": "P1", **({"LineStatus": st} if st is not None else {})} for n, st in lines
    ]}
    if expenses is not None:
        body["DocumentAdditionalExpenses"] = [
            {"ExpenseCode": c, "LineTotal": a, "TaxCode": "T", "DistMethod": "aedm_None", "Billable": "tNO",
             "VatGroup": None} for c, a in expenses
        ]
    return {"doc_kind": kind, "doc_entry": entry, "fetched_at": "2026-01-01T00:00:00", "http_status": status,
            "body": json.dumps(body)}


def invoice(card_code, doc_date, trans_type, invoice_num=None, invoice_entry=None, payment_num=None, **kw) -> dict:
    row = {"invoice_id": 1, "company": 3, "card_code": card_code, "branch_id": 3, "doc_date": doc_date,
           "trans_type": trans_type, "invoice_num": invoice_num, "invoice_entry": invoice_entry,
           "payment_num": payment_num, "created_at": "2025-12-20T00:00:00"}
    row.update(kw)
    return row


def payment(pid, txn_key, tender_id, amount, doc_date="2025-12-10", **kw) -> dict:
    row = {"payment_id": pid, "company": 3, "txn_key": txn_key, "transaction_id": pid, "tender_id": tender_id,
           "amount": amount, "currency": "USD", "line_type": "TenderMerch", "is_change": False, "site": "S",
           "drawer": "1", "business_date": doc_date, "created_at": "2025-12-20T00:00:00"}
    row.update(kw)
    return row


def tender(tender_id, account, payment_type) -> dict:
    return {"tender_id": tender_id, "account": account, "payment_type": payment_type, "description": None}
