"""Declared schemas of every table the jobs read.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
TS = T.TimestampNTZType()


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": TS,
    "decimal(18,4)": MONEY,
    "decimal(18,2)": T.DecimalType(18, 2),
}


def _struct(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type, ..."`` using the types above."""
    fields = []
    for part in spec.replace("decimal(18,4)", "decimal(18;4)").replace("decimal(18,2)", "decimal(18;2)").split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.replace(";", ",")], True))
    return T.StructType(fields)


POS_LINES = _struct(
    "transaction_id bigint, seq bigint, item_line_id int, line_no int, line_number int, ticket int, "
    "business_date timestamp_ntz, site string, store string, drawer string, view_type string, "
    "trans_type string, action string, sku string, description string, duty_type string, "
    "inventory_location string, tax_code string, orig_drawer string, orig_ticket string, txn_kind string, "
    "qty decimal(18,4), list_price decimal(18,4), ext_amount decimal(18,4), untaxed_amount decimal(18,4), "
    "grand_total decimal(18,4), net_total decimal(18,4)"
)

POS_TENDERS = _struct(
    "transaction_id bigint, tender_id string, amount decimal(18,4), currency string, line_type string, "
    "is_change boolean, site string, drawer string, business_date timestamp_ntz"
)

STORE_MAP = _struct(
    "warehouse string, card_code string, drawer string, store int, company string, duty_type string"
)

TENDER_MAP = _struct("tender_id string, account string, payment_type string, description string")

STORE_SALES = _struct(
    "txn_key string, line_no int, company string, seq bigint, void_flag int, modifier int, "
    "business_date timestamp_ntz, store string, drawer string, sku string, description string, "
    "qty decimal(18,4), list_price decimal(18,4), ext_amount decimal(18,4), untaxed_amount decimal(18,4), "
    "orig_ticket string, orig_drawer string, trans_type string, tax_code string, duty_type string, "
    "ticket_no string, warehouse string, doc_num bigint, doc_entry bigint, sales_tax decimal(18,4)"
)

DELIVERY_ERRORS = _struct(
    "txn_key string, line_no int, company string, void_flag int, modifier int, store string, "
    "business_date timestamp_ntz, sku string, description string, qty decimal(18,4), "
    "list_price decimal(18,4), ext_amount decimal(18,4), untaxed_amount decimal(18,4), doc_num bigint, "
    "created_at timestamp_ntz, message string"
)

STORE_PAYMENTS = _struct(
    "payment_id bigint, company int, txn_key string, transaction_id bigint, tender_id string, "
    "amount decimal(18,4), currency string, line_type string, is_change boolean, site string, "
    "drawer string, business_date date, created_at timestamp_ntz"
)

DAILY_INVOICES = _struct(
    "invoice_id bigint, company int, card_code string, branch_id int, doc_date date, trans_type string, "
    "invoice_num bigint, invoice_entry bigint, payment_num bigint, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, message string"
)

STOCK_REPLIES = _struct(
    "sku string, warehouse string, fetched_at timestamp_ntz, http_status int, body string"
)

BASE_DOCS = _struct(
    "doc_kind string, doc_entry bigint, fetched_at timestamp_ntz, http_status int, body string"
)

ERP_REPLIES = _struct(
    "reply_id bigint, doc_kind string, doc_key string, attempt int, received_at timestamp_ntz, "
    "http_status int, body string"
)

DOC_LOOKUPS = _struct("doc_kind string, doc_num bigint, fetched_at timestamp_ntz, body string")

# Replies of the ERP that runs have applied, and documents that they have sent.
APPLIED_REPLIES = _struct("reply_id bigint, received_at timestamp_ntz")
SENT_DOCUMENTS = _struct("doc_kind string, doc_key string, attempt int, sent_at timestamp_ntz, body string")

# Tables that only runs write; no data folder has them.
RUN_TABLES: dict[str, T.StructType] = {
    "held_lines": POS_LINES,
    "applied_replies": APPLIED_REPLIES,
    "sent_documents": SENT_DOCUMENTS,
    "archived_sales": STORE_SALES,
    "archived_payments": STORE_PAYMENTS,
}

TABLES: dict[str, T.StructType] = {
    **RUN_TABLES,
    "pos_lines": POS_LINES,
    "pos_tenders": POS_TENDERS,
    "store_map": STORE_MAP,
    "tender_map": TENDER_MAP,
    "store_sales": STORE_SALES,
    "delivery_errors": DELIVERY_ERRORS,
    "store_payments": STORE_PAYMENTS,
    "daily_invoices": DAILY_INVOICES,
    "stock_replies": STOCK_REPLIES,
    "base_docs": BASE_DOCS,
    "erp_replies": ERP_REPLIES,
    "doc_lookups": DOC_LOOKUPS,
}

# Columns that a sales row written before later migrations lacks.
MIGRATED_SALES_COLUMNS = ("doc_entry", "duty_type", "sales_tax")
