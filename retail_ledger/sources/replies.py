"""Decoders of ERP replies kept as tables of raw JSON bodies.

The ERP is never called from here: a reply stored as a row (status and body) becomes
typed columns through ``from_json`` and JSON-path extraction, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_ledger.functions import sku_code, trimmed


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DecimalType(18, 4)

STOCK_BODY = _fields(
    ("ItemCode", _S),
    ("ItemWarehouseInfoCollection", T.ArrayType(_fields(("WarehouseCode", _S), ("InStock", _D), ("Committed", _D)))),
)

BASE_DOC_BODY = _fields(
    ("DocEntry", _L),
    ("DocNum", _L),
    ("DocumentLines", T.ArrayType(_fields(("LineNum", _I), ("ItemCode", _S), ("LineStatus", _S)))),
    (
        "DocumentAdditionalExpenses",
        T.ArrayType(
            _fields(
                ("ExpenseCode", _I), ("LineTotal", _D), ("TaxCode", _S), ("DistMethod", _S),
                ("Billable", _S), ("VatGroup", _S),
            )
        ),
    ),
)

LOOKUP_BODY = _fields(("value", T.ArrayType(_fields(("DocEntry", _L), ("DocNum", _L)))))

CLOSED_LINE = "bost_Close"


def is_json_object(body: Column) -> Column:
    """True when the body parses as a JSON object."""
    return F.json_object_keys(body).isNotNull()


def is_success(status: Column) -> Column:
    return status.between(200, 299)


def parse_stock(stock_replies: DataFrame) -> DataFrame:
    """One row per reply: stock of the requested warehouse, found by code ignoring case.

    The first entry in array order whose code equals the requested warehouse wins;
    ``available`` is in-stock minus committed (missing values read as 0) and 0 when the
    warehouse is not found or the reply is an error.  It may be negative.  The body is
    parsed once into the matching entry, and every output column reads that entry.
    """
    ok = (F.col("http_status") == 200) & is_json_object(F.col("body"))
    entries = F.from_json("body", STOCK_BODY).getField("ItemWarehouseInfoCollection")
    match = F.get(
        F.filter(entries, lambda e: F.upper(e.getField("WarehouseCode")) == F.upper(F.col("warehouse"))), 0
    )
    parsed = stock_replies.select("sku", "warehouse", F.when(ok, match).alias("m"))
    found = F.col("m").isNotNull()
    in_stock = F.col("m.InStock")
    committed = F.col("m.Committed")
    available = F.when(found, F.coalesce(in_stock, F.lit(0)) - F.coalesce(committed, F.lit(0))).otherwise(F.lit(0))
    return parsed.select(
        "sku",
        "warehouse",
        found.alias("found"),
        in_stock.cast("decimal(18,4)").alias("in_stock"),
        committed.cast("decimal(18,4)").alias("committed"),
        available.cast("decimal(18,4)").alias("available"),
    )


def stock_snapshot(stock_replies: DataFrame) -> DataFrame:
    """Available stock per (SKU code, upper-cased warehouse), one row per pair.

    Replies for one pair are copies of each other, so any of them may stand for the pair;
    the maximum makes the choice deterministic.
    """
    parsed = parse_stock(stock_replies)
    return parsed.groupBy(
        sku_code("sku").alias("sku_code"), F.upper(trimmed("warehouse")).alias("wh")
    ).agg(F.max("available").alias("available"))


def _base_docs_ok(base_docs: DataFrame) -> DataFrame:
    return base_docs.filter((F.col("http_status") == 200) & is_json_object(F.col("body"))).withColumn(
        "doc", F.from_json("body", BASE_DOC_BODY)
    )


def parse_base_docs(base_docs: DataFrame) -> DataFrame:
    """One row per line of each readable posted delivery or return; a missing array gives none."""
    return (
        _base_docs_ok(base_docs)
        .select("doc_kind", "doc_entry", F.col("doc.DocNum").alias("doc_num"),
                F.explode("doc.DocumentLines").alias("line"))
        .select(
            "doc_kind",
            "doc_entry",
            "doc_num",
            F.col("line.LineNum").alias("line_num"),
            F.col("line.ItemCode").alias("item_code"),
            F.col("line.LineStatus").alias("line_status"),
            (~F.col("line.LineStatus").eqNullSafe(F.lit(CLOSED_LINE))).alias("is_open"),
        )
    )


def parse_base_expenses(base_docs: DataFrame) -> DataFrame:
    """One row per additional expense of each readable document, with its array position."""
    return _base_docs_ok(base_docs).select(
        "doc_kind", "doc_entry", F.posexplode("doc.DocumentAdditionalExpenses").alias("pos", "e")
    ).select(
        "doc_kind",
        "doc_entry",
        "pos",
        F.col("e.ExpenseCode").alias("expense_code"),
        F.col("e.LineTotal").alias("line_total"),
        F.col("e.TaxCode").alias("tax_code"),
        F.col("e.DistMethod").alias("dist_method"),
        F.col("e.Billable").alias("billable"),
        F.col("e.VatGroup").alias("vat_group"),
    )


def parse_erp_replies(erp_replies: DataFrame) -> DataFrame:
    """Create replies as success (document number and entry) or failure (a message).

    The message is ``error.message.value`` when present, else the raw body unchanged.
    """
    body = F.col("body")
    json_ok = is_json_object(body)
    doc_num = F.get_json_object(body, "$.DocNum").try_cast("bigint")
    doc_entry = F.get_json_object(body, "$.DocEntry").try_cast("bigint")
    ok = is_success(F.col("http_status")) & json_ok & doc_num.isNotNull() & doc_entry.isNotNull()
    message = F.coalesce(F.get_json_object(body, "$.error.message.value"), body)
    return erp_replies.select(
        "reply_id",
        "doc_kind",
        "doc_key",
        "attempt",
        ok.alias("ok"),
        F.when(ok, doc_num).alias("doc_num"),
        F.when(ok, doc_entry).alias("doc_entry"),
        F.when(~ok, message).alias("error"),
        "received_at",
    )


def latest_replies(erp_replies: DataFrame, kinds: list[str], by_kind: bool = True) -> DataFrame:
    """The reply that counts per document: the latest by (attempt, received_at, reply_id)."""
    parsed = parse_erp_replies(erp_replies.filter(F.col("doc_kind").isin(*kinds)))
    keys = ["doc_kind", "doc_key"] if by_kind else ["doc_key"]
    w = Window.partitionBy(*keys).orderBy(
        F.col("attempt").desc(), F.col("received_at").desc(), F.col("reply_id").desc()
    )
    return parsed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def parse_doc_lookups(doc_lookups: DataFrame) -> DataFrame:
    """Entry of the first document a number lookup returned; null when none or unreadable."""
    first = F.get(F.from_json("body", LOOKUP_BODY).getField("value"), 0)
    entry = F.when(is_json_object(F.col("body")), first.getField("DocEntry"))
    return doc_lookups.select("doc_kind", "doc_num", entry.alias("doc_entry"))
