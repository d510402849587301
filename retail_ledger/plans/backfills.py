"""Backfill and migration jobs over the sales state, and the doc-number reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ledger.config import DEFAULT, Config
from retail_ledger.functions import sku_in
from retail_ledger.operators import backfills as ops
from retail_ledger.sources.replies import parse_doc_lookups as decode_lookups
from retail_ledger.sources.tables import Tables


def backfill_doc_entry(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Missing document entries of posted lines, resolved from lookups by number."""
    t = Tables(spark, root)
    return ops.resolve_doc_entries(t.store_sales, t.doc_lookups)


def parse_doc_lookups(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Each looked-up document number with the entry the ERP returned, or null."""
    return decode_lookups(Tables(spark, root).doc_lookups).distinct()


def backfill_ticket_no(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Missing ticket numbers filled from the POS view; ambiguous keys are skipped."""
    t = Tables(spark, root)
    return ops.fill_ticket_no(t.store_sales, t.pos_lines)


def migrate_duty_type(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Null line duty types filled from the POS view."""
    t = Tables(spark, root)
    return ops.migrate_duty_type(t.store_sales, t.pos_lines)


def repair_duty_type(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Line duty types recomputed for every row matching the POS view."""
    t = Tables(spark, root)
    return ops.repair_duty_type(t.store_sales, t.pos_lines)


def duty_counts(sales: DataFrame) -> DataFrame:
    return sales.groupBy("duty_type", "trans_type").agg(F.count(F.lit(1)).alias("n"))


def duty_distribution(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Row counts of the sales table by line and transaction duty type."""
    return duty_counts(Tables(spark, root).store_sales)


def backfill_sales_tax(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Null transaction sales tax filled from the POS header totals."""
    t = Tables(spark, root)
    return ops.backfill_sales_tax(t.store_sales, t.pos_lines)


def rekey_transactions(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Keys the re-key rewrites in sales, errors and payments, with row counts."""
    t = Tables(spark, root)
    return ops.rekey_changes(t.store_sales, t.delivery_errors, t.store_payments)


def sample_rekeyed(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Five sales rows after the re-key, to inspect it."""
    sales = ops.rekeyed_sales(Tables(spark, root).store_sales)
    return (
        sales.orderBy("txn_key", "line_no", "business_date", "sku", "qty")
        .limit(5)
        .select("txn_key", "line_no", "store", "drawer", "seq")
    )


def shared_doc_numbers(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Posted document numbers held by more than one transaction."""
    return documents_sharing_numbers(Tables(spark, root).store_sales)


def documents_sharing_numbers(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(F.col("doc_num") > 0)
        .groupBy("doc_num")
        .agg(
            F.count_distinct("txn_key").alias("transactions"),
            F.bool_or(F.col("modifier") == 0).alias("has_sale"),
            F.bool_or(F.col("modifier") == 1).alias("has_return"),
            F.count_distinct("doc_entry").cast("int").alias("entries"),
        )
        .filter("transactions >= 2")
    )


def mixed_transactions(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Loaded transactions mixing sale and return lines."""
    sales = Tables(spark, root).store_sales
    first = F.min(F.struct("line_no", "business_date", "sku", "modifier"))
    return (
        sales.groupBy("txn_key")
        .agg(
            F.count_if(F.col("modifier") == 0).alias("sale_lines"),
            F.count_if(F.col("modifier") == 1).alias("return_lines"),
            (first.getField("modifier") == 1).alias("first_is_return"),
        )
        .filter("sale_lines > 0 AND return_lines > 0")
    )


def document_totals(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Quantity, amount and fee totals of each posted delivery or return."""
    sales = Tables(spark, root).store_sales.filter(F.col("doc_num") > 0)
    fee = sku_in("sku", cfg.fee_sku)
    first = F.min(F.struct("line_no", "business_date", "sku", "modifier"))
    zero = F.lit(0)
    return sales.groupBy("txn_key", "doc_num").agg(
        F.max("doc_entry").alias("doc_entry"),
        (first.getField("modifier") == 1).alias("is_return"),
        F.count_if(~fee).alias("lines"),
        F.coalesce(F.sum(F.when(~fee, F.abs("qty"))), zero).cast("decimal(28,4)").alias("quantity"),
        F.coalesce(F.sum(F.when(~fee, F.abs("ext_amount"))), zero).cast("decimal(28,4)").alias("amount"),
        F.coalesce(F.sum(F.when(fee, F.abs("ext_amount"))), zero).cast("decimal(28,4)").alias("fee"),
    )


def next_sales(spark: SparkSession, root: str, step: str, cfg: Config = DEFAULT) -> DataFrame:
    """The sales table after one backfill ``step``, ready to be written to a new location.

    Steps: ``doc_entry`` (keyed on doc_num, every row with that number), ``ticket_no``,
    ``duty_type`` (null duties only), ``duty_repair`` (every matching row),
    ``sales_tax`` and ``rekey``.
    """
    t = Tables(spark, root)
    sales = t.store_sales
    if step == "doc_entry":
        found = ops.resolve_doc_entries(sales, t.doc_lookups).select("doc_num", "doc_entry")
        return ops.apply_updates(sales, found, ["doc_num"], ["doc_entry"])
    if step == "rekey":
        return ops.rekeyed_sales(sales)
    return ops.sales_with_pos_values(sales, t.pos_lines, step)


def doc_entry_hits(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Hits and misses of the document-entry backfill: (outcome, n) over the missing numbers."""
    t = Tables(spark, root)
    targets = ops.docs_missing_entry(t.store_sales)
    found = ops.resolve_doc_entries(t.store_sales, t.doc_lookups).select("doc_num", F.lit(True).alias("hit"))
    return (
        targets.join(found, "doc_num", "left")
        .groupBy(F.when(F.col("hit"), "hit").otherwise("miss").alias("outcome"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def backfill_summary(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """How many documents and rows the document-entry and ticket backfills fill, skip or miss."""
    t = Tables(spark, root)
    entries = doc_entry_hits(spark, root, cfg).select(
        F.lit("doc_entry").alias("backfill"),
        F.when(F.col("outcome") == "hit", "updated").otherwise("missed").alias("outcome"), "n",
    )
    missing = t.store_sales.filter(F.col("ticket_no").isNull() | (F.col("ticket_no") == "")).select(
        F.upper(F.trim("drawer")).alias("k_drawer"), "seq"
    )
    outcome = F.when(F.col("conflict"), "conflict").when(~F.col("conflict"), "updated").otherwise("missed")
    tickets = (
        missing.join(ops.ticket_lookup(t.pos_lines), ["k_drawer", "seq"], "left")
        .groupBy(F.lit("ticket_no").alias("backfill"), outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return entries.unionByName(tickets)


def duty_repair_report(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Row counts by (duty_type, trans_type) of the sales table after the duty repair."""
    return duty_counts(next_sales(spark, root, "duty_repair", cfg))


def rekeyed_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The next sales, errors and payments tables after the re-key, to be written together."""
    t = Tables(spark, root)
    return (
        ops.rekeyed_sales(t.store_sales),
        ops.rekeyed_children(t.delivery_errors, t.store_sales),
        ops.rekeyed_children(t.store_payments, t.store_sales),
    )
