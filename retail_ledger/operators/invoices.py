"""Daily invoicing: delivered lines grouped per account, day and duty type, gated and linked.

A group becomes one invoice (sales lines) or one credit note (return lines).  A group is
held while any line of its account-day is still pending or has an open error, and fails
when one of its base documents cannot be read or has no open line.  Groups stay flat
(one row per group, per base document or per base line); nothing nests a day of lines
in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_ledger.config import Config
from retail_ledger.functions import int_or_zero
from retail_ledger.operators.dimensions import KEY, dimension_tables, store_key
from retail_ledger.sources.replies import parse_base_docs, parse_base_expenses
from retail_ledger.sources.tables import day_range

GROUP = ["card_code", "doc_date", "trans_type", "doc_type"]
DAY_KEY = ["card_code", "doc_date", "trans_type"]


def with_accounts(sales: DataFrame, store_map: DataFrame, cfg: Config, how: str = "inner") -> DataFrame:
    """Sales lines joined to every account their (drawer, store, trans_type) maps to.

    A key with two accounts yields the line once per account; ``how="left"`` keeps lines
    without one.  The account map is a small dimension and is broadcast behind a size check.
    """
    accounts = dimension_tables(store_map, cfg).accounts
    keyed = sales.select("*", *store_key(F.col("drawer"), int_or_zero("store"), F.col("trans_type")))
    return keyed.join(accounts, KEY, how).drop(*KEY)


def delivered(sales: DataFrame, cfg: Config) -> DataFrame:
    """Posted lines that carry a document entry and are not excluded from invoicing."""
    return sales.filter(
        (F.col("doc_num") > 0)
        & F.col("doc_entry").isNotNull()
        & (F.col("doc_entry") != F.lit(cfg.excluded_doc_entry))
    )


def in_window(cfg: Config, column: str = "business_date"):
    """Business day within the look-back window; written on the raw timestamp so Parquet can skip."""
    return day_range(column, cfg.window_start, cfg.window_end)


def posted_invoice_keys(invoices: DataFrame) -> DataFrame:
    return invoices.filter(F.col("invoice_num") > 0).select(*DAY_KEY).distinct()


def billable_lines(sales: DataFrame, store_map: DataFrame, cfg: Config) -> DataFrame:
    """Delivered lines with the columns of their invoice group."""
    return with_accounts(delivered(sales, cfg), store_map, cfg).withColumns(
        {
            "doc_date": F.to_date("business_date"),
            "doc_type": F.when(F.col("modifier") == 1, "RET").otherwise("SAL"),
        }
    )


def invoice_candidates(sales: DataFrame, store_map: DataFrame, invoices: DataFrame, cfg: Config) -> DataFrame:
    """Delivered lines of the window with their account, minus account-days already invoiced."""
    lines = billable_lines(sales.filter(in_window(cfg)), store_map, cfg)
    return lines.join(posted_invoice_keys(invoices), DAY_KEY, "left_anti")


def stranded_candidates(sales: DataFrame, store_map: DataFrame, invoices: DataFrame, cfg: Config) -> DataFrame:
    """Delivered lines that never become invoice candidates, with their account and ``reason``.

    These are returns that came after their day's invoice, and lines that were not invoiced
    before their day left the window.
    """
    posted = posted_invoice_keys(invoices).withColumn("invoiced", F.lit(True))
    lines = billable_lines(sales, store_map, cfg).join(posted, DAY_KEY, "left")
    invoiced = F.col("invoiced").isNotNull()
    reason = (
        F.when((F.col("modifier") == 1) & in_window(cfg) & invoiced, "return_after_invoice")
        .when((F.col("doc_date") < F.lit(cfg.window_start)) & ~invoiced, "outside_window")
    )
    return lines.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("invoiced")


def group_documents(candidates: DataFrame) -> DataFrame:
    """Distinct (group, base document) pairs: the grain of linking, reduced before any join."""
    return candidates.select(*GROUP, "doc_entry").distinct()


def pending_day_lines(sales: DataFrame, store_map: DataFrame, cfg: Config) -> DataFrame:
    """Lines not yet posted or failed, with account and day."""
    pending = sales.filter(F.col("doc_num").isNull() | (F.col("doc_num") == -1))
    return with_accounts(pending, store_map, cfg).withColumn("doc_date", F.to_date("business_date"))


def erred_day_lines(errors: DataFrame, sales: DataFrame, store_map: DataFrame, cfg: Config) -> DataFrame:
    """Lines that have an open error row, with account and day."""
    keys = errors.select("txn_key", "line_no").distinct()
    erred = sales.join(keys, ["txn_key", "line_no"], "left_semi")
    return with_accounts(erred, store_map, cfg).withColumn("doc_date", F.to_date("business_date"))


def blocked_by_pending(sales: DataFrame, store_map: DataFrame, cfg: Config) -> DataFrame:
    """Account-days (per duty type) with a line not yet posted or failed."""
    return pending_day_lines(sales, store_map, cfg).select(*DAY_KEY).distinct()


def blocked_by_errors(errors: DataFrame, sales: DataFrame, store_map: DataFrame, cfg: Config) -> DataFrame:
    """Account-days with an open error row on any of their lines, in either duty type."""
    return erred_day_lines(errors, sales, store_map, cfg).select("card_code", "doc_date").distinct()


def day_branches(days: DataFrame, sales: DataFrame, store_map: DataFrame, cfg: Config) -> DataFrame:
    """Branch number of each account-day in ``days``: the company of its first posted sale."""
    sold = sales.filter((F.col("doc_num") > 0) & (F.col("modifier") == 0)).withColumn("doc_date", F.to_date("business_date"))
    sold = sold.join(days.select("doc_date").distinct(), "doc_date", "left_semi")  # before mapping stores to accounts
    first = F.min(F.struct("business_date", "txn_key", "line_no", "company")).getField("company")
    return (
        with_accounts(sold, store_map, cfg)
        .join(days.select(*DAY_KEY).distinct(), DAY_KEY, "left_semi")
        .groupBy(*DAY_KEY)
        .agg(int_or_zero(first).alias("branch"))
    )


def base_kind(doc_type):
    return F.when(doc_type == "RET", "Returns").otherwise("DeliveryNotes")


def referenced_docs(base_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Stored replies of the base documents in ``docs``; no other body is ever decoded."""
    wanted = docs.select(F.col("base_kind").alias("doc_kind"), "doc_entry").distinct()
    return base_docs.join(wanted, ["doc_kind", "doc_entry"], "left_semi")


def open_base_lines(base_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct open lines of the readable base documents in ``docs`` (copies of one reply collapse)."""
    return (
        parse_base_docs(referenced_docs(base_docs, docs))
        .filter("is_open")
        .select(F.col("doc_kind").alias("base_kind"), "doc_entry", F.col("line_num").alias("base_line"))
        .distinct()
    )


def invoice_groups(
    sales: DataFrame, errors: DataFrame, store_map: DataFrame, invoices: DataFrame, base_docs: DataFrame,
    cfg: Config,
) -> DataFrame:
    """One row per (card_code, doc_date, trans_type, doc_type) with its status and doc count."""
    return invoice_plan(sales, errors, store_map, invoices, base_docs, cfg)[1]


def invoice_plan(
    sales: DataFrame, errors: DataFrame, store_map: DataFrame, invoices: DataFrame, base_docs: DataFrame,
    cfg: Config,
) -> tuple[DataFrame, DataFrame]:
    """(distinct group documents, groups with status) of the days in the window."""
    candidates = invoice_candidates(sales, store_map, invoices, cfg)
    return plan_groups(candidates, sales.filter(in_window(cfg)), errors, store_map, base_docs, cfg)


def plan_groups(
    candidates: DataFrame, sales: DataFrame, errors: DataFrame, store_map: DataFrame, base_docs: DataFrame, cfg: Config,
) -> tuple[DataFrame, DataFrame]:
    """(distinct group documents, groups with status) of ``candidates``: both views share one plan.

    ``sales`` are the lines that can hold a group back; they must cover the candidates' days.
    """
    docs = group_documents(candidates).withColumn("base_kind", base_kind(F.col("doc_type")))
    readable = open_base_lines(base_docs, docs).select("base_kind", "doc_entry").distinct().withColumn("ok", F.lit(True))
    linked = docs.join(readable, ["base_kind", "doc_entry"], "left")
    groups = linked.groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("int").alias("doc_count"),
        F.bool_or(F.col("ok").isNull()).alias("base_failed"),
    )
    pending = blocked_by_pending(sales, store_map, cfg).withColumn("pending", F.lit(True))
    erred = blocked_by_errors(errors, sales, store_map, cfg).withColumn("erred", F.lit(True))
    out = groups.join(pending, DAY_KEY, "left").join(erred, ["card_code", "doc_date"], "left")
    status = (
        F.when(F.col("pending").isNotNull(), "blocked_pending")
        .when(F.col("erred").isNotNull(), "blocked_errors")
        .when(F.col("base_failed"), "failed_base")
        .otherwise("ready")
    )
    return docs, out.withColumn("status", status).select(*GROUP, "status", "doc_count")


def ready_documents(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """(group, base kind, doc_entry) of every ready group."""
    ready = groups.filter(F.col("status") == "ready").select(*GROUP)
    return docs.join(ready, GROUP, "left_semi")


def base_lines(ready_docs: DataFrame, base_docs: DataFrame) -> DataFrame:
    """One (BaseType, BaseEntry, BaseLine) per open line of each ready group's base documents."""
    return ready_docs.join(open_base_lines(base_docs, ready_docs), ["base_kind", "doc_entry"]).select(
        *GROUP,
        F.when(F.col("doc_type") == "RET", 16).otherwise(15).alias("base_type"),
        F.col("doc_entry").alias("base_entry"),
        "base_line",
    )


def consolidated_expenses(ready_docs: DataFrame, base_docs: DataFrame) -> DataFrame:
    """Expenses summed per code over a group's base documents; attributes of the first one."""
    expenses = parse_base_expenses(referenced_docs(base_docs, ready_docs)).withColumnRenamed("doc_kind", "base_kind")
    # Replies for one document are copies: keep one document's expense array.
    expenses = expenses.dropDuplicates(["base_kind", "doc_entry", "pos"])
    joined = ready_docs.join(expenses, ["base_kind", "doc_entry"])
    first = F.min(F.struct("doc_entry", "pos", "tax_code", "dist_method", "billable", "vat_group"))
    return joined.groupBy(*GROUP, "expense_code").agg(
        F.sum("line_total").cast("decimal(18,2)").alias("line_total"), first.alias("f")
    ).select(
        *GROUP, "expense_code", "line_total",
        F.col("f.tax_code").alias("tax_code"), F.col("f.dist_method").alias("dist_method"),
        F.col("f.billable").alias("billable"), F.col("f.vat_group").alias("vat_group"),
    )
