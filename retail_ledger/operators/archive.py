"""Transactions that are over: delivered, invoiced and paid, so that no later run needs them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_ledger.config import Config
from retail_ledger.operators.invoices import DAY_KEY, with_accounts
from retail_ledger.operators.payments import payable_invoices, payments_by_account

#: Document number of lines that need no document, as their transaction has only fees.
FEE_ONLY = -2


def closed_transactions(sales: DataFrame, store_map: DataFrame, invoices: DataFrame, cfg: Config) -> DataFrame:
    """``txn_key`` of transactions whose lines all lie before the invoice window and are closed.

    A line is closed if it needs no document, or if it was delivered and every account that it
    maps to has a paid invoice for its day.
    """
    paid = invoices.filter((F.col("invoice_num") > 0) & F.col("payment_num").isNotNull())
    paid = paid.select(*DAY_KEY).distinct().withColumn("paid", F.lit(True))
    lines = sales.select("txn_key", "drawer", "store", "trans_type", "business_date", "doc_num", "doc_entry")
    lines = with_accounts(lines, store_map, cfg, how="left").withColumn("doc_date", F.to_date("business_date"))
    billed = (F.col("doc_num") > 0) & F.col("doc_entry").isNotNull() & F.col("paid").isNotNull()
    closed = (F.col("doc_date") < F.lit(cfg.window_start)) & ((F.col("doc_num") == FEE_ONLY) | billed)
    per_txn = lines.join(paid, DAY_KEY, "left").groupBy("txn_key").agg(
        F.bool_and(F.coalesce(closed, F.lit(False))).alias("closed")
    )
    return per_txn.filter("closed").select("txn_key")


def settled_transactions(sales: DataFrame, errors: DataFrame, payments: DataFrame, store_map: DataFrame,
                         invoices: DataFrame, cfg: Config) -> DataFrame:
    """``txn_key`` of closed transactions without an error row or a payment that an invoice still awaits."""
    unpaid = payable_invoices(invoices)
    awaited = payments_by_account(unpaid, payments, sales, store_map, cfg).join(unpaid, DAY_KEY, "left_semi")
    return (
        closed_transactions(sales, store_map, invoices, cfg)
        .join(errors.select("txn_key"), "txn_key", "left_anti")
        .join(awaited.select("txn_key"), "txn_key", "left_anti")
    )
