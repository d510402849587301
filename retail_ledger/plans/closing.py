"""Upkeep of the kept tables: bill what daily invoicing has missed, and archive what is settled.

Both start from the tables that the last run left in ``cfg.output``, as the daily runs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ledger.config import DEFAULT, Config
from retail_ledger.operators import invoices as vops
from retail_ledger.operators import outbox as oops
from retail_ledger.operators.archive import settled_transactions
from retail_ledger.plans.runs import group_bodies
from retail_ledger.plans.saved import finish, open_run, record_sent
from retail_ledger.session import cut_lineage

#: Ends the keys of late documents, so that they differ from those of their day's regular ones.
LATE = "|late"


def bill_stranded(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Invoice and credit delivered lines that daily invoicing never bills, and send the documents.

    Groups and their gates are those of daily invoicing, without a window.  Only the sending of
    ready groups is recorded; blocked and failed ones are reported.  An accepted late invoice
    becomes its day's invoice once its reply is taken in, and is paid like any other.  A late
    document that was accepted, or still awaits its reply, is not sent again.
    """
    run = open_run(spark, root, cfg)
    t = run.state
    stranded = cut_lineage(vops.stranded_candidates(t.store_sales, t.store_map, t.daily_invoices, cfg))
    docs, groups = vops.plan_groups(stranded, t.store_sales, t.delivery_errors, t.store_map, t.base_docs, cfg)
    groups = cut_lineage(groups)
    bodies = group_bodies(stranded, docs, groups, t.base_docs, cfg).withColumn("doc_key", F.concat("doc_key", F.lit(LATE)))
    record_sent(run, oops.next_attempt(bodies, t.erp_replies))
    finish(run)
    amounts = stranded.groupBy(*vops.GROUP).agg(F.sum(F.abs("ext_amount")).cast("decimal(28,4)").alias("amount"))
    return groups.join(amounts, vops.GROUP).select(*vops.GROUP, "status", "doc_count", "amount")


def archive_settled(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Move delivered, invoiced and paid transactions to the archive, with all their lines and payments.

    Daily runs then read less and plan the same.  The rows reach the archive and leave the
    working tables with one commit, and only the days that held them are rewritten.  The keys of
    archived lines stay among the loaded ones, so ingest never loads them again.

    Returns one row per transaction moved by this run.
    """
    run = open_run(spark, root, cfg)
    t = run.state
    settled = cut_lineage(
        settled_transactions(t.store_sales, t.delivery_errors, t.store_payments, t.store_map, t.daily_invoices, cfg)
    )
    moved = {}
    for name, archive in (("store_sales", "archived_sales"), ("store_payments", "archived_payments")):
        moved[name] = t.append(archive, getattr(t, name).join(settled, "txn_key", "left_semi"))
        t.rewrite(name, settled, lambda rows: rows.join(settled, "txn_key", "left_anti"))
    finish(run)
    lines = moved["store_sales"].groupBy("txn_key").agg(
        F.count(F.lit(1)).alias("lines"), F.max(F.to_date("business_date")).alias("last_day")
    )
    payments = moved["store_payments"].groupBy("txn_key").agg(F.count(F.lit(1)).alias("payments"))
    return lines.join(payments, "txn_key", "left").select(
        "txn_key", "lines", F.coalesce("payments", F.lit(0)).alias("payments"), "last_day"
    )
