"""Delivery planning jobs: warehouse choice, outcomes, documents, releases and replies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ledger.config import DEFAULT, Config
from retail_ledger.functions import sku_code
from retail_ledger.operators import deliveries as ops
from retail_ledger.operators import releases
from retail_ledger.operators.dimensions import store_mapping_conflicts as mapping_conflicts
from retail_ledger.operators.dimensions import warehouse_lists_report
from retail_ledger.operators.joins import with_likely_match
from retail_ledger.operators.reservation import reserve_warehouses
from retail_ledger.sources import replies
from retail_ledger.sources.tables import Tables


@dataclass
class DeliveryPlan:
    """Views of one delivery plan, all lazily evaluated from the same lines."""

    lines: DataFrame  # every pending line with rule and transaction outcome
    assigned: DataFrame  # document (non-fee) lines
    outcomes: DataFrame  # one row per transaction: its header line


def build_plan(sales: DataFrame, errors: DataFrame, store_map: DataFrame, stock_replies: DataFrame,
               cfg: Config = DEFAULT) -> DeliveryPlan:
    return plan_views(ops.plan_lines(ops.pending_lines(sales, errors, cfg), store_map, stock_replies, cfg))


def plan_views(lines: DataFrame) -> DeliveryPlan:
    return DeliveryPlan(lines, lines.filter(~F.col("is_fee")), lines.filter(F.col("is_header")))


def _plan(spark: SparkSession, root: str, cfg: Config) -> DeliveryPlan:
    t = Tables(spark, root)
    return build_plan(t.store_sales, t.delivery_errors, t.store_map, t.stock_replies, cfg)


def warehouse_assignment(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Warehouse and rule of every pending document line."""
    return _plan(spark, root, cfg).assigned.select(
        "txn_key", "line_no", "sku", "qty", F.col("chosen_warehouse").alias("warehouse"), "rule"
    )


def delivery_outcomes(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """All-or-nothing outcome of each pending transaction."""
    return _plan(spark, root, cfg).outcomes.select("txn_key", "outcome", "is_return", "doc_lines", "is_mixed")


def delivery_lines(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Document lines of every ready delivery or return."""
    p = _plan(spark, root, cfg)
    return ops.document_lines(p.assigned).select(
        "txn_key", "line_no", "doc_kind", "card_code", "branch_id", "doc_date", "sku", "quantity",
        "unit_price", "warehouse",
    )


def delivery_expenses(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Sales-tax and recycling-fee expenses of each ready document."""
    return ops.document_expenses(_plan(spark, root, cfg).outcomes, cfg)


def stock_shortages(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """(SKU, warehouse) pairs that short pending lines tried, with demand and snapshot stock."""
    t = Tables(spark, root)
    p = build_plan(t.store_sales, t.delivery_errors, t.store_map, t.stock_replies, cfg)
    short = p.assigned.filter(F.col("rule") == "short").select(
        sku_code("sku").alias("sku_code"), "qty", F.explode("warehouses").alias("wh")
    )
    demand = short.groupBy("sku_code", "wh").agg(
        F.sum("qty").alias("demand"), F.count(F.lit(1)).alias("lines")
    )
    stock = replies.stock_snapshot(t.stock_replies)
    return demand.join(stock, ["sku_code", "wh"], "left").select(
        F.col("sku_code").alias("sku"), F.col("wh").alias("warehouse"), "demand", "lines",
        F.coalesce("available", F.lit(0)).cast("decimal(18,4)").alias("available"),
    )


def warehouse_fill_rate(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Per store, how pending lines are served: first warehouse, a later one, or not at all."""
    a = _plan(spark, root, cfg).assigned
    is_stock = F.col("rule") == "stock"
    first = is_stock & (F.col("chosen_warehouse") == F.get("warehouses", 0))
    agg = a.groupBy("store").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(first).alias("first_choice"),
        F.count_if(is_stock & ~first).alias("later_choice"),
        F.count_if(F.col("rule") == "short").alias("short"),
        F.count_if(F.col("rule") == "unmapped").alias("unmapped"),
        F.count_if(F.col("rule") == "override").alias("override"),
    )
    served = F.col("first_choice") + F.col("later_choice")
    denominator = served + F.col("short")
    return agg.withColumn(
        "fill_rate", F.when(denominator > 0, served.cast("double") / denominator.cast("double"))
    )


def warehouse_lists(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Ordered candidate warehouses per store key."""
    return warehouse_lists_report(Tables(spark, root).store_map)


def store_mapping_conflicts(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Store keys naming more than one customer account, with the winning row."""
    return mapping_conflicts(Tables(spark, root).store_map)


def parse_stock(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Item-stock replies flattened to available quantity per SKU and requested warehouse."""
    return replies.parse_stock(Tables(spark, root).stock_replies)


def release_stock_errors(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Stock re-check of lines held for insufficient inventory."""
    t = Tables(spark, root)
    held = releases.stock_error_lines(t.delivery_errors, t.store_sales)
    checked = releases.recheck_stock(held, t.store_map, t.stock_replies, cfg)
    return checked.select(
        "txn_key", "line_no", "required",
        F.when(F.col("passed"), F.col("chosen_warehouse")).alias("warehouse"), "passed", "released",
    )


def release_erp_errors(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Transactions held by an ERP rejection, released for another attempt."""
    return releases.erp_error_transactions(Tables(spark, root).delivery_errors, cfg)


def parse_erp_replies(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """ERP create replies decoded into success or failure."""
    return replies.parse_erp_replies(Tables(spark, root).erp_replies).drop("received_at")


DELIVERY_KINDS = ["DeliveryNotes", "Returns"]


def delivery_results(sales: DataFrame, erp_replies: DataFrame) -> DataFrame:
    """Per sales line of a replied transaction: the posted number and entry, or -1."""
    latest = replies.latest_replies(erp_replies, DELIVERY_KINDS, by_kind=False).select(
        F.col("doc_key").alias("txn_key"), "ok", F.col("doc_num").alias("r_num"),
        F.col("doc_entry").alias("r_entry"), "error",
    )
    return with_likely_match(sales, latest, ["txn_key"]).join(latest, "txn_key").withColumns(
        {
            "new_doc_num": F.when(F.col("ok"), F.col("r_num")).otherwise(F.lit(-1).cast("bigint")),
            "new_doc_entry": F.when(F.col("ok"), F.col("r_entry")).otherwise(F.col("doc_entry")),
        }
    )


def apply_delivery_results(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """ERP replies to deliveries and returns applied to their sales lines."""
    t = Tables(spark, root)
    return delivery_results(t.store_sales, t.erp_replies).select(
        "txn_key", "line_no", F.col("new_doc_num").alias("doc_num"), F.col("new_doc_entry").alias("doc_entry")
    )


def assign_with_reservation(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Warehouse choice where each ready transaction consumes snapshot stock in posting order."""
    t = Tables(spark, root)
    return reserve_warehouses(_plan(spark, root, cfg).lines, t.stock_replies)
