"""Sales ingest jobs and the POS-view checks that explain what ingest skips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ledger.config import DEFAULT, Config
from retail_ledger.functions import int_or_zero, txn_key
from retail_ledger.operators import ingest as ops
from retail_ledger.operators.dimensions import KEY, dimension_tables, sales_store_key
from retail_ledger.session import cut_lineage
from retail_ledger.sources.tables import Tables, scan_pos_lines

INGEST_COLUMNS = [
    "txn_key", "line_no", "company", "business_date", "store", "drawer", "sku", "qty", "ext_amount",
    "trans_type", "duty_type", "modifier", "sales_tax",
]


def require_store_map(store_map: DataFrame) -> None:
    """An empty store map stops the run: nothing could be mapped."""
    if store_map.isEmpty():
        raise RuntimeError("store_map is empty; the run stops")


def new_sales(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Full sales rows that an ingest run appends (pending, doc_num null)."""
    t = Tables(spark, root)
    require_store_map(t.store_map)
    return ops.sales_to_load(t.pos_lines, t.loaded_keys(), t.store_map, cfg)


def ingest_sales(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """New eligible POS lines mapped to store accounts, minus lines already loaded."""
    return new_sales(spark, root, cfg).select(*INGEST_COLUMNS)


def ingest_dispositions(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Line counts per ingest disposition (ineligible, duplicate, duty_conflict, unmapped, new)."""
    t = Tables(spark, root)
    classified = ops.classify_pos_lines(t.pos_lines, t.store_sales, t.store_map, cfg, keep_ineligible=True)
    return classified.groupBy("disposition").agg(F.count(F.lit(1)).alias("n"))


def take_batch(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """The oldest ``batch_size`` eligible POS lines, as a bounded extract takes them."""
    t = Tables(spark, root)
    return (
        t.pos_lines.filter(ops.eligible(cfg))
        .orderBy("business_date", "transaction_id", "line_no", "item_line_id", "qty")
        .limit(cfg.batch_size)
        .select("transaction_id", "item_line_id", "line_no", "business_date", "sku", "qty")
    )


def ingest_sales_bounded(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """About ``batch_size`` new lines per run, whole transactions only."""
    t = Tables(spark, root)
    require_store_map(t.store_map)
    # Computed once: the lines decide which transactions are taken, and are then taken themselves.
    rows = cut_lineage(ops.sales_to_load(
        t.pos_lines, t.loaded_keys(), t.store_map, cfg, extra=("transaction_id", "item_line_id")))
    return ops.bounded_batch(rows, cfg.batch_size).select(
        "txn_key", "line_no", "company", "business_date", "sku", "qty", "trans_type", "duty_type", "modifier"
    )


def scan_pos_lines_job(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """The POS line view read with its declared schema, nothing dropped or changed."""
    return scan_pos_lines(spark, root)


def duty_conflict_lines(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Duty-free lines that ingest drops from duty-paid transactions."""
    return ops.duty_conflict_lines(Tables(spark, root).pos_lines, cfg)


def unmapped_store_keys(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Store keys of eligible POS lines with no mapping row, with line and transaction counts."""
    t = Tables(spark, root)
    lines = ops.with_duties(t.pos_lines.filter(ops.eligible(cfg)), cfg).select(
        "drawer", int_or_zero("store").alias("store_n"), F.col("trans_type_n").alias("trans_type"),
        "transaction_id", *sales_store_key(duty=F.col("trans_type_n")),
    )
    keys = dimension_tables(t.store_map, cfg).lists.select(*KEY)
    missing = lines.join(keys, KEY, "left_anti")
    return missing.groupBy("drawer", F.col("store_n").alias("store"), "trans_type").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("transaction_id").alias("transactions")
    )


def duplicate_pos_lines(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """(transaction_id, item_line_id) keys the view delivers more than once."""
    pos = Tables(spark, root).pos_lines
    versions = pos.groupBy(*pos.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("transaction_id", "item_line_id")
        .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .filter("copies >= 2")
    )


def txn_key_collisions(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Transaction keys that different (store, drawer, seq) triples would share."""
    pos = Tables(spark, root).pos_lines.filter(
        F.col("store").isNotNull() & F.col("drawer").isNotNull() & F.col("seq").isNotNull()
    )
    per_key = pos.withColumn("txn_key", txn_key("store", "drawer", "seq")).groupBy("txn_key").agg(
        F.count_distinct("store", "drawer", "seq").cast("int").alias("sources"),
        F.count_distinct("transaction_id").alias("transactions"),
    )
    return per_key.filter("sources >= 2")


def ticket_conflicts(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """POS (drawer, seq) keys with more than one (site, ticket): a ticket backfill skips them."""
    pos = Tables(spark, root).pos_lines
    keyed = pos.select(
        F.upper(F.trim("drawer")).alias("drawer"), "seq", "site", "ticket", "store"
    )
    return (
        keyed.groupBy("drawer", "seq")
        .agg(
            F.count_distinct(F.struct("site", "ticket")).cast("int").alias("tickets"),
            F.count_distinct(F.struct("store")).cast("int").alias("stores"),
        )
        .filter("tickets >= 2")
    )


def late_pos_lines(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Lines ingest would append now whose store already has later days loaded."""
    t = Tables(spark, root)
    require_store_map(t.store_map)
    new = ops.sales_to_load(t.pos_lines, t.loaded_keys(), t.store_map, cfg)
    latest = t.store_sales.groupBy("store").agg(F.max(F.to_date("business_date")).alias("latest_day"))
    rows = new.withColumn("business_day", F.to_date("business_date")).join(latest, "store")
    return rows.filter(F.col("business_day") < F.col("latest_day")).select(
        "txn_key", "line_no", "store", "business_day",
        F.datediff("latest_day", "business_day").alias("days_late"),
    )


def unmapped_pos_lines(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Lines an ingest run skips, or a stream holds, because their store key has no mapping.

    One row per POS row whose ingest disposition is ``unmapped``: it is eligible, not
    loaded, has no duty conflict and no other row of its key loads, so it can load as soon as its key
    (drawer, store number, transaction duty) gets a mapping row.
    """
    t = Tables(spark, root)
    rows = ops.classify_fresh_lines(t.pos_lines, t.loaded_keys(), t.store_map, cfg)
    return rows.filter(F.col("disposition") == "unmapped").select(
        "transaction_id", "item_line_id", "txn_key", "line_no", "drawer",
        int_or_zero("store").alias("store"), F.col("trans_type_n").alias("trans_type"), "sku",
    )
