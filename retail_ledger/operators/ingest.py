"""Sales ingest: POS lines filtered, de-duplicated, mapped to a store account and projected.

Every POS row gets the first disposition that applies: ``ineligible``, ``duplicate``
(already loaded, or another new row with the same key wins), ``duty_conflict`` (a
duty-free line in a duty-paid transaction), ``unmapped`` (no store mapping for its key)
or ``new``.  Only ``new`` rows are appended to the sales state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_ledger.config import Config
from retail_ledger.functions import has_text, normalize_duty, sku_in, ticket_no, txn_key
from retail_ledger.operators.dimensions import KEY, dimension_tables, sales_store_key
from retail_ledger.operators.joins import with_likely_match

# Order that decides which of several new rows for one (txn_key, line_no) is loaded.
WINNER_ORDER = [
    "transaction_id", "item_line_id", "qty", "ext_amount", "untaxed_amount", "list_price", "grand_total",
    "net_total", "business_date", "seq", "line_number", "ticket", "site", "store", "drawer", "trans_type",
    "duty_type", "action", "sku", "description", "tax_code", "orig_drawer", "orig_ticket",
    "inventory_location", "view_type", "txn_kind",
]


def eligible(cfg: Config) -> Column:
    """Rows of the configured view, sold or returned, with a SKU, store and transaction kind.

    A plain conjunction, so that the view test and the null tests reach the Parquet scan.
    """
    return (
        (F.col("view_type") == cfg.view_type)
        & F.upper("action").isin("SELL", "RETURN")
        & has_text("sku")
        & has_text("store")
        & has_text("txn_kind")
    )


def with_duties(lines: DataFrame, cfg: Config) -> DataFrame:
    """Adds the transaction key, normalised duties, the fee flag and the duty-conflict flag."""
    return lines.withColumns(
        {
            "txn_key": txn_key("store", "drawer", "seq"),
            "trans_type_n": normalize_duty("trans_type"),
            "duty_type_n": normalize_duty("duty_type"),
            "is_fee": sku_in("sku", cfg.fee_sku),
        }
    ).withColumn(
        "duty_conflict", (F.col("trans_type_n") == "DP") & (F.col("duty_type_n") == "DF") & ~F.col("is_fee")
    )


def loaded_keys(sales: DataFrame) -> DataFrame:
    """(txn_key ignoring case, line_no) of every loaded sales row."""
    return sales.select(F.upper("txn_key").alias("key_ci"), "line_no").distinct().withColumn("loaded", F.lit(True))


def classify_pos_lines(
    pos_lines: DataFrame, sales: DataFrame, store_map: DataFrame, cfg: Config, keep_ineligible: bool = False
) -> DataFrame:
    """POS rows with their disposition and, unless they are ineligible or loaded, their store account and rank."""
    lines = with_duties(pos_lines, cfg).withColumn("key_ci", F.upper("txn_key"))
    rows = lines.filter(eligible(cfg)).withColumn("eligible", F.lit(True))
    keys, loaded = ["key_ci", "line_no"], loaded_keys(sales)
    # Lines that are surely loaded need no further look, so they aren't shuffled.
    fresh = rows.select(*keys).join(loaded, keys, "left_anti")
    open_rows = with_likely_match(rows, fresh, keys).join(loaded, keys, "left")
    known = with_likely_match(rows, fresh, keys, match=False).withColumns({"loaded": F.lit(True), "disposition": F.lit("duplicate")})
    out = _dispositions(open_rows.withColumn("loaded", F.coalesce("loaded", F.lit(False))), store_map, cfg)
    out = out.unionByName(known, allowMissingColumns=True)
    if keep_ineligible:
        others = lines.filter(~F.coalesce(eligible(cfg), F.lit(False)))
        others = others.withColumns({"eligible": F.lit(False), "disposition": F.lit("ineligible")})
        out = out.unionByName(others, allowMissingColumns=True)
    return out


def fresh_lines(pos_lines: DataFrame, loaded: DataFrame, cfg: Config) -> DataFrame:
    """Eligible POS lines that aren't loaded yet.

    ``loaded`` has the ``key_ci, line_no`` of all loaded lines, repeats allowed.  Loaded lines
    are gone before anything is sorted, so a daily run sorts the day's lines only.
    """
    rows = with_duties(pos_lines.filter(eligible(cfg)), cfg).withColumn("key_ci", F.upper("txn_key"))
    # Only the keys of all lines are shuffled to find the new ones; of whole lines, hardly any others than those.
    fresh = rows.select("key_ci", "line_no").join(loaded, ["key_ci", "line_no"], "left_anti")
    return with_likely_match(rows, fresh, ["key_ci", "line_no"]).join(loaded, ["key_ci", "line_no"], "left_anti")


def classify_fresh_lines(pos_lines: DataFrame, loaded: DataFrame, store_map: DataFrame, cfg: Config) -> DataFrame:
    """As :func:`classify_pos_lines`, without ineligible and loaded lines."""
    rows = fresh_lines(pos_lines, loaded, cfg)
    return _dispositions(rows.withColumns({"eligible": F.lit(True), "loaded": F.lit(False)}), store_map, cfg)


def _dispositions(rows: DataFrame, store_map: DataFrame, cfg: Config) -> DataFrame:
    mapping = dimension_tables(store_map, cfg).first_mapping.withColumnRenamed("company_map", "company")
    rows = rows.select("*", *sales_store_key(duty=F.col("trans_type_n"))).join(mapping, KEY, "left")
    # Only a row that can load wins its key; others never keep it from loading.
    loadable = F.col("eligible") & ~F.col("loaded") & ~F.col("duty_conflict") & F.col("card_code").isNotNull()
    w = Window.partitionBy("key_ci", "line_no").orderBy(
        F.col("_loadable").desc(), *[F.col(c).asc_nulls_first() for c in WINNER_ORDER]
    )
    rows = rows.withColumn("_loadable", loadable).withColumns(
        {"_rank": F.row_number().over(w), "_won": F.first("_loadable").over(w)}
    )
    disposition = (
        F.when(~F.col("eligible"), "ineligible")
        .when(F.col("loaded") | (F.col("_won") & (F.col("_rank") > 1)), "duplicate")
        .when(F.col("duty_conflict"), "duty_conflict")
        .when(F.col("card_code").isNull(), "unmapped")
        .otherwise("new")
    )
    return rows.withColumn("disposition", disposition)


def project_sales(mapped: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The sales row of a mapped POS line, pending (no document yet) and with signs kept.

    ``extra`` source columns are carried after the sales columns.
    """
    is_return = F.upper("action") == "RETURN"
    return mapped.select(
        "txn_key",
        "line_no",
        "company",
        "seq",
        F.lit(0).alias("void_flag"),
        F.when(is_return, 1).otherwise(0).alias("modifier"),
        "business_date",
        "store",
        "drawer",
        "sku",
        "description",
        "qty",
        "list_price",
        "ext_amount",
        "untaxed_amount",
        F.when(is_return, F.coalesce("orig_ticket", F.lit("-1"))).otherwise(F.lit("-1")).alias("orig_ticket"),
        F.when(is_return, F.coalesce("orig_drawer", F.lit("0"))).otherwise(F.lit("0")).alias("orig_drawer"),
        F.col("trans_type_n").alias("trans_type"),
        "tax_code",
        F.col("duty_type_n").alias("duty_type"),
        ticket_no("site", "drawer", "ticket").alias("ticket_no"),
        F.lit(None).cast("string").alias("warehouse"),
        F.lit(None).cast("bigint").alias("doc_num"),
        F.lit(None).cast("bigint").alias("doc_entry"),
        (F.col("grand_total") - F.col("net_total")).cast("decimal(18,4)").alias("sales_tax"),
        *extra,
    )


def new_sales_rows(pos_lines: DataFrame, sales: DataFrame, store_map: DataFrame, cfg: Config) -> DataFrame:
    """Sales rows to append: eligible, not in ``sales`` yet, winning their key, no duty conflict, mapped."""
    return sales_to_load(pos_lines, loaded_keys(sales).drop("loaded"), store_map, cfg)


def sales_to_load(pos_lines: DataFrame, loaded: DataFrame, store_map: DataFrame, cfg: Config,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """As :func:`new_sales_rows`, given the keys of all loaded lines; ``extra`` source columns are carried."""
    classified = classify_fresh_lines(pos_lines, loaded, store_map, cfg)
    return project_sales(classified.filter(F.col("disposition") == "new"), extra)


def new_sales_with_source(pos_lines: DataFrame, sales: DataFrame, store_map: DataFrame, cfg: Config) -> DataFrame:
    """As :func:`new_sales_rows`, keeping the source line's transaction id and line id."""
    loaded = loaded_keys(sales).drop("loaded")
    return sales_to_load(pos_lines, loaded, store_map, cfg, extra=("transaction_id", "item_line_id"))


def duty_conflict_lines(pos_lines: DataFrame, cfg: Config) -> DataFrame:
    """Eligible duty-free lines of duty-paid transactions (fee SKU excepted), repeats included."""
    rows = with_duties(pos_lines.filter(eligible(cfg)), cfg)
    return rows.filter("duty_conflict").select("transaction_id", "item_line_id", "sku", "duty_type")


def bounded_batch(new_rows: DataFrame, n: int) -> DataFrame:
    """About ``n`` new rows, never splitting a transaction.

    The first ``n`` rows by (business_date, transaction_id, line_no) of their source
    decide which transactions are taken; every new row of those transactions follows.
    The cut is a top-k (one small sort per partition), not a global sort.
    """
    first = new_rows.orderBy("business_date", "transaction_id", "line_no", "item_line_id").limit(n)
    taken = first.select("transaction_id").distinct()
    return new_rows.join(F.broadcast(taken), "transaction_id", "left_semi")
