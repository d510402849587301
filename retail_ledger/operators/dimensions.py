"""Store and tender mappings: keys, first rows, candidate warehouse lists and accounts.

The store key is (drawer, store, duty).  Text parts are compared ignoring case, so the
join columns are the upper-cased drawer, the store number and the upper-cased duty.
"""

from __future__ import annotations

import weakref
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_ledger.config import Config

from retail_ledger.functions import int_or_zero, trimmed

KEY = ["k_drawer", "k_store", "k_duty"]


def store_key(drawer: Column, store_int: Column, duty: Column) -> list[Column]:
    """The three join columns of a store key, named as :data:`KEY`."""
    return [F.upper(drawer).alias("k_drawer"), store_int.alias("k_store"), F.upper(duty).alias("k_duty")]


def sales_store_key(drawer: str = "drawer", store: str = "store", duty: Column | None = None) -> list[Column]:
    """Store key of a sales or POS row whose store is text."""
    return store_key(F.col(drawer), int_or_zero(store), duty if duty is not None else F.col("trans_type"))


def _map_key(store_map: DataFrame) -> DataFrame:
    return store_map.select(*store_key(F.col("drawer"), F.col("store"), F.col("duty_type")), "*")


def first_store_mapping(store_map: DataFrame) -> DataFrame:
    """One row per store key: the first by (warehouse, card_code), which supplies account and branch."""
    first = F.min(F.struct("warehouse", "card_code", "company"))
    return (
        _map_key(store_map)
        .groupBy(*KEY)
        .agg(first.alias("m"))
        .select(*KEY, F.col("m.card_code").alias("card_code"), F.col("m.company").alias("company"),
                F.col("m.warehouse").alias("first_warehouse"))
    )


def _warehouse_list(wh: Column) -> Column:
    """Trimmed, upper-cased, distinct, ascending, blanks left out."""
    cleaned = F.upper(trimmed(wh))
    return F.array_sort(F.collect_set(F.when(cleaned != "", cleaned)))


def warehouse_lists(store_map: DataFrame) -> DataFrame:
    """Candidate warehouses per store key in the order they are tried."""
    return _map_key(store_map).groupBy(*KEY).agg(_warehouse_list(F.col("warehouse")).alias("warehouses"))


def warehouse_lists_report(store_map: DataFrame) -> DataFrame:
    """Candidate warehouses per (drawer as stored, store, upper-cased duty)."""
    return store_map.groupBy(
        "drawer", "store", F.upper("duty_type").alias("duty_type")
    ).agg(_warehouse_list(F.col("warehouse")).alias("warehouses"))


def account_map(store_map: DataFrame) -> DataFrame:
    """Distinct (store key, card_code, company): a key with two accounts maps to both."""
    return _map_key(store_map).select(*KEY, "card_code").distinct()


def store_mapping_conflicts(store_map: DataFrame) -> DataFrame:
    """Store keys whose rows name two or more accounts (ignoring case), with the row that wins."""
    grouped = store_map.groupBy("drawer", "store", F.upper("duty_type").alias("duty_type")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.upper("card_code")).cast("int").alias("accounts"),
        F.min(F.struct("warehouse", "card_code")).alias("first"),
    )
    return grouped.filter("accounts >= 2").select(
        "drawer", "store", "duty_type", "rows", "accounts",
        F.col("first.warehouse").alias("first_warehouse"), F.col("first.card_code").alias("first_card_code"),
    )


def duplicate_tender_ids(tender_map: DataFrame) -> DataFrame:
    """Tender ids that occur on more than one mapping row when case is ignored (not trimmed)."""
    return (
        tender_map.groupBy(F.upper("tender_id").alias("tender_key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
    )


@dataclass
class Dimensions:
    """Store-map derived lookups, each keyed by :data:`KEY`."""

    lists: DataFrame  # warehouses: candidate warehouses in the order they are tried
    first_mapping: DataFrame  # card_code, company_map, first_warehouse of the first row
    accounts: DataFrame  # card_code: every account a key maps to


_SMALL: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def proven_small(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows, counted once per DataFrame object."""
    known = _SMALL.setdefault(df, {})
    if max_rows not in known:
        known[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return known[max_rows]


def dimension_tables(store_map: DataFrame, cfg: Config) -> Dimensions:
    """The store-map lookups, broadcast when the store map is proven small.

    The proof is one row count of the raw store map; every derived lookup has at most
    as many rows.  Above the bound the lookups are joined with shuffles.
    """
    small = proven_small(store_map, cfg.max_broadcast_rows)
    hint = F.broadcast if small else (lambda df: df)
    first = first_store_mapping(store_map).withColumnRenamed("company", "company_map")
    return Dimensions(hint(warehouse_lists(store_map)), hint(first), hint(account_map(store_map)))
