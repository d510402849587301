"""Typed reads of the state, snapshot and dimension tables.

Each table is read with its declared schema from ``<root>/<name>.parquet`` (a file or a
folder of part files), so Parquet pushes filters and prunes columns for every job.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ledger import schemas


#: Column with the business day of each table that grows from run to run.
DAYS = {
    "store_sales": "business_date",
    "delivery_errors": "business_date",
    "store_payments": "business_date",
    "daily_invoices": "doc_date",
    "held_lines": "business_date",
    "applied_replies": "received_at",
    "sent_documents": "sent_at",
    "archived_sales": "business_date",
    "archived_payments": "business_date",
}


def day_range(column: str, start: date, end: date) -> Column:
    """True on the days ``start..end``; written on the raw column, so that Parquet can skip row groups."""
    return (F.col(column) >= F.lit(start).cast("timestamp_ntz")) & (
        F.col(column) < F.date_add(F.lit(end), 1).cast("timestamp_ntz")
    )


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema, inferring nothing."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Tables:
    """The tables of one data folder, read lazily by attribute name.

    Each table is one DataFrame for the life of the object, so every step of a run
    reads the same plan node.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        df = read_table(self.spark, self.root, name)
        setattr(self, name, df)
        return df

    def between(self, name: str, start: date, end: date) -> DataFrame:
        """Rows of table ``name`` on business days ``start..end``."""
        return getattr(self, name).filter(day_range(DAYS[name], start, end))

    def loaded_keys(self) -> DataFrame:
        """``key_ci, line_no`` of every loaded sales line, ``key_ci`` being the upper-cased txn_key."""
        return self.store_sales.select(F.upper("txn_key").alias("key_ci"), "line_no")


def scan_pos_lines(spark: SparkSession, root: str) -> DataFrame:
    """The POS line view with its 26 selected columns (``txn_kind`` is only filtered on)."""
    return read_table(spark, root, "pos_lines").drop("txn_kind")


def day_between(c: Column, start: date, end: date) -> Column:
    """True when the day of ``c`` lies in ``start..end`` inclusive."""
    return F.to_date(c).between(F.lit(start), F.lit(end))


def scan_pos_tenders(pos_tenders: DataFrame, start: date, end: date) -> DataFrame:
    """Tenders of business days ``start..end``, normalised as the invoicing program reads them.

    A missing change flag means "not change"; the business date becomes its day.
    """
    return pos_tenders.filter(day_range("business_date", start, end)).select(
        "transaction_id",
        "tender_id",
        "amount",
        "currency",
        "line_type",
        F.coalesce(F.col("is_change"), F.lit(False)).alias("is_change"),
        "site",
        F.col("drawer").cast("string").alias("drawer"),
        F.to_date("business_date").alias("business_date"),
    )
