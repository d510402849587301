"""Backfills and migrations of the sales state, each one idempotent.

Every step computes the changed rows as a DataFrame; :func:`apply_updates` turns them
into the next version of a table with one keyed join, to be written to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from retail_ledger import schemas
from retail_ledger.functions import ticket_no
from retail_ledger.sources.replies import parse_doc_lookups


def docs_missing_entry(sales: DataFrame) -> DataFrame:
    """Posted doc numbers with a null doc_entry; the largest modifier marks a return."""
    return (
        sales.filter((F.col("doc_num") > 0) & F.col("doc_entry").isNull())
        .groupBy("doc_num")
        .agg((F.max("modifier") == 1).alias("is_return"))
    )


def resolve_doc_entries(sales: DataFrame, doc_lookups: DataFrame) -> DataFrame:
    """Entry of each missing doc number from the lookups of its kind; misses yield no row."""
    targets = docs_missing_entry(sales).withColumn(
        "doc_kind", F.when(F.col("is_return"), "Returns").otherwise("DeliveryNotes")
    )
    found = (
        parse_doc_lookups(doc_lookups)
        .filter(F.col("doc_entry").isNotNull())
        .groupBy("doc_kind", "doc_num")
        .agg(F.max("doc_entry").alias("doc_entry"))
    )
    counts = sales.groupBy("doc_num").agg(F.count(F.lit(1)).alias("rows_updated"))
    return targets.join(found, ["doc_kind", "doc_num"]).join(counts, "doc_num").select(
        "doc_num", "is_return", "doc_entry", "rows_updated"
    )


def ticket_lookup(pos_lines: DataFrame) -> DataFrame:
    """POS tickets per (upper-cased trimmed drawer, seq), with a conflict flag.

    A key with more than one (site, ticket) is a conflict and resolves nothing.
    """
    return (
        pos_lines.select(F.upper(F.trim("drawer")).alias("k_drawer"), "seq", "site", "drawer", "ticket")
        .distinct()
        .groupBy("k_drawer", "seq")
        .agg(
            F.count_distinct(F.struct("site", "ticket")).alias("tickets"),
            F.min(F.struct("site", "ticket", "drawer")).alias("pick"),
        )
        .select(
            "k_drawer", "seq", (F.col("tickets") > 1).alias("conflict"),
            ticket_no(F.col("pick.site"), F.col("pick.drawer"), F.col("pick.ticket")).alias("ticket_no"),
        )
    )


def fill_ticket_no(sales: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """(txn_key, line_no, ticket_no) for lines whose ticket is missing and unambiguous."""
    lookup = ticket_lookup(pos_lines).filter(~F.col("conflict")).drop("conflict")
    missing = sales.filter(F.col("ticket_no").isNull() | (F.col("ticket_no") == "")).select(
        "txn_key", "line_no", F.upper(F.trim("drawer")).alias("k_drawer"), "seq"
    )
    return missing.join(lookup, ["k_drawer", "seq"]).select("txn_key", "line_no", "ticket_no")


def pos_line_duty(pos_lines: DataFrame) -> DataFrame:
    """Line duty per (drawer, seq, line_no) of the POS view: DF only for ``DutyFree``, the minimum on ties."""
    duty = F.when(F.upper("duty_type") == "DUTYFREE", "DF").otherwise("DP")
    return pos_lines.groupBy("drawer", "seq", "line_no").agg(F.min(duty).alias("pos_duty"))


def migrate_duty_type(sales: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Null line duties filled from the POS view; unmatched rows take trans_type, then DF."""
    missing = sales.filter(F.col("duty_type").isNull())
    joined = missing.join(pos_line_duty(pos_lines), ["drawer", "seq", "line_no"], "left")
    return joined.select(
        "txn_key", "line_no", F.coalesce("pos_duty", "trans_type", F.lit("DF")).alias("duty_type")
    )


def repair_duty_type(sales: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Line duty recomputed from the POS view for every matching row, posted or not."""
    return sales.join(pos_line_duty(pos_lines), ["drawer", "seq", "line_no"]).select(
        "txn_key", "line_no", F.col("pos_duty").alias("duty_type")
    )


def pos_header_tax(pos_lines: DataFrame) -> DataFrame:
    """Header tax per (drawer, seq) of the POS view, the minimum on ties."""
    return pos_lines.groupBy("drawer", "seq").agg(F.min(F.col("grand_total") - F.col("net_total")).alias("pos_tax"))


def backfill_sales_tax(sales: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Null sales tax filled with the POS header tax (minimum over matches), else 0."""
    missing = sales.filter(F.col("sales_tax").isNull())
    return missing.join(pos_header_tax(pos_lines), ["drawer", "seq"], "left").select(
        "txn_key", "line_no", F.coalesce("pos_tax", F.lit(0)).cast("decimal(18,4)").alias("sales_tax")
    )


POS_STEPS = ("ticket_no", "duty_type", "duty_repair", "sales_tax")


def sales_with_pos_values(sales: DataFrame, pos_lines: DataFrame, *steps: str, entries: DataFrame | None = None) -> DataFrame:
    """Next sales table after one or more backfills from the POS view, in the order of ``steps``.

    Each row is filled by its own drawer and sequence, so rows that repeat a
    (txn_key, line_no) keep their own values.  ``entries`` (doc_num, doc_entry) also sets the
    entry of every row with such a number.

    Sales rows and POS lines of one drawer and sequence meet in one partition, and windows over
    them look the values up.  So the sales are shuffled once, however many steps there are.
    """
    for step in steps:
        if step not in POS_STEPS:
            raise ValueError(f"unknown backfill step {step!r}")
    ticket = F.upper(F.trim("drawer")).alias("k_drawer")
    duty = F.when(F.upper("duty_type") == "DUTYFREE", "DF").otherwise("DP")
    rows = sales.select(ticket, "seq", "drawer", "line_no", "doc_num", F.struct(*sales.columns).alias("sale"))
    found = pos_lines.filter(F.col("drawer").isNotNull() & F.col("seq").isNotNull()).select(
        ticket, "seq", "drawer", "line_no",
        F.when(F.col("line_no").isNotNull(), duty).alias("pos_duty"),
        (F.col("grand_total") - F.col("net_total")).alias("pos_tax"),
        F.struct("site", "ticket", "drawer").alias("pos_ticket"),
    )
    rows = rows.unionByName(found, allowMissingColumns=True)
    if entries is not None:
        numbered = sales.filter(F.col("doc_num").isNotNull()).select(ticket, "seq", "drawer", "line_no", "doc_num")
        given = numbered.join(entries.select("doc_num", F.col("doc_entry").alias("new_entry")), "doc_num").distinct()
        rows = rows.unionByName(given, allowMissingColumns=True)

    def same(*columns: str) -> WindowSpec:
        # Rows that agree on ``columns`` too; all windows share one shuffle and, finest first, one sort.
        return Window.partitionBy("k_drawer", "seq").orderBy(*columns).rangeBetween(Window.currentRow, Window.currentRow)

    if entries is not None:
        rows = rows.withColumn("new_entry", F.max("new_entry").over(same("drawer", "line_no", "doc_num")))
    if "duty_type" in steps or "duty_repair" in steps:
        rows = rows.withColumn("pos_duty", F.min("pos_duty").over(same("drawer", "line_no")))
    if "sales_tax" in steps:
        rows = rows.withColumn("pos_tax", F.min("pos_tax").over(same("drawer")))
    if "ticket_no" in steps:
        whole = Window.partitionBy("k_drawer", "seq")
        rows = rows.withColumns({"first": F.min("pos_ticket").over(whole), "last": F.max("pos_ticket").over(whole)})
        # A key with more than one (site, ticket) is a conflict and resolves nothing.
        one = F.col("first.site").eqNullSafe(F.col("last.site")) & F.col("first.ticket").eqNullSafe(F.col("last.ticket"))
        number = ticket_no(F.col("first.site"), F.col("first.drawer"), F.col("first.ticket"))
        rows = rows.withColumn("pos_ticket_no", F.when(F.col("first").isNotNull() & one, number))
    found_values = [c for c in ("new_entry", "pos_duty", "pos_tax", "pos_ticket_no") if c in rows.columns]
    out = rows.filter(F.col("sale").isNotNull()).select("sale.*", *found_values)
    if entries is not None:
        out = out.withColumn("doc_entry", F.coalesce("new_entry", "doc_entry"))
    for step in steps:
        if step == "ticket_no":
            missing = F.coalesce("ticket_no", F.lit("")) == ""
            out = out.withColumn("ticket_no", F.when(missing, F.coalesce("pos_ticket_no", "ticket_no")).otherwise(F.col("ticket_no")))
        elif step == "duty_type":
            out = out.withColumn("duty_type", F.coalesce("duty_type", "pos_duty", "trans_type", F.lit("DF")))
        elif step == "duty_repair":
            out = out.withColumn("duty_type", F.coalesce("pos_duty", "duty_type"))
        else:
            out = out.withColumn("sales_tax", F.coalesce("sales_tax", "pos_tax", F.lit(0)).cast("decimal(18,4)"))
    return out.select(*sales.columns)


def new_txn_key(store: Column, drawer: Column, seq: Column) -> Column:
    """Current transaction key: store, drawer and seq; null when a part is null."""
    return F.concat(store, drawer, seq.cast("string"))


def rekey_map(sales: DataFrame) -> DataFrame:
    """Old key to new key; an old key shared by several new ones maps to the smallest."""
    return (
        sales.select(F.col("txn_key").alias("old_key"), new_txn_key(F.col("store"), F.col("drawer"), F.col("seq")).alias("new_key"))
        .filter(F.col("new_key").isNotNull())
        .groupBy("old_key")
        .agg(F.min("new_key").alias("mapped_key"))
    )


def rekey_changes(sales: DataFrame, errors: DataFrame, payments: DataFrame) -> DataFrame:
    """(table_name, old_key, new_key, rows) for every key the re-key rewrites."""
    own = sales.select(
        F.lit("store_sales").alias("table_name"), F.col("txn_key").alias("old_key"),
        new_txn_key(F.col("store"), F.col("drawer"), F.col("seq")).alias("new_key"),
    )
    keymap = rekey_map(sales)

    def children(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("txn_key").alias("old_key")).join(keymap, "old_key").select(
            F.lit(name).alias("table_name"), "old_key", F.col("mapped_key").alias("new_key")
        )

    rows = own.unionByName(children(errors, "delivery_errors")).unionByName(children(payments, "store_payments"))
    return (
        rows.filter(F.col("new_key").isNotNull() & (F.col("new_key") != F.col("old_key")))
        .groupBy("table_name", "old_key", "new_key")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def rekeyed_sales(sales: DataFrame) -> DataFrame:
    """Sales rows with their current key."""
    return sales.withColumn(
        "txn_key", F.coalesce(new_txn_key(F.col("store"), F.col("drawer"), F.col("seq")), F.col("txn_key"))
    )


def rekeyed_children(child: DataFrame, sales: DataFrame) -> DataFrame:
    """Error or payment rows with the key mapped from their sales rows; orphans keep theirs."""
    keymap = rekey_map(sales)
    return (
        child.join(keymap, child["txn_key"] == keymap["old_key"], "left")
        .withColumn("txn_key", F.coalesce("mapped_key", "txn_key"))
        .drop("old_key", "mapped_key")
    )


def conform_sales(frames: list[DataFrame]) -> DataFrame:
    """Sales rows of any schema version in the current schema; missing columns are null."""
    target: T.StructType = schemas.STORE_SALES
    out = None
    for df in frames:
        have = set(df.columns)
        cols = [
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.fields
        ]
        conformed = df.select(*cols)
        out = conformed if out is None else out.unionByName(conformed)
    if out is None:
        raise ValueError("no frames to conform")
    return out


def apply_updates(table: DataFrame, updates: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Next version of ``table``: ``columns`` replaced from ``updates`` where the keys match.

    ``updates`` must hold one row per key (for sales, per txn_key and line_no).
    """
    renamed = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    joined = table.join(renamed, keys, "left")
    for c in columns:
        joined = joined.withColumn(c, F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)))
    return joined.select(*table.columns)
