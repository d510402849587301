"""Warehouse choice where each ready transaction consumes snapshot stock in posting order.

Transactions are taken by (lowest business_date, txn_key) and lines by line_no.  A line
checked against stock sees the snapshot minus what earlier lines of its own transaction
took and what earlier transactions that became ready took; a transaction that is not
ready gives back what it took.

A loop over all transactions would be one task.  Instead the choice is computed as a
fixed point of rounds that each see every line at once.  In a round, every candidate
(line, warehouse) gets its remaining stock from

* the ready transactions before it: a prefix sum per (SKU, warehouse), blocked by
  business day (per-day totals, a running sum over days, then a running sum inside the
  day), so a hot pair is spread over its days rather than one task; and
* the earlier lines of its own transaction: a running sum inside the transaction.

That remaining stock does not depend on the line's own transaction being ready, only on
strictly earlier lines and transactions, so after round k the first k lines in posting
order are settled; rounds repeat until no choice and no readiness changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_ledger.functions import sku_code
from retail_ledger.session import cut_lineage
from retail_ledger.sources.replies import stock_snapshot

LINE = ["txn_key", "line_no"]


def _candidates(lines: DataFrame, stock_replies: DataFrame) -> DataFrame:
    """One row per (stock-checked line, listed warehouse) with its snapshot stock."""
    checked = lines.filter(F.col("rule").isin("stock", "short"))
    return (
        checked.select(
            *LINE, "ord_date", "qty", sku_code("sku").alias("sku_code"),
            F.posexplode("warehouses").alias("pos", "wh"),
        )
        .join(stock_snapshot(stock_replies), ["sku_code", "wh"], "left")
        .withColumns({"avail": F.coalesce("available", F.lit(0)), "day": F.to_date("ord_date")})
        .drop("available")
    )


def _choose(cands: DataFrame, remaining: Column) -> DataFrame:
    """Per checked line: the first listed warehouse whose remaining stock covers the quantity."""
    ok = remaining >= F.col("qty")
    pick = F.struct("pos", "wh", (remaining - F.col("qty")).alias("left"))
    return cands.groupBy(*LINE).agg(F.min(F.when(ok, pick)).alias("pick"))


def _readiness(choices: DataFrame, static_ok: DataFrame) -> DataFrame:
    """A transaction is ready when it is statically fine and every checked line has a warehouse."""
    short = choices.groupBy("txn_key").agg(F.bool_or(F.col("pick").isNull()).alias("any_short"))
    return static_ok.join(short, "txn_key", "left").select(
        "txn_key", (F.col("static_ok") & ~F.coalesce("any_short", F.lit(False))).alias("ready")
    )


def _remaining(cands: DataFrame, choices: DataFrame, ready: DataFrame) -> DataFrame:
    """Remaining stock of every candidate given the current choices and readiness.

    Candidates and the stock their lines took flow through one exchange on
    (SKU, warehouse, day); a transaction's lines share its day, so both running sums
    (earlier ready transactions, earlier lines of the same transaction) are windows over
    that one partitioning.
    """
    events = cut_lineage(
        cands.join(choices.select(*LINE, F.col("pick.wh").alias("chosen")), LINE)
        .filter(F.col("wh") == F.col("chosen"))
        .join(ready, "txn_key")
        .select("sku_code", "wh", "day", "ord_date", "txn_key", "line_no", "qty", "ready")
    )
    pair_day = ["sku_code", "wh", "day"]

    # What ready transactions took on earlier days of each (SKU, warehouse).
    totals = events.filter("ready").groupBy(*pair_day).agg(F.sum("qty").alias("day_total"))
    days = cands.select(*pair_day).unionByName(totals.select(*pair_day)).distinct()
    by_day = Window.partitionBy("sku_code", "wh").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        days.join(totals, pair_day, "left")
        .withColumn("offset", F.coalesce(F.sum("day_total").over(by_day), F.lit(0)))
        .drop("day_total")
    )

    zero = F.lit(0).cast("decimal(18,4)")
    stream = cands.select(
        *pair_day, "ord_date", "txn_key", "line_no", "pos", "qty", "avail",
        F.lit(0).alias("kind"), zero.alias("by_ready"), zero.alias("by_any"),
    ).unionByName(
        events.select(
            *pair_day, "ord_date", "txn_key", "line_no", F.lit(None).cast("int").alias("pos"), "qty",
            F.lit(None).cast("decimal(18,4)").alias("avail"), F.lit(1).alias("kind"),
            F.when(F.col("ready"), F.col("qty")).otherwise(zero).alias("by_ready"), F.col("qty").alias("by_any"),
        )
    )
    running = Window.unboundedPreceding, Window.currentRow
    earlier_txns = Window.partitionBy(*pair_day).orderBy("ord_date", "txn_key", "kind", "line_no").rowsBetween(*running)
    same_txn = Window.partitionBy(*pair_day, "txn_key").orderBy("line_no", "kind").rowsBetween(*running)
    return (
        stream.withColumns(
            {"in_day": F.sum("by_ready").over(earlier_txns), "own": F.sum("by_any").over(same_txn)}
        )
        .filter(F.col("kind") == 0)
        .join(offsets, pair_day, "left")
        .withColumn("remaining", F.col("avail") - F.coalesce("offset", F.lit(0)) - F.col("in_day") - F.col("own"))
    )


def _moved(new_choices: DataFrame, choices: DataFrame) -> bool:
    """True when some line chose differently; readiness follows from the choices."""
    old = choices.select(*LINE, F.col("pick.wh").alias("old"))
    return not new_choices.join(old, LINE).filter(~F.col("pick.wh").eqNullSafe(F.col("old"))).isEmpty()


def reserve_warehouses(lines: DataFrame, stock_replies: DataFrame) -> DataFrame:
    """Per document line: warehouse, rule, remaining stock after a stock line, and readiness.

    ``lines`` are all planned pending lines (see
    :func:`retail_ledger.operators.deliveries.plan_lines`), fee lines included.
    """
    txn = Window.partitionBy("txn_key")
    lines = cut_lineage(
        lines.withColumn("ord_date", F.min("business_date").over(txn))
        .filter(~F.col("is_fee"))
        .select(
            *LINE, "ord_date", "sku", "qty", "rule", "chosen_warehouse", "warehouses",
            (F.col("card_code").isNotNull() & ~F.col("any_unmapped")).alias("static_ok"),
        )
    )
    cands = cut_lineage(_candidates(lines, stock_replies))
    static_ok = cut_lineage(lines.select("txn_key", "static_ok").distinct())
    choices = cut_lineage(_choose(cands, F.col("avail")))
    ready = _readiness(choices, static_ok)
    # Each round settles at least the next line in posting order, so more rounds than
    # checked lines would mean the rounds do not converge: that is an error, not a cap.
    bound = choices.count() + 1
    rounds = 0
    while True:
        rounds += 1
        if rounds > bound:
            raise RuntimeError("reserving warehouse choice did not converge")
        new_choices = cut_lineage(_choose(_remaining(cands, choices, ready), F.col("remaining")))
        moved = _moved(new_choices, choices)
        choices, ready = new_choices, _readiness(new_choices, static_ok)
        if not moved:
            break
    picked = choices.select(*LINE, F.col("pick.wh").alias("res_wh"), F.col("pick.left").alias("res_left"))
    checked = F.col("rule").isin("stock", "short")
    out = lines.join(picked, LINE, "left").join(ready, "txn_key", "left")
    return out.select(
        *LINE,
        F.when(checked, F.col("res_wh")).otherwise(F.col("chosen_warehouse")).alias("warehouse"),
        F.when(checked, F.when(F.col("res_wh").isNotNull(), "stock").otherwise("short"))
        .otherwise(F.col("rule"))
        .alias("rule"),
        F.when(checked & F.col("res_wh").isNotNull(), F.col("res_left")).cast("decimal(28,4)").alias("remaining"),
        F.col("ready"),
    )
