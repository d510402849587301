"""Reports that follow a line or transaction across tables: from the POS to the bank, and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_ledger.config import DEFAULT, Config
from retail_ledger.functions import is_blank, normalize_duty, sku_code, ticket_no
from retail_ledger.operators import invoices as vops
from retail_ledger.operators.ingest import eligible
from retail_ledger.sources.tables import Tables

#: A transaction as the POS and the sales table both store it.
TXN = ["store", "drawer", "seq"]


def order_to_cash(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """The stage every POS transaction has reached: loading, delivery, daily invoice or payment."""
    t = Tables(spark, root)
    loaded = t.store_sales.select(*TXN, "line_no").distinct().withColumn("loaded", F.lit(True))
    pos = (
        t.pos_lines.filter(eligible(cfg))
        .distinct()
        .groupBy(*TXN, "line_no")
        .agg(F.min("business_date").alias("first_time"), F.sum("ext_amount").alias("amount"))
        .join(loaded, [*TXN, "line_no"], "left")
        .groupBy(*TXN)
        .agg(
            F.to_date(F.min("first_time")).alias("business_day"),
            F.sum("amount").cast("decimal(28,4)").alias("amount"),
            F.count_if(F.col("loaded").isNull()).alias("unloaded_lines"),
        )
    )
    sold = (F.col("doc_num") > 0) & (F.col("modifier") == 0)
    states = t.store_sales.groupBy(*TXN).agg(
        F.bool_or(F.col("doc_num").isNull() | (F.col("doc_num") == -1)).alias("any_open"),
        F.bool_and(F.coalesce(F.col("doc_num") == -2, F.lit(False))).alias("fee_only"),
        F.coalesce(F.bool_or(sold), F.lit(False)).alias("any_sold"),
    )
    invoiced = t.daily_invoices.filter(F.col("invoice_num") > 0).groupBy(*vops.DAY_KEY).agg(
        F.bool_or(F.col("payment_num").isNull()).alias("unpaid")
    )
    billing = (
        vops.with_accounts(t.store_sales.filter(sold), t.store_map, cfg, how="left")
        .select(*TXN, "card_code", F.to_date("business_date").alias("doc_date"), "trans_type")
        .distinct()
        .join(invoiced, vops.DAY_KEY, "left")
        .groupBy(*TXN)
        .agg(F.bool_or(F.col("unpaid").isNull()).alias("unbilled"), F.bool_or("unpaid").alias("unpaid"))
    )
    stage = (
        F.when(F.col("any_open").isNull(), "not_loaded")
        .when(F.col("any_open"), "open")
        .when(F.col("fee_only"), "fee_only")
        .when(~F.col("any_sold"), "returned")
        .when(F.col("unbilled"), "delivered")
        .when(F.col("unpaid"), "invoiced")
        .otherwise("paid")
    )
    return pos.join(states, TXN, "left").join(billing, TXN, "left").select(
        *TXN, "business_day", "amount", "unloaded_lines", stage.alias("stage")
    )


def trace_returns(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Each returned line against the ticket it names: was the SKU sold there, and as often as returned?

    Sold and returned quantities are summed per (drawer, ticket, SKU) before any join, so a
    ticket named by very many returns costs one row on the other side.
    """
    lines = Tables(spark, root).pos_lines.filter(eligible(cfg)).distinct().withColumn("sku_code", sku_code("sku"))
    item = ["o_drawer", "o_ticket", "sku_code"]
    sold = (
        lines.filter(F.upper("action") == "SELL")
        .groupBy(F.col("drawer").alias("o_drawer"), F.col("ticket").alias("o_ticket"), "sku_code")
        .agg(F.sum("qty").alias("sold"))
    )
    tickets = sold.select("o_drawer", "o_ticket").distinct().withColumn("known", F.lit(True))
    referenced = ~is_blank("orig_drawer") & ~is_blank("orig_ticket")
    number = F.trim("orig_ticket")
    returns = lines.filter(F.upper("action") == "RETURN").select(
        "transaction_id", "item_line_id", "sku", "sku_code", "qty", referenced.alias("referenced"),
        F.when(referenced, F.col("orig_drawer")).alias("o_drawer"),
        F.when(referenced & number.rlike(r"^[+-]?[0-9]+$"), number.try_cast("int")).alias("o_ticket"),
    )
    returned = returns.filter(F.col("o_ticket").isNotNull()).groupBy(*item).agg(F.sum(F.abs("qty")).alias("returned"))
    status = (
        F.when(~F.col("referenced"), "no_reference")
        .when(F.col("known").isNull(), "unknown_ticket")
        .when(F.col("sold").isNull(), "sku_not_sold")
        .when(F.col("returned") > F.col("sold"), "over_returned")
        .otherwise("matched")
    )
    known = F.col("known").isNotNull()
    return (
        returns.join(tickets, ["o_drawer", "o_ticket"], "left")
        .join(returned.join(sold, item, "left"), item, "left")
        .select(
            "transaction_id", "item_line_id", "sku",
            F.when(known, F.coalesce("sold", F.lit(0))).cast("decimal(28,4)").alias("sold_qty"),
            F.when(known, F.col("returned")).cast("decimal(28,4)").alias("returned_qty"),
            status.alias("status"),
        )
    )


def verify_loaded_sales(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Loaded sales lines that differ from the POS view as it reads now, with what differs.

    Equal sales rows are compared once and repeated at the end.
    """
    t = Tables(spark, root)
    line = [*TXN, "line_no"]
    row = ["txn_key", *line, "qty", "ext_amount", "trans_type", "duty_type", "sales_tax", "ticket_no"]
    pos = t.pos_lines.select(
        *line,
        F.col("qty").alias("p_qty"), F.col("ext_amount").alias("p_amount"),
        normalize_duty("trans_type").alias("p_trans"), normalize_duty("duty_type").alias("p_duty"),
        (F.col("grand_total") - F.col("net_total")).alias("p_tax"),
        ticket_no("site", "drawer", "ticket").alias("p_ticket"),
        F.lit(True).alias("in_pos"),
    ).distinct()

    def agrees(**pairs: str):
        same = F.lit(True)
        for ours, theirs in pairs.items():
            same = same & F.col(ours).eqNullSafe(F.col(theirs))
        return F.bool_or(F.when(F.col("in_pos"), same))

    flags = ["in_pos", "amounts_ok", "duty_ok", "tax_ok", "ticket_ok"]
    checked = (
        t.store_sales.groupBy(*row).agg(F.count(F.lit(1)).cast("int").alias("repeats"))
        .join(pos, line, "left")
        .groupBy(*row, "repeats")
        .agg(
            agrees(qty="p_qty", ext_amount="p_amount").alias("amounts_ok"),
            agrees(trans_type="p_trans", duty_type="p_duty").alias("duty_ok"),
            agrees(sales_tax="p_tax").alias("tax_ok"),
            agrees(ticket_no="p_ticket").alias("ticket_ok"),
            F.coalesce(F.bool_or("in_pos"), F.lit(False)).alias("in_pos"),
        )
    )
    differs = ~F.forall(F.array(*flags), lambda ok: F.coalesce(ok, F.lit(False)))
    return checked.filter(differs).select(
        "txn_key", "line_no", *flags, F.explode(F.sequence(F.lit(1), "repeats")).alias("n")
    ).drop("n")


def invoice_blockers(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """The transactions that hold back daily invoicing of an account-day, with their latest error."""
    t = Tables(spark, root)
    groups = vops.invoice_groups(t.store_sales, t.delivery_errors, t.store_map, t.daily_invoices, t.base_docs, cfg)
    blocked = groups.filter(F.col("status").isin("blocked_pending", "blocked_errors")).select(*vops.DAY_KEY).distinct()

    sales = t.store_sales.filter(vops.in_window(cfg))
    pending = vops.pending_day_lines(sales, t.store_map, cfg).groupBy(*vops.DAY_KEY, "txn_key").agg(
        F.count(F.lit(1)).alias("open_lines")
    )
    erred = (
        vops.erred_day_lines(t.delivery_errors, sales, t.store_map, cfg)
        .select("card_code", "doc_date", "txn_key", "line_no")
        .distinct()
        .join(t.delivery_errors.select("txn_key", "line_no", "created_at", "message"), ["txn_key", "line_no"])
    )
    txn_day = ["card_code", "doc_date", "txn_key"]
    latest = Window.partitionBy(*txn_day).orderBy(F.col("created_at").desc(), "line_no", "message")
    errors = erred.withColumn("nth", F.row_number().over(latest)).groupBy(*txn_day).agg(
        F.count_distinct("line_no").alias("error_lines"),
        F.max(F.when(F.col("nth") == 1, F.col("message"))).alias("message"),
    )
    none = F.lit(0).cast("bigint")
    found = (
        blocked.join(pending, vops.DAY_KEY)
        .withColumns({"error_lines": none, "message": F.lit(None).cast("string")})
        .unionByName(blocked.join(errors, ["card_code", "doc_date"]).withColumn("open_lines", none))
    )
    return found.groupBy(*vops.DAY_KEY, "txn_key").agg(
        F.sum("open_lines").alias("open_lines"), F.sum("error_lines").alias("error_lines"),
        F.max("message").alias("message"),
    )
