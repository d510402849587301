"""Column rules on small hand-written inputs."""

import contextlib
import io
from decimal import Decimal

from pyspark.sql import functions as F

from retail_ledger.functions import (
    expense_amount,
    has_text,
    int_or_zero,
    is_blank,
    normalize_duty,
    sku_in,
    ticket_no,
    trimmed,
    txn_key,
    unit_price,
)
from retail_ledger.operators.dimensions import warehouse_lists_report


def test_int_or_zero(spark):
    df = spark.createDataFrame([(" 7 ",), ("007",), ("1.5",), ("",), (None,), ("B3",), ("-4",)], "s string")
    got = [r[0] for r in df.select(int_or_zero("s")).collect()]
    assert got == [7, 7, 0, 0, 0, 0, -4]


def test_white_space_of_any_kind_is_trimmed(spark):
    df = spark.createDataFrame([("\t7\u00a0",), (" \u3000\n",), ("a b\r",)], "s string")
    rows = df.select(trimmed("s"), int_or_zero("s"), has_text("s"), is_blank("s")).collect()
    assert [tuple(r) for r in rows] == [("7", 7, True, False), ("", 0, False, True), ("a b", 0, True, False)]


def test_warehouse_codes_lose_tabs(spark):
    rows = [("\tw1 ", "1", 10, "DF"), ("W1", "1", 10, "df"), ("\n", "1", 10, "DF")]
    df = spark.createDataFrame(rows, "warehouse string, drawer string, store int, duty_type string")
    assert [r.warehouses for r in warehouse_lists_report(df).collect()] == [["W1"]]


def test_normalize_duty(spark):
    df = spark.createDataFrame([("dutyfree",), ("df",), (" DF",), ("",), (None,), ("DutyPaid",)], "s string")
    got = [r[0] for r in df.select(normalize_duty("s")).collect()]
    assert got == ["DF", "DF", "DP", "DP", "DP", "DP"]


def test_unit_price_rounds_half_even_and_falls_back_to_list_price(spark):
    rows = [
        (Decimal("0.0001"), Decimal("8"), Decimal("1")),
        (Decimal("-10"), Decimal("-3"), Decimal("1")),
        (Decimal("5"), Decimal("0"), Decimal("4.5")),
        (Decimal("0.0000025"), Decimal("1"), Decimal("1")),
    ]
    df = spark.createDataFrame(rows, "e decimal(18,4), q decimal(18,4), p decimal(18,4)")
    got = [r[0] for r in df.select(unit_price("e", "q", "p")).collect()]
    assert got == [Decimal("0.000012"), Decimal("3.333333"), Decimal("4.500000"), Decimal("0.000000")]


def test_expense_amount_half_even(spark):
    df = spark.createDataFrame(
        [(Decimal("2.345"),), (Decimal("2.355"),), (Decimal("0.004"),), (Decimal("-3.125"),)], "x decimal(18,4)"
    )
    got = [r[0] for r in df.select(expense_amount("x")).collect()]
    assert got == [Decimal("2.34"), Decimal("2.36"), Decimal("0.00"), Decimal("3.12")]


def test_keys_concatenate_without_separator_and_skip_nulls(spark):
    df = spark.createDataFrame([("1", "11", 5, "S1", 9), ("11", "1", 5, None, 9)], "st string, dr string, sq bigint, si string, t int")
    got = df.select(txn_key("st", "dr", "sq"), ticket_no("si", "dr", "t")).collect()
    assert [tuple(r) for r in got] == [("1115", "S1119"), ("1115", "19")]


def test_sku_in_trims_and_ignores_case(spark):
    df = spark.createDataFrame([(" ecofee ",), ("ECOFEE",), ("ECO FEE",), (None,)], "s string")
    got = [r[0] for r in df.select(sku_in("s", "EcoFee")).collect()]
    assert got == [True, True, False, False]
    assert [r[0] for r in df.select(sku_in("s", [])).collect()] == [False] * 4


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("1",)], "s string").select(int_or_zero("s"), normalize_duty(F.col("s")))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
