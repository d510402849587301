"""Tables kept from run to run: what a run writes, reads and leaves behind."""

import dataclasses
import json
import os
import re
from datetime import date

import pytest
from retail_ledger.operators.ingest import classify_fresh_lines
from retail_ledger.plans.deliveries import build_plan
from retail_ledger.sources.tables import Tables
from tests.conftest import data_root
from tests.tables import empty_tables, sale, stock, store_row, tender
from tests.test_runs_and_backfills import pos
from tests.test_sending import ALL


def _plan(df):
    return df._jdf.queryExecution().toString()


def _files(folder):
    return {os.path.join(at, f) for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def _night(spark, **tables):
    """Two sales of one day, one of them new at the POS, and stock for both."""
    new = pos("D1", 2, 1, "DutyFree", store="1", trans_type="DutyFree")
    return empty_tables(
        spark, [*ALL, "pos_tenders"], store_map=[store_row("W1", drawer="D1", store=1)], stock_replies=[stock("P1", "W1", 100)],
        store_sales=[sale("1D11", 1, "P1", 2, seq=1, store="1", drawer="D1")], pos_lines=[new], **{"tender_map": [tender("CA", "100", "Cash")], **tables},
    )


def _bodies(folder):
    """Documents that the ERP would collect: those in folders marked as complete."""
    found = []
    for run in os.listdir(folder):
        if os.path.exists(folder / run / "_SUCCESS"):
            for at, _, files in os.walk(folder / run):
                for name in (f for f in files if f.endswith(".json")):
                    with open(os.path.join(at, name), encoding="utf-8") as lines:
                        found += [(os.path.basename(at), json.loads(line)["doc_key"]) for line in lines]
    return sorted(found)


def _wide_shuffles(spark, df, *columns):
    """How many shuffles of the plan carry any of ``columns``, with no join broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df.select("*")._jdf.queryExecution(), "formatted")
    finally:
        for name in ("autoBroadcastJoinThreshold", "maxMetadataStringLength", "debug.maxToStringFields"):
            spark.conf.unset(f"spark.sql.{name}")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert inputs
    return sum(any(re.search(rf"\b{c}#", line) for c in columns) for line in inputs)


def test_planning_shuffles_whole_lines_once(spark):
    t = Tables(spark, data_root("sf0.001"))
    lines = build_plan(t.store_sales, t.delivery_errors, t.store_map, t.stock_replies).lines
    assert _wide_shuffles(spark, lines, "description") == 1
