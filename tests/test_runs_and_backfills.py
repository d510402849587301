"""Backfills on hand-built rows; invariants of whole runs; plan shape of every job."""

import contextlib
import io
import json
import os
from decimal import Decimal

import pytest

from retail_ledger.config import DEFAULT
from retail_ledger.operators.ingest import new_sales_rows
from retail_ledger.plans import backfills, ingest
from retail_ledger.plans.jobs import JOBS
from retail_ledger.sources.tables import Tables
from tests.compare import multiset
from tests.conftest import data_root
from tests.tables import empty_tables, sale


def pos(drawer, seq, line_no, duty, **kw):
    row = {"transaction_id": seq, "seq": seq, "item_line_id": line_no, "line_no": line_no, "line_number": line_no,
           "ticket": 7, "business_date": "2025-12-10T00:00:00", "site": "S1", "store": "10", "drawer": drawer,
           "view_type": "RetailTransactionStockView", "action": "SELL", "sku": "P1", "duty_type": duty,
           "txn_kind": "Sale", "qty": 1, "list_price": 1, "ext_amount": 1, "untaxed_amount": 1,
           "grand_total": 5, "net_total": 4}
    row.update(kw)
    return row


def test_duty_migration_and_repair(spark):
    sales = [
        sale("A", 1, "P1", 1, drawer="1", seq=1, duty_type=None),
        sale("B", 1, "P1", 1, drawer="1", seq=2, duty_type=None, trans_type=None),
        sale("C", 1, "P1", 1, drawer="1", seq=3, duty_type="DF"),
    ]
    lines = [pos("1", 1, 1, "DF"), pos("1", 3, 1, "dutyfree")]
    root = empty_tables(spark, [], store_sales=sales, pos_lines=lines)
    migrated = {(r.txn_key, r.duty_type) for r in backfills.migrate_duty_type(spark, root).collect()}
    assert migrated == {("A", "DP"), ("B", "DF")}
    repaired = {(r.txn_key, r.duty_type) for r in backfills.repair_duty_type(spark, root).collect()}
    assert repaired == {("A", "DP"), ("C", "DF")}


def test_sales_tax_and_ticket_backfills(spark):
    sales = [
        sale("A", 1, "P1", 1, drawer=" 1", seq=1, sales_tax=None, ticket_no=None),
        sale("B", 1, "P1", 1, drawer="1", seq=2, sales_tax=None, ticket_no=""),
        sale("C", 1, "P1", 1, drawer="1", seq=9, sales_tax=None, ticket_no=None),
    ]
    lines = [pos(" 1", 1, 1, "DF"), pos("1", 2, 1, "DF", ticket=8), pos("1", 2, 2, "DF", ticket=9)]
    root = empty_tables(spark, [], store_sales=sales, pos_lines=lines)
    tax = {(r.txn_key, r.sales_tax) for r in backfills.backfill_sales_tax(spark, root).collect()}
    assert tax == {("A", Decimal("1.0000")), ("B", Decimal("1.0000")), ("C", Decimal("0.0000"))}
    tickets = {(r.txn_key, r.ticket_no) for r in backfills.backfill_ticket_no(spark, root).collect()}
    assert tickets == {("A", "S1 17")}


def test_rekey_keeps_orphans_and_is_idempotent(spark):
    sales = [sale("S10" + "1" + "5", 1, "P1", 1, store="10", drawer="1", seq=5)]
    errors = [dict(sale("S1015", 1, "P1", 1), created_at="2025-12-11T00:00:00", message="m"),
              dict(sale("ORPHAN", 1, "P1", 1), created_at="2025-12-11T00:00:00", message="m")]
    root = empty_tables(spark, ["store_payments"], store_sales=sales, delivery_errors=errors)
    got = sorted(tuple(r) for r in backfills.rekey_transactions(spark, root).collect())
    assert got == [("delivery_errors", "S1015", "1015", 1), ("store_sales", "S1015", "1015", 1)]
    again = empty_tables(spark, ["store_payments", "delivery_errors"],
                         store_sales=[sale("1015", 1, "P1", 1, store="10", drawer="1", seq=5)])
    assert backfills.rekey_transactions(spark, again).count() == 0


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plans_have_no_python_udf_or_cartesian_product(spark, name):
    df = JOBS[name](spark, data_root("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_reach_the_parquet_scan(spark):
    df = ingest.take_batch(spark, data_root("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert "PushedFilters: [IsNotNull(view_type), EqualTo(view_type,RetailTransactionStockView)" in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("ingest_sales", "EqualTo(view_type,RetailTransactionStockView)"),
    ],
)
def test_job_scans_push_their_filters(spark, name, pushed):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        JOBS[name](spark, data_root("sf0.001")).explain("formatted")
    assert pushed in out.getvalue()


@pytest.mark.parametrize(
    ("step", "job"),
    [
        ("ticket_no", backfills.backfill_ticket_no),
        ("duty_type", backfills.migrate_duty_type),
        ("sales_tax", backfills.backfill_sales_tax),
        ("doc_entry", backfills.backfill_doc_entry),
        ("rekey", backfills.rekey_transactions),
    ],
)
def test_backfills_are_idempotent(spark, tmp_path, step, job):
    src = data_root("odd")
    after = backfills.next_sales(spark, src, step)
    assert after.count() == Tables(spark, src).store_sales.count()
    # A second folder with the backfilled sales and the same other tables.
    second = str(tmp_path / "data")
    os.makedirs(second)
    for name in os.listdir(src):
        if name != "store_sales.parquet":
            os.symlink(os.path.join(src, name), os.path.join(second, name))
    after.write.parquet(os.path.join(second, "store_sales.parquet"))
    if step == "doc_entry":
        # Numbers that resolved the first time are no longer missing.
        resolved = {r.doc_num for r in job(spark, src).collect()}
        assert not resolved & {r.doc_num for r in job(spark, second).collect()}
    else:
        assert job(spark, second).count() == 0


def test_bounded_ingest_runs_add_up_to_one_full_ingest(spark, tmp_path):
    from retail_ledger.operators.ingest import bounded_batch, new_sales_with_source

    t = Tables(spark, data_root("sf0.001"))
    full = new_sales_rows(t.pos_lines, t.store_sales, t.store_map, DEFAULT)
    sales, loaded, runs_done = t.store_sales, [], 0
    while True:
        batch = bounded_batch(new_sales_with_source(t.pos_lines, sales, t.store_map, DEFAULT), 50)
        path = str(tmp_path / f"batch{runs_done}")
        batch.drop("transaction_id", "item_line_id").write.parquet(path)
        written = spark.read.parquet(path)
        n = written.count()
        if n == 0:
            break
        transactions = batch.select("transaction_id").distinct().count()
        assert transactions >= 1
        loaded.append(written)
        sales = sales.unionByName(written)
        runs_done += 1
        assert runs_done < 100
    added = loaded[0]
    for df in loaded[1:]:
        added = added.unionByName(df)
    assert runs_done > 1
    assert multiset(added.collect()) == multiset(full.collect())
