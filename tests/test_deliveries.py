"""Warehouse choice, outcomes and expenses on hand-built transactions."""

from decimal import Decimal

from retail_ledger.plans import deliveries
from tests.tables import empty_tables, sale, stock, store_row

MAP = [store_row("WA"), store_row("WB")]


def _run(spark, job, sales, stock_rows, store_map=MAP, errors=()):
    root = empty_tables(
        spark, ["delivery_errors"], store_sales=sales, stock_replies=stock_rows, store_map=store_map,
        **({"delivery_errors": list(errors)} if errors else {}),
    )
    return job(spark, root)


def _rules(df):
    return {(r.txn_key, r.line_no): (r.warehouse, r.rule) for r in df.collect()}


def test_first_warehouse_with_enough_stock(spark):
    sales = [sale("T1", 1, "P1", 5), sale("T2", 1, "P2", 5)]
    stock_rows = [stock("P1", "WA", 4), stock("P1", "WB", 5), stock("P2", "WA", 3), stock("P2", "WB", 3)]
    got = _rules(_run(spark, deliveries.warehouse_assignment, sales, stock_rows))
    assert got == {("T1", 1): ("WB", "stock"), ("T2", 1): (None, "short")}


def test_lines_do_not_reserve_stock(spark):
    sales = [sale("T1", 1, "P1", 5), sale("T1", 2, "P1", 5)]
    got = _rules(_run(spark, deliveries.warehouse_assignment, sales, [stock("P1", "WA", 5)]))
    assert got == {("T1", 1): ("WA", "stock"), ("T1", 2): ("WA", "stock")}


def test_override_return_and_exempt_skip_the_stock_check(spark):
    sales = [
        sale("T1", 1, "P1", 5, warehouse="  wz  "),
        sale("T2", 1, "P1", -1, modifier=1),
        sale("T3", 1, " giftwrap", 1),
    ]
    got = _rules(_run(spark, deliveries.warehouse_assignment, sales, []))
    assert got == {("T1", 1): ("wz", "override"), ("T2", 1): ("WA", "return"), ("T3", 1): ("WA", "exempt")}


def test_outcomes_are_all_or_nothing(spark):
    sales = [
        sale("OK", 1, "P1", 1), sale("OK", 2, "ECOFEE", 1, ext_amount=3),
        sale("SHORT", 1, "P1", 1), sale("SHORT", 2, "P2", 9), sale("SHORT", 3, "P1", 1),
        sale("FEE", 1, "ECOFEE", 1),
        sale("NOMAP", 1, "P1", 1, store="99"),
        sale("LINE", 1, "P1", 1), sale("LINE", 2, "P1", 1, duty_type="DP"),
    ]
    stock_rows = [stock("P1", "WA", 10), stock("P2", "WA", 1)]
    got = {r.txn_key: (r.outcome, r.doc_lines, r.is_mixed) for r in
           _run(spark, deliveries.delivery_outcomes, sales, stock_rows).collect()}
    assert got == {
        "OK": ("ready", 1, False),
        "SHORT": ("short", 3, False),
        "FEE": ("fee_only", 0, False),
        "NOMAP": ("unmapped_header", 1, False),
        "LINE": ("unmapped_line", 2, False),
    }


def test_transactions_with_an_error_row_are_not_pending(spark):
    sales = [sale("T1", 1, "P1", 1), sale("T2", 1, "P1", 1)]
    errors = [dict(sale("T1", 9, "P1", 1), created_at="2025-12-11T00:00:00", message="[SAP Error] x")]
    got = {r.txn_key for r in _run(spark, deliveries.delivery_outcomes, sales, [stock("P1", "WA", 5)],
                                   errors=errors).collect()}
    assert got == {"T2"}


def test_expenses_tax_from_first_line_and_fee_sum(spark):
    sales = [
        sale("T1", 1, "P1", 1, sales_tax=Decimal("-2.345")),
        sale("T1", 2, "ECOFEE", 1, ext_amount=3),
        sale("T1", 3, "ecofee ", 1, ext_amount=-1),
        sale("T2", 1, "P1", 1, sales_tax=Decimal("0.004")),
        sale("T3", 1, "P1", 1, sales_tax=0),
    ]
    got = sorted(
        (r.txn_key, r.expense_code, r.line_total)
        for r in _run(spark, deliveries.delivery_expenses, sales, [stock("P1", "WA", 9)]).collect()
    )
    assert got == [("T1", 1, Decimal("2.34")), ("T1", 2, Decimal("2.00")), ("T2", 1, Decimal("0.00"))]


def test_document_lines_for_a_return(spark):
    sales = [sale("R1", 1, "P1", -3, modifier=1, ext_amount=-10), sale("R1", 2, "P2", 0, list_price=Decimal("4.5"))]
    got = sorted(
        (r.line_no, r.doc_kind, r.quantity, r.unit_price, r.warehouse, r.branch_id)
        for r in _run(spark, deliveries.delivery_lines, sales, []).collect()
    )
    assert got == [
        (1, "Returns", Decimal("3.0000"), Decimal("3.333333"), "WA", 3),
        (2, "Returns", Decimal("0.0000"), Decimal("4.500000"), "WA", 3),
    ]


def test_stock_recheck_releases_only_when_all_lines_pass(spark):
    sales = [sale("T1", 1, "P1", 1), sale("T1", 2, "P2", 1), sale("T1", 3, "P1", 1), sale("T2", 1, "P1", 1)]
    errors = [
        dict(sale(k, n, s, 2), created_at="2025-12-11T00:00:00", message="[Insufficient Inventory] x")
        for k, n, s in [("T1", 1, "P1"), ("T1", 2, "P2"), ("T1", 3, "P1"), ("T2", 1, "P1")]
    ]
    root = empty_tables(spark, [], store_sales=sales, delivery_errors=errors, store_map=MAP,
                        stock_replies=[stock("P1", "WB", 5)])
    got = {(r.txn_key, r.line_no): (r.passed, r.released, r.warehouse)
           for r in deliveries.release_stock_errors(spark, root).collect()}
    assert got == {
        ("T1", 1): (True, False, "WB"),
        ("T1", 2): (False, False, None),
        ("T1", 3): (True, False, "WB"),
        ("T2", 1): (True, True, "WB"),
    }


def test_only_erp_rejections_are_released(spark):
    errors = [
        dict(sale(k, 1, "P1", 1), created_at="2025-12-11T00:00:00", message=m)
        for k, m in [("A", "[SAP Error] x"), ("B", "[Sin Mapeo] 1|10|DF"), ("C", "[Insufficient Inventory] y")]
    ]
    root = empty_tables(spark, [], delivery_errors=errors)
    assert [r.txn_key for r in deliveries.release_erp_errors(spark, root).collect()] == ["A"]
