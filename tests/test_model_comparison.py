"""Warehouse choice and outcomes against a plain row-at-a-time model on random inputs."""

import random
from decimal import Decimal

import pytest

from retail_ledger.plans import deliveries
from tests.tables import empty_tables, sale, stock, store_row

SKUS = ["P1", "P2", "P3", "p1 ", "ECOFEE", "GiftWrap", "SVC-ASSEMBLY"]
LISTS = {("1", "DF"): ["WA", "WB", "WC"], ("1", "DP"): ["WD"], ("2", "DF"): ["WB"]}


def random_case(seed):
    rnd = random.Random(seed)
    sales = []
    for t in range(1, 16):
        drawer = rnd.choice(["1", "1", "2", "3"])
        modifier = 1 if rnd.random() < 0.15 else 0
        for n in range(1, rnd.randint(1, 4) + 1):
            qty = Decimal(rnd.choice([-1, 0, 1, 2, 3, 5]))
            sales.append(
                sale(
                    f"T{t:02d}", n, rnd.choice(SKUS), qty, drawer=drawer, trans_type=rnd.choice(["DF", "DP", None]),
                    duty_type=rnd.choice(["DF", "DP", None]), modifier=modifier if n == 1 else rnd.choice([0, modifier]),
                    warehouse=rnd.choice([None, None, None, " wz ", ""]), sales_tax=Decimal("1.25"),
                )
            )
    store_map = [store_row(w, f"C{d}{u}", drawer=d, duty_type=u) for (d, u), ws in LISTS.items() for w in ws]
    stock_rows = [
        stock(s, w, rnd.randint(0, 6), rnd.randint(0, 2)) for s in ["P1", "P2", "P3"] for w in ["WA", "WB", "WC", "WD"]
        if rnd.random() < 0.8
    ]
    return sales, store_map, stock_rows


def model(sales, stock_rows):
    """Each transaction in turn, each line in turn, as a loop would do it."""
    avail = {}
    for r in stock_rows:
        body = r["body"]
        in_stock = Decimal(body.split('"InStock": ')[1].split(",")[0])
        committed = Decimal(body.split('"Committed": ')[1].split("}")[0])
        avail[(r["sku"], r["warehouse"])] = in_stock - committed
    txns = {}
    for r in sales:
        txns.setdefault(r["txn_key"], []).append(r)
    rules, outcomes = {}, {}
    for key, lines in txns.items():
        lines.sort(key=lambda r: r["line_no"])
        head = lines[0]
        is_return = head["modifier"] == 1
        header_duty = head["trans_type"] or "DF"
        mapped = (head["drawer"], header_duty) in LISTS
        fee = [r["sku"].strip().upper() == "ECOFEE" for r in lines]
        unmapped = short = False
        for r, is_fee in zip(lines, fee):
            if is_fee:
                continue
            sku = r["sku"].strip().upper()
            wl = LISTS.get((r["drawer"], (r["duty_type"] or r["trans_type"] or "DF").upper()))
            if r["warehouse"] and r["warehouse"].strip():
                rule = (r["warehouse"].strip(), "override")
            elif not wl:
                rule = (None, "unmapped")
            elif is_return:
                rule = (wl[0], "return")
            elif sku in ("GIFTWRAP", "SVC-ASSEMBLY"):
                rule = (wl[0], "exempt")
            else:
                hit = next((w for w in wl if avail.get((sku, w), Decimal(0)) >= r["qty"]), None)
                rule = (hit, "stock") if hit else (None, "short")
            rules[(key, r["line_no"])] = rule
            unmapped |= rule[1] == "unmapped"
            short |= rule[1] == "short"
        if not mapped:
            outcome = "unmapped_header"
        elif all(fee):
            outcome = "fee_only"
        elif unmapped:
            outcome = "unmapped_line"
        elif short:
            outcome = "short"
        else:
            outcome = "ready"
        outcomes[key] = (outcome, is_return, fee.count(False))
    return rules, outcomes


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_spark_plan_matches_the_loop_model(spark, seed):
    sales, store_map, stock_rows = random_case(seed)
    root = empty_tables(spark, ["delivery_errors"], store_sales=sales, store_map=store_map, stock_replies=stock_rows)
    want_rules, want_outcomes = model(sales, stock_rows)
    got_rules = {(r.txn_key, r.line_no): (r.warehouse, r.rule)
                 for r in deliveries.warehouse_assignment(spark, root).collect()}
    got_outcomes = {r.txn_key: (r.outcome, r.is_return, r.doc_lines)
                    for r in deliveries.delivery_outcomes(spark, root).collect()}
    assert got_rules == want_rules
    assert got_outcomes == want_outcomes


def reserving_model(sales, stock_rows):
    """Transactions by (lowest business date, txn_key), each taking stock when it ends ready."""
    avail = {}
    for r in stock_rows:
        body = r["body"]
        in_stock = Decimal(body.split('"InStock": ')[1].split(",")[0])
        committed = Decimal(body.split('"Committed": ')[1].split("}")[0])
        avail[(r["sku"], r["warehouse"])] = in_stock - committed
    txns = {}
    for r in sales:
        txns.setdefault(r["txn_key"], []).append(r)
    order = sorted(txns, key=lambda k: (min(r["business_date"] for r in txns[k]), k))
    taken, out = dict(avail), {}
    for key in order:
        lines = sorted(txns[key], key=lambda r: r["line_no"])
        head = lines[0]
        is_return = head["modifier"] == 1
        mapped = (head["drawer"], head["trans_type"] or "DF") in LISTS
        local, rows, failed = dict(taken), {}, not mapped
        for r in lines:
            sku = r["sku"].strip().upper()
            if sku == "ECOFEE":
                continue
            wl = LISTS.get((r["drawer"], (r["duty_type"] or r["trans_type"] or "DF").upper()))
            left = None
            if r["warehouse"] and r["warehouse"].strip():
                wh, rule = r["warehouse"].strip(), "override"
            elif not wl:
                wh, rule = None, "unmapped"
            elif is_return:
                wh, rule = wl[0], "return"
            elif sku in ("GIFTWRAP", "SVC-ASSEMBLY"):
                wh, rule = wl[0], "exempt"
            else:
                wh = next((w for w in wl if local.get((sku, w), Decimal(0)) >= r["qty"]), None)
                rule = "stock" if wh else "short"
                if wh:
                    local[(sku, wh)] = local.get((sku, wh), Decimal(0)) - r["qty"]
                    left = local[(sku, wh)]
            failed |= rule in ("unmapped", "short")
            rows[(key, r["line_no"])] = (wh, rule, left)
        if not failed:
            taken = local
        for k, v in rows.items():
            out[k] = (*v, not failed)
    return out


def dated_case(seed):
    sales, store_map, stock_rows = random_case(seed)
    rnd = random.Random(seed * 7)
    days = {}
    for r in sales:
        day = days.setdefault(r["txn_key"], rnd.choice(["2025-12-09", "2025-12-10", "2025-12-11"]))
        r["business_date"] = f"{day}T00:00:00"
    return sales, store_map, stock_rows


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_reserving_choice_matches_the_sequential_model(spark, seed):
    sales, store_map, stock_rows = dated_case(seed)
    root = empty_tables(spark, ["delivery_errors"], store_sales=sales, store_map=store_map, stock_replies=stock_rows)
    want = reserving_model(sales, stock_rows)
    got = {(r.txn_key, r.line_no): (r.warehouse, r.rule, r.remaining, r.ready)
           for r in deliveries.assign_with_reservation(spark, root).collect()}
    assert got == want


def dense_case(seed):
    """Many transactions on two SKUs and little stock, so give-backs cascade."""
    rnd = random.Random(seed)
    sales = []
    for t in range(1, 31):
        day = rnd.choice(["2025-12-09", "2025-12-10"])
        for n in range(1, rnd.randint(1, 3) + 1):
            sales.append(sale(f"D{t:02d}", n, rnd.choice(["P1", "P2", "P3"]), Decimal(rnd.randint(1, 3)),
                              business_date=f"{day}T00:00:00", trans_type="DF", duty_type="DF", warehouse=None))
    store_map = [store_row(w, "C1DF", drawer="1", duty_type="DF") for w in LISTS[("1", "DF")]]
    stock_rows = [stock("P1", "WA", 6), stock("P1", "WB", 4), stock("P2", "WA", 5), stock("P2", "WC", 3),
                  stock("P3", "WB", 1)]
    return sales, store_map, stock_rows


@pytest.mark.parametrize("seed", [11, 12])
def test_reserving_choice_with_cascading_give_backs(spark, seed):
    sales, store_map, stock_rows = dense_case(seed)
    root = empty_tables(spark, ["delivery_errors"], store_sales=sales, store_map=store_map, stock_replies=stock_rows)
    want = reserving_model(sales, stock_rows)
    snapshot, _ = model(sales, stock_rows)
    assert any((w[0], w[1]) != snapshot[k] for k, w in want.items())
    got = {(r.txn_key, r.line_no): (r.warehouse, r.rule, r.remaining, r.ready)
           for r in deliveries.assign_with_reservation(spark, root).collect()}
    assert got == want


def test_reserving_choice_on_real_tables_matches_a_sequential_loop(spark):
    from retail_ledger.config import DEFAULT
    from retail_ledger.functions import sku_code
    from retail_ledger.plans.deliveries import build_plan
    from retail_ledger.sources.replies import stock_snapshot
    from retail_ledger.sources.tables import Tables
    from tests.conftest import data_root

    root = data_root("sf0.001")
    t = Tables(spark, root)
    lines = build_plan(t.store_sales, t.delivery_errors, t.store_map, t.stock_replies, DEFAULT).lines
    rows = lines.select(
        "txn_key", "line_no", "business_date", "is_fee", "rule", "chosen_warehouse", "warehouses", "qty",
        sku_code("sku").alias("sku_code"), "card_code", "any_unmapped",
    ).collect()
    avail = {(r.sku_code, r.wh): r.available for r in stock_snapshot(t.stock_replies).collect()}
    txns = {}
    for r in rows:
        txns.setdefault(r.txn_key, []).append(r)
    order = sorted(txns, key=lambda k: (min(r.business_date for r in txns[k]), k))
    taken, want = dict(avail), {}
    for key in order:
        local, out = dict(taken), {}
        failed = txns[key][0].card_code is None or txns[key][0].any_unmapped
        for r in sorted(txns[key], key=lambda r: r.line_no):
            if r.is_fee:
                continue
            left = None
            if r.rule in ("stock", "short"):
                wh = next((w for w in r.warehouses if local.get((r.sku_code, w), Decimal(0)) >= r.qty), None)
                rule = "stock" if wh else "short"
                if wh:
                    local[(r.sku_code, wh)] = local.get((r.sku_code, wh), Decimal(0)) - r.qty
                    left = local[(r.sku_code, wh)]
            else:
                wh, rule = r.chosen_warehouse, r.rule
            failed |= rule == "short"
            out[(key, r.line_no)] = (wh, rule, left)
        if not failed:
            taken = local
        for k, v in out.items():
            want[k] = (*v, not failed)
    got = {(r.txn_key, r.line_no): (r.warehouse, r.rule, r.remaining, r.ready)
           for r in deliveries.assign_with_reservation(spark, root).collect()}
    assert got == want
