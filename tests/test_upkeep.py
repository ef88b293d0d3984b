"""The daily warehouse run leaves the same tables as a full build, and touches only what its orders concern."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from retail_spark.plans import upkeep
from retail_spark.sources.raw import CUSTOMERS, ORDER_HEADERS, ORDER_ITEMS, PRODUCTS
from retail_spark.sources.sliced import SlicedTables

DAY = dt.datetime(2025, 1, 10, 9)


def rows(spark, schema, records):
    """Made-up rows; columns that a record leaves out are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in records], schema)


def order(number, version, customer=1, days=0, status="completed", dated=True):
    return {"order_id": number, "customer_id": customer, "status": status, "updated_at": DAY + dt.timedelta(hours=version),
            "order_date": DAY + dt.timedelta(days=days) if dated else None}


@pytest.fixture()
def shop(spark):
    """Lines of 60 orders over five products, one of which is on every order."""
    cents = lambda x: Decimal(x).scaleb(-2)
    lines = [{"order_item_id": 100 * o + i, "order_id": o, "product_id": 1 if i == 0 else 1 + (o + i) % 5, "quantity": i + 1,
              "unit_price": cents(500 + o), "discount": cents(o % 3), "line_total": cents((i + 1) * (500 + o - o % 3))}
             for o in range(60) for i in range(o % 3 + 1)]
    products = [{"product_id": p, "name": f"p{p}", "category_name": "x", "price": cents(900), "cost": cents(100 * p or 1),
                 "is_active": True} for p in range(1, 7)]
    customers = [{"customer_id": c, "first_name": "A", "last_name": "B", "is_active": True} for c in range(1, 8)]
    return rows(spark, ORDER_ITEMS, lines), rows(spark, PRODUCTS, products), rows(spark, CUSTOMERS, customers)


def contents(spark, base):
    tables = SlicedTables(spark, base)
    found = {upkeep.FACT: tables.read(upkeep.FACT, upkeep.FACT_SCHEMA), upkeep.ORDERS: tables.read(
        upkeep.ORDERS, upkeep.ORDER_SCHEMA)}
    found |= {name: tables.read_whole(name) for name in (upkeep.DAILY, upkeep.CUSTOMERS, upkeep.PRODUCTS)}
    return {name: sorted(map(str, df.collect())) for name, df in found.items()}


def test_every_run_equals_a_full_build(spark, shop, tmp_dir):
    rng = random.Random(8)
    states = ["completed", "shipped", "cancelled", "returned", None]
    batches = [[order(o, 0, o % 7, o % 50, rng.choice(states)) for o in range(40)]]
    # A customer's first and last order are cancelled, one order moves to another month and customer, others lose their date.
    batches.append([order(1, 1, 1, 1, "cancelled"), order(36, 1, 1, 36, "cancelled"), order(5, 1, 2, 70), order(9, 1, 9, 9)])
    batches += [[order(rng.randrange(60), v, rng.choice([None, *range(8)]), rng.randrange(80), rng.choice(states),
                       rng.random() < 0.9) for _ in range(25)] for v in (2, 3)]
    base, seen = f"{tmp_dir}/kept", []
    for number, batch in enumerate(batches):
        batch = list({o["order_id"]: o for o in batch}.values())
        seen += batch
        everything = rows(spark, ORDER_HEADERS, seen)
        if number == 0:
            upkeep.build(spark, base, everything, *shop)
            continue
        before = contents(spark, base)
        report = upkeep.apply_orders(spark, base, rows(spark, ORDER_HEADERS, batch), *shop).collect()
        upkeep.build(spark, f"{tmp_dir}/full-{number}", everything, *shop)
        after = contents(spark, base)
        assert after == contents(spark, f"{tmp_dir}/full-{number}")
        sold = {r.key_value for r in report if r.table_name == upkeep.FACT}
        assert len(sold) >= len(set(after[upkeep.FACT]) - set(before[upkeep.FACT])) > 0
    assert upkeep.apply_orders(spark, base, rows(spark, ORDER_HEADERS, seen), *shop).count() == 0
    assert contents(spark, base) == after


def test_one_order_reads_and_writes_one_month(spark, shop, tmp_dir, monkeypatch):
    monkeypatch.setattr(upkeep, "ORDERS_PER_SLICE", 10)
    first = rows(spark, ORDER_HEADERS, [order(o, 0, 1, 10 * o) for o in range(50)])
    upkeep.build(spark, tmp_dir, first, *shop)
    read, parts = [], SlicedTables(spark, tmp_dir).parts
    whole = SlicedTables.parts_of
    monkeypatch.setattr(SlicedTables, "parts_of", lambda self, table, slices=None: (
        found := whole(self, table, slices), read.append((table, slices is None, len(found))))[0])
    upkeep.apply_orders(spark, tmp_dir, rows(spark, ORDER_HEADERS, [order(7, 1, 1, 70, "returned"), order(55, 1, 1, 71)]), *shop)
    # The whole fact is only named for a look-up of first and last order times.
    assert all(n == 1 for table, everything, n in read if table in (upkeep.FACT, upkeep.ORDERS) and not everything)
    changed = [p for p in SlicedTables(spark, tmp_dir).parts if p not in parts]
    assert sorted(p.slice for p in changed if p.table == upkeep.FACT) == ["2025-03"]
    assert sorted(p.slice for p in changed if p.table == upkeep.ORDERS) == ["0", "5"]


def test_a_build_joins_each_order_once(spark, shop, tmp_dir, monkeypatch):
    versions = rows(spark, ORDER_HEADERS, [order(o, v, 1, o) for o in range(9) for v in range(3)])
    joined, whole = [], upkeep.sales_fact
    monkeypatch.setattr(upkeep, "sales_fact", lambda items, orders, *rest: (
        joined.append(orders.count()), whole(items, orders, *rest))[1])
    upkeep.build(spark, tmp_dir, versions, *shop)
    assert joined == [9]


def test_a_run_that_stops_changes_nothing(spark, shop, tmp_dir, monkeypatch):
    upkeep.build(spark, tmp_dir, rows(spark, ORDER_HEADERS, [order(o, 0, 1, o) for o in range(9)]), *shop)
    before, late = contents(spark, tmp_dir), rows(spark, ORDER_HEADERS, [order(3, 1, 2, 3)])
    with monkeypatch.context() as broken:
        broken.setattr(SlicedTables, "commit", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.apply_orders(spark, tmp_dir, late, *shop)
    assert contents(spark, tmp_dir) == before
    assert upkeep.apply_orders(spark, tmp_dir, late, *shop).count() > 0 and contents(spark, tmp_dir) != before
