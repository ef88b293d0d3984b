"""As-of joins, price change effects and late extracts, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retail_spark.operators.asof import as_of_join
from retail_spark.plans import history as H
from retail_spark.sources import history_store
from retail_spark.sources.raw import PRODUCT_FEED

START = dt.datetime(2025, 1, 1, 3)


@pytest.mark.parametrize("max_bytes", [1 << 28, 0])
def test_hot_product_with_a_thousand_versions(spark, max_bytes):
    rng = random.Random(2)
    starts = {1: [START + dt.timedelta(hours=i) for i in range(1000)], 2: [START], 3: [START, START + dt.timedelta(hours=7)]}
    versions = [(p, t, nxt, i) for p, ts in starts.items() for i, (t, nxt) in enumerate(zip(ts, [*ts[1:], None]))]
    events = [(i, 1 if i % 3 == 0 else rng.choice([1, 2, 3, 4, None]),
               rng.choice([None, START, START + dt.timedelta(minutes=rng.randrange(-600, 70_000))])) for i in range(3000)]
    found = as_of_join(spark.createDataFrame(events, "id long, p long, at timestamp_ntz"),
                       spark.createDataFrame(versions, "p long, valid_from timestamp_ntz, valid_to timestamp_ntz, v int"),
                       "p", "at", ["v"], max_bytes=max_bytes)
    assert found.columns == ["id", "p", "at", "v"]
    for i, p, at, v in found.collect():
        begun = [n for n, t in enumerate(starts.get(p, [])) if at and t <= at]
        assert v == (begun[-1] if begun else None), (i, p, at)
    assert found.count() == len(events)


def test_sales_near_several_price_changes_count_for_each(spark):
    day = lambda n: START + dt.timedelta(days=n)
    prices = [(0, 5.0), (10, 6.0), (12, 6.0), (20, None), (21, 7.0), (30, 5.0)]
    versions = [(1, day(d), day(prices[i + 1][0]) if i + 1 < len(prices) else None, p) for i, (d, p) in enumerate(prices)]
    sales = [(1, day(d), 1, 10, "completed") for d in range(-30, 80)] + [(1, day(15), 100, 1000, "returned")]
    found = H.change_effects(
        spark.createDataFrame(sales, "product_id long, order_date timestamp_ntz, quantity int, gross_amount int, order_status string"),
        spark.createDataFrame(versions, "product_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, price double"))
    assert sorted((r.changed_at, r.old_price, r.new_price, r.units_before, r.units_after, int(r.revenue_after))
                  for r in found.collect()) == [(day(10), 5.0, 6.0, 28, 28, 280), (day(30), 7.0, 5.0, 28, 28, 280)]


def feed(spark, rows):
    """Made-up product extracts of (day, product, stock)."""
    return spark.createDataFrame([tuple({"extracted_at": START + dt.timedelta(days=d), "product_id": p, "stock_quantity": s}
                                        .get(f.name) for f in PRODUCT_FEED.fields) for d, p, s in rows], PRODUCT_FEED)


def test_late_extracts_in_any_order_give_the_same_history(spark, tmp_dir):
    rng = random.Random(4)
    rows = [(d, p, rng.choice([1, 2, None])) for d in range(12) for p in range(6) if rng.random() < 0.8]
    late = [6, 0, 11, 3]
    applied = [r for r in rows if r[0] not in late]
    H.refresh_history(spark, feed(spark, applied), tmp_dir, "snap_products", H.product_history)
    for day in late:
        extract = [r for r in rows if r[0] == day]
        H.backfill_products(spark, feed(spark, extract), feed(spark, applied), tmp_dir)
        applied += extract
    state = lambda df: Counter(map(str, df.select("product_id", "stock_quantity", "valid_from", "valid_to", "scd_id").collect()))
    assert state(history_store.read_history(spark, tmp_dir, "snap_products")) == state(H.product_history(feed(spark, rows)))
    assert H.backfill_products(spark, feed(spark, [r for r in rows if r[0] in late]), feed(spark, applied), tmp_dir).count() == 0


def test_an_extract_that_changed_nothing_opens_a_version_after_a_late_one(spark, tmp_dir):
    applied = feed(spark, [(1, 7, 5), (3, 7, 5)])
    H.refresh_history(spark, applied, tmp_dir, "snap_products", H.product_history)
    found = H.backfill_products(spark, feed(spark, [(2, 7, 9)]), applied, tmp_dir).orderBy("valid_from").collect()
    assert [(r.action, r.stock_quantity) for r in found] == [("changed", 5), ("added", 9), ("added", 5)]
    assert history_store.read_open(spark, tmp_dir, "snap_products").select(F.max("valid_from")).first()[0] == START + dt.timedelta(days=3)
