"""One customer with a third of the orders, one product and one order with a third of the lines: same answers,
split joins."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from retail_spark.plans import history, marts
from retail_spark.sources.raw import CUSTOMER_FEED, CUSTOMERS, ORDER_HEADERS, ORDER_ITEMS, PRODUCTS
from tests.oracle import assert_matches_sql


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    # Made-up shop rows for the test: customer 1 places a third of the orders, product 1 is on a third of the lines.
    d = str(tmp_path_factory.mktemp("skewed"))
    t0 = dt.datetime(2025, 1, 1)
    n_orders = 3000
    customers = [(c, f"c{c}@example.com", "A", "B", None, None, None, None, None, None,
                  ["new", "regular", "premium"][c % 3], dt.date(2024, 1, 1), True, t0, t0) for c in range(1, 301)]
    products = [(p, f"S{p}", f"P{p}", None, p % 3 + 1, f"cat{p % 3}", D("10.00") + p, D("6.00"), 10, True, t0, t0)
                for p in range(1, 61)]
    orders, items = [], []
    for o in range(1, n_orders + 1):
        cust = 1 if o % 3 == 0 else 2 + o % 299
        ts = t0 + dt.timedelta(hours=o)
        status = "returned" if o % 3 == 1 else ("completed" if o % 2 == 0 else "shipped")
        orders.append((o, cust, ts, status, None, None, None, None, "paypal", None, None, None, None, ts, ts))
        for pos, prod in enumerate({1 if o % 3 else 2, 3 + o % 57, 3 + (o * 7) % 57}):
            items.append((o * 100 + pos, o, prod, 1 + o % 3, D("11.00"), D("1.00"), D("10.00") * (1 + o % 3)))
    # Order 3000 also holds about a third of all lines.
    extra = len(items) // 2
    items.extend((3000 * 100 + 10 + i, 3000, 1 + i % 60, 1, D("11.00"), D("1.00"), D("10.00")) for i in range(extra))
    feed = []
    for k in range(3):
        for row in customers:
            changed = list(row)
            changed[10] = ["new", "regular", "premium"][(row[0] + k) % 3]
            feed.append((t0 + dt.timedelta(days=k), *changed))
    for name, rows, schema in [("customers", customers, CUSTOMERS), ("products", products, PRODUCTS),
                               ("order_headers", orders, ORDER_HEADERS), ("order_items", items, ORDER_ITEMS),
                               ("customer_feed", feed, CUSTOMER_FEED)]:
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


@pytest.mark.parametrize("job,sql", [
    (marts.mart_sales_daily, marts.MART_SALES_DAILY_SQL),
    (marts.mart_customer_lifetime, marts.MART_CUSTOMER_LIFETIME_SQL),
    (marts.mart_product_performance, marts.MART_PRODUCT_PERFORMANCE_SQL),
    (history.sales_by_segment_at_order_time, history.SALES_BY_SEGMENT_AT_ORDER_TIME_SQL),
], ids=["daily", "customer", "product", "segment"])
def test_answers_hold_under_skew(spark, skewed, job, sql):
    assert_matches_sql(job(spark, skewed), skewed, sql)


def test_hot_customer_join_is_split(spark, skewed):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        from retail_spark.plans.warehouse import fact_from_raw
        from retail_spark.sources.raw import Raw
        raw = Raw(spark, skewed)
        # Force the shuffled join that large version tables get.
        df = history.segment_sales(fact_from_raw(raw), history.customer_history(raw.customer_feed), broadcast_bytes=0)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan, plan


def test_hot_order_and_repeated_lines_count_once(spark, skewed):
    from retail_spark.plans.warehouse import sales_fact
    from retail_spark.sources.raw import Raw
    raw = Raw(spark, skewed)
    repeated = raw.order_items.unionByName(raw.order_items.filter("order_id = 3000"))
    fact = sales_fact(repeated, raw.order_headers, raw.products)
    assert fact.count() == raw.order_items.count() == fact.select("sales_key").distinct().count()
