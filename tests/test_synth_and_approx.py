"""Sampling, synthesis and approximate aggregates: rules, shares, bounds and partition independence."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from retail_spark.operators.sampling import running_total, weighted_draws
from retail_spark.plans import approx, synth
from retail_spark.plans.warehouse import fact_from_raw
from retail_spark.sources.raw import Raw
from tests.oracle import duck, rows_of_spark


def test_running_total_numbers_rows(spark):
    df = spark.range(1, 1001).select((F.col("id") * 7).alias("k"), (F.col("id") % 3).alias("w"))
    got = {r.k: r.s for r in running_total(df, "k", "w", "s", buckets=5).collect()}
    acc, expected = 0, {}
    for i in range(1, 1001):
        expected[i * 7] = acc
        acc += i % 3
    assert got == expected


def test_weighted_draws_follow_weights_and_ignore_partitioning(spark):
    items = spark.createDataFrame([(1, 4), (2, 2), (3, 1), (4, 1)], "k long, w int")
    a = weighted_draws(items, "k", "w", 200_000, seed=3)
    shares = {r.k: r.c / 200_000 for r in a.groupBy("k").agg(F.count("*").alias("c")).collect()}
    for k, w in [(1, 4), (2, 2), (3, 1), (4, 1)]:
        assert abs(shares[k] - w / 8) < 0.005
    b = weighted_draws(items.repartition(3), "k", "w", 1000, seed=3)
    assert sorted(rows_of_spark(weighted_draws(items, "k", "w", 1000, seed=3))) == sorted(rows_of_spark(b))


def test_synth_products_rules(spark, sf0001):
    cats = Raw(spark, sf0001).categories
    prods = synth.synth_product_table(cats, 20_000, seed=5)
    rows = prods.collect()
    assert len(rows) == 20_000 and len({r.product_id for r in rows}) == 20_000
    margins = {r.id: r.margin for r in cats.collect()}
    names = {r.id: r.name for r in cats.collect()}
    share = Counter(r.category_id for r in rows)
    for cid in margins:
        assert abs(share[cid] / 20_000 - 1 / len(margins)) < 0.02
    from decimal import ROUND_HALF_UP, Decimal
    for r in rows:
        lo, hi = {1: (50, 1500), 5: (10, 50)}.get(r.category_id, (15, 200))
        assert lo <= r.price <= hi
        assert r.cost == (r.price * (1 - margins[r.category_id])).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r.category_name == names[r.category_id]
        assert r.sku == f"SKU-{r.category_id:02d}-{r.product_id:05d}"
        assert 0 <= r.stock_quantity <= 500
    assert abs(sum(r.is_active for r in rows) / 20_000 - 0.85) < 0.02
    again = synth.synth_product_table(cats.repartition(4), 20_000, seed=5)
    assert Counter(rows_of_spark(again)) == Counter(rows_of_spark(prods))


def test_orders_baskets_and_prices(spark, sf0001):
    raw = Raw(spark, sf0001)
    orders = synth.synth_order_table(raw.customers, 3000, seed=9)
    o = orders.collect()
    assert len(o) == 3000
    cust = {r.customer_id: r for r in raw.customers.dropDuplicates(["customer_id"]).collect()}
    for r in o:
        c = cust[r.customer_id]
        assert r.shipping_city == c.city and r.shipping_zip == c.zip_code
        assert dt.datetime(2023, 1, 1) <= r.order_date <= dt.datetime(2026, 7, 1)
        assert r.order_date <= r.updated_at <= r.order_date + dt.timedelta(days=5)
        assert r.created_at == r.order_date
    lines = synth.fill_baskets(raw.order_headers, raw.customers, raw.products, seed=4)
    per_order = Counter(r.order_id for r in lines.collect())
    pairs = lines.select("order_id", "product_id").distinct().count()
    assert pairs == lines.count()
    active = {r.product_id for r in raw.products.filter("is_active").collect()}
    assert {r.product_id for r in lines.collect()} <= active
    assert max(per_order.values()) <= 6
    priced = synth.price_basket_lines(lines, raw.products)
    for r in priced.limit(200).collect():
        if r.unit_price is not None:
            assert r.line_total == (r.unit_price - r.discount) * r.quantity
    same = synth.fill_baskets(raw.order_headers.repartition(5), raw.customers, raw.products, seed=4)
    assert Counter(rows_of_spark(same)) == Counter(rows_of_spark(lines))


def test_generated_dataset_is_consistent(spark, sf0001, tmp_dir):
    counts = {r.table_name: r.row_count for r in synth.generate_shop_data(spark, sf0001, out_dir=tmp_dir).collect()}
    assert counts["order_headers"] > 0 and counts["order_items"] > 0
    con = duckdb.connect()
    bad = con.execute(f"""
        SELECT count(*) FROM read_parquet('{tmp_dir}/order_headers.parquet/*.parquet') o
        LEFT JOIN (SELECT order_id, sum(line_total) s FROM read_parquet('{tmp_dir}/order_items.parquet/*.parquet')
                   GROUP BY order_id) l USING (order_id)
        WHERE o.subtotal <> coalesce(l.s, 0) OR o.total <> o.subtotal + o.shipping + o.tax
           OR (o.subtotal >= 50 AND o.shipping <> 0)""").fetchall()[0][0]
    assert bad == 0


def test_approx_bounds(spark, sf001):
    raw = Raw(spark, sf001)
    est = {r.date_key: r.unique_customers for r in approx.daily_unique_customers(fact_from_raw(raw)).collect()}
    con = duck(sf001)
    from retail_spark.plans.sqltext import FACT_CTE
    exact = dict(con.execute(f"WITH {FACT_CTE} SELECT date_key, count(DISTINCT customer_id) FROM fact GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n + 1
    q = approx.order_value_quantiles(raw.order_headers).first()
    totals = sorted(float(t) for (t,) in con.execute(
        "SELECT total FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) rn "
        "FROM order_headers) WHERE rn = 1 AND total IS NOT NULL").fetchall())
    assert q.orders == len(totals)
    for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        assert v in totals
        assert sum(t <= v for t in totals) / len(totals) >= p - 0.01
        assert sum(t < v for t in totals) / len(totals) <= p + 0.01
    top = approx.top_products_by_lines(raw.order_items).collect()
    true = dict(con.execute("SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM order_items) "
                            "WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(true.values())
    assert len(top) <= 20
    for r in top:
        assert abs(r.lines - true[r.product_id]) <= 0.001 * n
    shown = {r.product_id for r in top}
    for pid, c in true.items():
        if c >= 0.05 * n:
            assert pid in shown
        if pid not in shown:
            assert c <= min(r.lines for r in top) + 0.001 * n


def test_stratified_sample_is_reproducible(spark, sf001):
    orders = Raw(spark, sf001).order_headers
    a = approx.stratified_orders(orders, 0.1, seed=11)
    b = approx.stratified_orders(orders.repartition(7), 0.1, seed=11)
    assert sorted(r.order_id for r in a.collect()) == sorted(r.order_id for r in b.collect())
    n = a.count()
    total = orders.select("order_id").distinct().count()
    assert abs(n / total - 0.1) < 0.02


def test_synth_customers_shares_and_order_totals(spark, sf001):
    cust = synth.synth_customer_table(spark, 50_000, seed=2)
    shares = {r.segment: r.c / 50_000 for r in cust.groupBy("segment").agg(F.count("*").alias("c")).collect()}
    for seg, share in synth.SEGMENT_SHARES:
        assert abs(shares[seg] - share) < 0.01
    assert abs(cust.filter("is_active").count() / 50_000 - 0.9) < 0.01
    assert cust.filter(F.col("created_at").cast("date") != F.col("registration_date")).count() == 0
    orders = synth.synth_order_totals(spark, sf001)
    bad = orders.filter((F.col("total") != F.col("subtotal") + F.col("shipping") + F.col("tax"))
                        | ((F.col("subtotal") >= 50) & (F.col("shipping") != 0))
                        | (F.col("tax") != F.round(F.col("subtotal") * F.lit(0.08), 2)))
    assert bad.count() == 0
