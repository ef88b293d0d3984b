"""Jobs on data that arrives in parts, after a stop, or in unusual amounts; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retail_spark.operators.buckets import with_bucket
from retail_spark.operators.components import connected_components
from retail_spark.operators.history import apply_extracts
from retail_spark.plans import synth
from retail_spark.plans.analytics import order_gaps, status_transitions


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def test_long_chain_is_one_component(spark):
    ids = [(i * 7919) % 500 for i in range(500)]
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    found = connected_components(spark.range(501).withColumnRenamed("id", "node"), edges)
    assert {(r["label"], r["count"]) for r in found.groupBy("label").count().collect()} == {(0, 500), (500, 1)}


def test_status_transitions_of_an_order_with_over_a_million_versions(spark):
    start = F.lit(day(0)).cast("timestamp_ntz")
    versions = spark.range(1_100_000).select(
        F.lit(1).cast("long").alias("order_id"), (start + F.make_dt_interval(mins=F.col("id"))).alias("updated_at"),
        F.when(F.col("id") % 2 == 0, "processing").otherwise("shipped").alias("status"))
    found = {(r[0], r[1]): r[2] for r in status_transitions(versions).collect()}
    assert found == {("processing", "shipped"): 550_000, ("shipped", "processing"): 549_999}


def test_extract_that_arrives_in_parts_is_applied_whole(spark):
    rows = [(i, "new", day(0)) for i in range(18)]
    history = None
    for part in range(4):
        feed = spark.createDataFrame(rows[part::4], "k long, segment string, extracted_at timestamp_ntz")
        history = apply_extracts(feed, "k", ["segment"], ["k", "segment"], history).checkpoint()
    assert history.count() == 18
    again = apply_extracts(feed, "k", ["segment"], ["k", "segment"], history)
    assert again.count() == 18


def test_orders_without_a_date_make_no_gap(spark):
    rows = [(1, 10, day(0), "completed"), (1, 11, None, "completed"), (2, 20, day(0), "completed"),
            (2, 21, day(3), "completed"), (2, 22, None, "completed")]
    fact = spark.createDataFrame(rows, "customer_id long, order_id long, order_date timestamp_ntz, order_status string")
    assert [tuple(r) for r in order_gaps(fact).collect()] == [(2, 2, 3.0, 3.0)]


def test_bucket_index_without_cut_points(spark):
    assert {r["b"] for r in with_bucket(spark.range(5), "id", [], "b").collect()} == {0}


def test_default_sizes_of_synthetic_tables(spark, sf0001):
    assert synth.synth_products(spark, sf0001).count() == 200
    assert synth.synth_orders(spark, sf0001).count() == 5000
    assert synth.weighted_sample(spark, sf0001).count() == 5000
