"""Type 2 histories: reference SQL, replay equivalence, reruns and incremental application."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from retail_spark.operators.history import apply_extracts
from retail_spark.plans import history as H
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, rows_of_spark

CASES = [
    (H.customer_attributes_as_of, H.CUSTOMER_ATTRIBUTES_AS_OF_SQL),
    (H.sales_by_segment_at_order_time, H.SALES_BY_SEGMENT_AT_ORDER_TIME_SQL),
    (H.customer_segment_migration, H.CUSTOMER_SEGMENT_MIGRATION_SQL),
    (H.product_price_history, H.PRODUCT_PRICE_HISTORY_SQL),
    (H.price_at_order_time_check, H.PRICE_AT_ORDER_TIME_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, d), d, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshots_match_reference_sql(spark, folder, tmp_dir):
    d = os.path.join(data_root(), folder)
    snap = H.snapshot_customers(spark, d, base=tmp_dir)
    assert_matches_sql(snap, d, H.SNAPSHOT_CUSTOMERS_SQL)
    assert snap.select("customer_id", "valid_from").distinct().count() == snap.select("scd_id").distinct().count()
    prod = H.snapshot_products(spark, d, base=tmp_dir)
    assert_matches_sql(prod, d, H.SNAPSHOT_PRODUCTS_SQL)


def test_rerun_changes_nothing_and_increments_equal_replay(spark, sf0001, tmp_dir):
    feed = spark.read.parquet(os.path.join(sf0001, "customer_feed.parquet"))
    whole = H.customer_history(feed)
    times = sorted(r[0] for r in feed.select("extracted_at").distinct().collect())
    cut = times[len(times) // 2]
    first = H.customer_history(feed.filter(F.col("extracted_at") <= F.lit(cut)))
    step = H.customer_history(feed, first)
    assert sorted(rows_of_spark(step), key=str) == sorted(rows_of_spark(whole), key=str)
    again = H.customer_history(feed, step)
    assert sorted(rows_of_spark(again), key=str) == sorted(rows_of_spark(whole), key=str)


def test_check_rules_on_built_extracts(spark):
    t = [dt.datetime(2025, 1, d, 2) for d in (1, 2, 3, 4)]
    rows = [
        (t[0], 1, "a", None, "x"),   # first sight opens a version
        (t[1], 1, "a", None, "y"),   # untracked change: nothing
        (t[2], 1, "a", "s", "y"),    # NULL to value: new version
        (t[3], 1, "a", None, "y"),   # value to NULL: new version
        (t[0], 2, "b", "s", "z"),
        (t[0], 2, "b", "s", "z"),    # exact repeat counts once
        (t[2], 2, "c", "s", "z"),
    ]
    feed = spark.createDataFrame(rows, "extracted_at timestamp_ntz, k long, seg string, st string, note string")
    out = apply_extracts(feed, "k", ("seg", "st"), ("k", "seg", "st", "note"))
    got = sorted((r.k, r.valid_from, r.valid_to, r.note) for r in out.collect())
    assert got == [(1, t[0], t[2], "x"), (1, t[2], t[3], "y"), (1, t[3], None, "y"),
                   (2, t[0], t[2], "z"), (2, t[2], None, "z")]


def test_store_appends_closed_versions_and_ignores_unfinished_runs(spark, sf0001, tmp_dir):
    from retail_spark.sources import history_store, versioned
    feed = spark.read.parquet(os.path.join(sf0001, "customer_feed.parquet"))
    times = sorted(r[0] for r in feed.select("extracted_at").distinct().collect())
    cut = times[len(times) // 2]
    H.refresh_history(spark, feed.filter(F.col("extracted_at") <= F.lit(cut)), tmp_dir, "h", H.customer_history)
    # A run that wrote its closed rows but stopped before committing its open versions.
    versioned.write_version(H.customer_history(feed).filter("valid_to IS NOT NULL"), tmp_dir, "h/closed")
    after = H.refresh_history(spark, feed, tmp_dir, "h", H.customer_history)
    whole = H.customer_history(feed)
    assert sorted(rows_of_spark(after), key=str) == sorted(rows_of_spark(whole), key=str)
    again = H.refresh_history(spark, feed, tmp_dir, "h", H.customer_history)
    assert sorted(rows_of_spark(again), key=str) == sorted(rows_of_spark(whole), key=str)
    assert history_store.read_open(spark, tmp_dir, "h").filter("valid_to IS NOT NULL").count() == 0


def test_compaction_keeps_rows_and_later_runs_build_on_it(spark, sf0001, tmp_dir):
    from retail_spark.sources import history_store, versioned
    feed = spark.read.parquet(os.path.join(sf0001, "customer_feed.parquet"))
    times = sorted(r[0] for r in feed.select("extracted_at").distinct().collect())
    cuts = [times[len(times) // 4], times[len(times) // 2]]
    for cut in cuts:
        H.refresh_history(spark, feed.filter(F.col("extracted_at") <= F.lit(cut)), tmp_dir, "h", H.customer_history)
    before = sorted(rows_of_spark(history_store.read_history(spark, tmp_dir, "h")), key=str)
    # A compaction that stopped before committing its open copy is ignored.
    versioned.write_version(history_store.read_history(spark, tmp_dir, "h"), tmp_dir, "h/closed_base")
    after = history_store.compact(spark, tmp_dir, "h")
    assert sorted(rows_of_spark(after), key=str) == before
    final = H.refresh_history(spark, feed, tmp_dir, "h", H.customer_history)
    assert sorted(rows_of_spark(final), key=str) == sorted(rows_of_spark(H.customer_history(feed)), key=str)
