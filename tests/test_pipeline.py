"""The checked warehouse build: every table built on clean input, dependants skipped after a failure."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from retail_spark.plans import pipeline
from retail_spark.sources import versioned
from retail_spark.sources.raw import Raw


def test_build_writes_every_table(spark, sf0001, tmp_dir):
    report = {r.table_name: r for r in pipeline.build(spark, sf0001, tmp_dir).collect()}
    for name in pipeline.DEPENDS_ON:
        assert report[name].status == "built", report[name]
        stored = f"{name}/open" if name.startswith("snap_") else name
        assert versioned.current_version(spark, tmp_dir, stored) is not None
    daily = spark.read.parquet(versioned.current_version(spark, tmp_dir, "mart_sales_daily"))
    fact = spark.read.parquet(versioned.current_version(spark, tmp_dir, "fact_sales"))
    assert daily.agg(F.sum("gross_revenue")).first()[0] == fact.agg(F.sum("gross_amount")).first()[0]


def test_failed_check_skips_dependants(spark, sf0001, tmp_dir):
    raw = Raw(spark, sf0001)
    data = os.path.join(tmp_dir, "in")
    for t in ("customers", "products", "categories", "order_headers", "order_items", "customer_feed", "product_feed"):
        df = raw.table(t)
        if t == "products":
            # A made-up catalogue row with no key breaks the product dimension's not-null key check.
            df = df.unionByName(df.limit(1).withColumn("product_id", F.lit(None).cast("long")))
        df.write.parquet(os.path.join(data, f"{t}.parquet"))
    report = {r.table_name: r for r in pipeline.build(spark, data, os.path.join(tmp_dir, "wh")).collect()}
    assert report["dim_products"].status == "failed"
    assert report["fact_sales"].status == "skipped"
    assert report["mart_product_performance"].status == "skipped"
    assert report["dim_customers"].status == "built"


def test_published_names_hold_their_models(spark, sf0001):
    from collections import Counter

    from retail_spark.plans import staging
    from tests.oracle import rows_of_spark
    first = pipeline.publish_models(spark, sf0001).collect()
    assert len(first) == 13 and sorted(pipeline.publish_models(spark, sf0001).collect()) == sorted(first)
    for name, job in [("stg_products", staging.stg_products), ("stg_order_items", staging.stg_order_items)]:
        view, job = spark.table(f"staging.{name}"), job(spark, sf0001)
        assert view.dtypes == job.dtypes and Counter(rows_of_spark(view)) == Counter(rows_of_spark(job))
