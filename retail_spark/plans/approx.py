"""Approximate aggregates and stratified sampling for large data.

Distinct counts use HyperLogLog++ sketches and quantiles Greenwald-Khanna
summaries, both merged map-side, so no exact distinct set or sort is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.operators.sampling import bernoulli
from retail_spark.operators.versions import distinct_by_key
from retail_spark.plans.staging import current_orders
from retail_spark.plans.warehouse import fact_from_raw
from retail_spark.sources.raw import Raw


def daily_unique_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per sales day (relative standard deviation ``rsd``)."""
    return fact.groupBy("date_key").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("unique_customers"))


def order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current order totals, with the exact order count."""
    cur = current_orders(orders).filter(F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return cur.agg(q.alias("q"), F.count(F.lit(1)).alias("orders")).select(
        F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"), "orders")


def top_products_by_lines(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products on the most distinct order lines.

    Counts are combined map-side per product and the top ``k`` are taken per
    partition before the final merge, so only ``k`` rows per task reach the end.
    """
    lines = distinct_by_key(items, "order_item_id").filter(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.orderBy(F.desc("lines"), F.asc("product_id")).limit(k)


def stratified_orders(orders: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Each current order kept independently with probability ``fraction`` (so about that share of every status)."""
    return bernoulli(current_orders(orders), fraction, seed, "order_id")


# Jobs over a folder of raw extracts.

def approx_daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per sales day."""
    return daily_unique_customers(fact_from_raw(Raw(spark, data_dir)))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate order value percentiles."""
    return order_value_quantiles(Raw(spark, data_dir).order_headers)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products appearing on the most order lines."""
    return top_products_by_lines(Raw(spark, data_dir).order_items)


def sample_orders_by_status(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """A ten percent sample of current orders within every status."""
    return stratified_orders(Raw(spark, data_dir).order_headers, 0.1, seed)
