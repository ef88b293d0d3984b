"""Reproducible random draws, sampling and distributed numbering.

Every draw is a hash of (seed, purpose, row key), so a row gets the same number
under any partitioning and on any re-run of a lost task. Numbering rows
(positions 0..n-1 or running weight totals) is done in two levels: ordered
buckets cut at approximate quantiles of the ordering column, running sums
inside each bucket, and offsets from the bucket totals; no step sorts all rows
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.operators.buckets import quantile_bounds, with_bucket
from retail_spark.session import checkpoint_root

_TWO_53 = float(2 ** 53)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A number in [0, 1) that depends only on the seed, the purpose and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_int(u: Column, low: int | Column, high: int | Column) -> Column:
    """An integer in [low, high] from a uniform number ``u``."""
    lo = F.lit(low) if isinstance(low, int) else low
    hi = F.lit(high) if isinstance(high, int) else high
    return (lo + F.floor(u * (hi - lo + 1))).cast("long")


def bernoulli(df: DataFrame, fraction: float, seed: int, *keys: str) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly for the seed."""
    return df.filter(uniform(seed, "bernoulli", *keys) < F.lit(fraction))


def running_total(df: DataFrame, order_col: str, weight: Column | str, out: str,
                  buckets: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over rows strictly before each row in ``order_col`` order.

    ``order_col`` must be unique. With a weight of 1 this numbers rows from 0.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = F.col(weight) if isinstance(weight, str) else weight
    # The rows are read for the quantiles, the local sums and the totals: store them once.
    checkpoint_root(spark)
    df = df.withColumn("_w", w.cast("long")).checkpoint()
    df = with_bucket(df, order_col, quantile_bounds(df, order_col, n), "_b")
    local = df.withColumn("_local", F.coalesce(F.sum("_w").over(
        Window.partitionBy("_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    totals = df.groupBy("_b").agg(F.sum("_w").alias("_tot"))
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_tot")
    # The offsets table has at most one row per bucket, a bound set by the bucket count.
    return (local.join(F.broadcast(offsets), "_b")
            .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_b", "_w", "_local", "_off"))


def weighted_draws(items: DataFrame, key: str, weight: Column | str, n: int, seed: int) -> DataFrame:
    """``n`` independent draws with replacement, item ``i`` with probability weight(i) / total weight.

    Items (with whole-number weights) are laid out as consecutive slots; each
    draw picks a slot uniformly and meets its item by an equi-join on the slot.
    Returns (draw, ``key``).
    """
    spark = items.sparkSession
    numbered = running_total(items.withColumn("_wt", F.col(weight) if isinstance(weight, str) else weight),
                             key, "_wt", "_start")
    total = numbered.agg(F.sum("_wt")).first()[0] or 0
    if total == 0 or n == 0:
        return spark.createDataFrame([], f"draw long, {key} long")
    slots = numbered.select(key, F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col("_wt") - 1))
                            .alias("_slot"))
    draws = spark.range(n).select(F.col("id").alias("draw"),
                                  F.floor(uniform(seed, "draw", "id") * F.lit(total)).cast("long").alias("_slot"))
    return draws.join(slots, "_slot").select("draw", key)
