"""Ordered bucket index of a numeric column, for splitting a global order into independent ranges."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quantile_bounds(df: DataFrame, column: str, buckets: int, rel_error: float = 0.001) -> list[float]:
    """Up to ``buckets - 1`` increasing cut points at approximate quantiles of ``column`` (NULLs ignored)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    return sorted(set(df.filter(F.col(column).isNotNull()).approxQuantile(column, probs, rel_error)))


def with_bucket(df: DataFrame, column: str, bounds: list[float], out: str) -> DataFrame:
    """Add ``out``: the index of the range between cut points holding ``column``; NULL gets -1.

    The index never decreases as the value grows, so ranges keep the column's order.
    Without cut points every value is in range 0.
    """
    if not bounds:
        return df.withColumn(out, F.when(F.col(column).isNull(), F.lit(-1)).otherwise(F.lit(0)))
    v = f"{out}_v"
    staged = df.withColumn(v, F.coalesce(F.col(column).cast("double"), F.lit(0.0)))
    splits = [float("-inf"), *bounds, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=v, outputCol=out).transform(staged)
    return bucketed.withColumn(out, F.when(F.col(column).isNull(), F.lit(-1)).otherwise(F.col(out).cast("int"))) \
        .drop(v)
