"""Delete-and-insert by key, and the newer-than-stored filter of incremental loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_spark.operators.joins import broadcast_if_small


def delete_insert(target: DataFrame, batch: DataFrame, key: str, batch_rows: int | None = None) -> DataFrame:
    """Target rows whose ``key`` is not in ``batch``, plus every batch row (duplicates in the batch stay).

    With ``batch_rows`` (the batch's row count) the batch keys are broadcast when
    few enough, so the target is filtered where it lies instead of shuffled.
    """
    keys = batch.select(key).filter(F.col(key).isNotNull()).distinct()
    if batch_rows is not None:
        keys = broadcast_if_small(keys, batch_rows)
    return target.join(keys, key, "left_anti").unionByName(batch)


def replaces_any(target: DataFrame, batch: DataFrame, key: str, batch_rows: int | None = None) -> bool:
    """Whether any batch key already exists in the target (stops at the first match)."""
    keys = batch.select(key).filter(F.col(key).isNotNull()).distinct()
    if batch_rows is not None:
        keys = broadcast_if_small(keys, batch_rows)
    return not target.select(key).join(keys, key, "left_semi").limit(1).isEmpty()


def latest_value(df: DataFrame, column: str):
    """The largest non-NULL value of ``column`` (None when there is none)."""
    return df.agg(F.max(column)).first()[0]


def strictly_after(column: str, bound) -> Column:
    """Rows strictly after ``bound``; with no bound every non-NULL row qualifies."""
    if bound is None:
        return F.col(column).isNotNull()
    return F.col(column) > F.lit(bound)
