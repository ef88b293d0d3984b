"""Pick one row per key: drop exact repeats, or keep the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Drop repeated rows of tables whose rows with equal keys are exact copies.

    Hashing only the key is enough because equal keys mean equal rows; the
    aggregation combines map-side, so repeated copies shrink before the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(keys)


def latest_version(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col`` (ties are copies).

    A window ranked per key shuffles each row once, keyed by ``key``, so a
    following join or aggregation on the same key reuses that partitioning.
    Spark keeps only the top row per key in each map task before the shuffle
    (a partial window group limit), so even a key with very many versions sends
    at most one row per task.
    """
    w = Window.partitionBy(key).orderBy(F.col(version_col).desc_nulls_last())
    return df.withColumn("_v", F.row_number().over(w)).filter(F.col("_v") == 1).drop("_v")
