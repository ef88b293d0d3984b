"""Broadcast a join side only after checking its size, with the shuffled join beyond the bound.

Spark broadcasts automatically only below a small byte threshold estimated from
file sizes, so a product table of millions of rows is joined by shuffling the
much larger fact on the product key, and a hot product lands in one join group.
Here the caller names an upper bound on the side's rows (usually the raw
table's row count, which Parquet answers from file footers). Rows times the
width of the side's columns must stay within ``max_bytes``; beyond it the join
is left to the planner (sort-merge with adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BROADCAST_BYTES = 256 * 1024 * 1024
ROW_BYTES = 32      # what the hash table adds to each row
TEXT_BYTES = 128    # labels, names and codes; long texts have no place in a broadcast side


def row_width(side: DataFrame) -> int:
    """Bytes that one row of ``side`` takes in a broadcast hash table."""
    return ROW_BYTES + sum(TEXT_BYTES if isinstance(f.dataType, T.StringType) else 16 for f in side.schema.fields)


def fits_broadcast(side: DataFrame, row_bound: int, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``row_bound`` (an upper bound on its rows) rows of ``side`` fit ``max_bytes``."""
    return row_bound * row_width(side) <= max_bytes


def broadcast_if_small(side: DataFrame, row_bound: int, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``side`` marked for broadcast when ``row_bound`` (an upper bound on its rows) rows fit ``max_bytes``."""
    return F.broadcast(side) if fits_broadcast(side, row_bound, max_bytes) else side


def rows_upper_bound(df: DataFrame) -> int:
    """Row count of an unfiltered scan (footer metadata for Parquet), an upper bound for anything derived by
    dropping rows or repeats from it."""
    return df.count()
