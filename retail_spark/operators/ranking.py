"""Competition rank (1 + the number of rows with a strictly larger value) without a single-task sort.

``Window.orderBy`` without a partition sorts every row in one task, and a
partition by a small number of groups does nearly the same. Here the distinct
values are dealt to tasks by ranges of the whole order, tie-breaking columns
included, so that many rows with one value are divided too. Each range takes
running counts locally, and the totals of the ranges (one row for each range and
group) supply the offsets. The result equals ``F.rank()`` over a descending order
with NULLs last: ties share a rank and leave gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.session import checkpoint_root


def rank_table(df: DataFrame, value: str, out: str, group: str | None = None,
               then: tuple[str, ...] = (), ranges: int | None = None) -> DataFrame:
    """Ranks of the distinct (group, value, then) combinations of ``df``: those columns plus ``out``.

    Rows are ordered by ``value`` descending (NULLs last), then by the ``then``
    columns ascending; ``out`` = 1 + the number of rows of the same group ordered
    strictly before. Spark chooses the number of ranges by their size unless ``ranges`` gives it.
    """
    checkpoint_root(df.sparkSession)
    gcols = [group] if group else []
    tcols = list(then)
    order = [F.col(value).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tcols]]
    counts = df.groupBy(*gcols, value, *tcols).agg(F.count(F.lit(1)).alias("_n"))
    # Stored with the number of its range, so that a lost task cannot deal the rows differently.
    counts = (counts.repartitionByRange(*([ranges] if ranges else []), *order)
              .withColumn("_b", F.spark_partition_id()).checkpoint())

    local_w = Window.partitionBy(*gcols, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_before", F.coalesce(F.sum("_n").over(local_w), F.lit(0)))
    totals = counts.groupBy(*gcols, "_b").agg(F.sum("_n").alias("_tot"))
    off_w = Window.partitionBy(*gcols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_tot").over(off_w), F.lit(0))).drop("_tot")
    return (local.join(offsets, _null_safe(local, offsets, [*gcols, "_b"]), "inner")
            .select(*[local[c] for c in gcols], local[value], *[local[c] for c in tcols],
                    (offsets["_offset"] + local["_before"] + 1).cast("long").alias(out)))


def join_ranks(df: DataFrame, ranks: DataFrame, keys: list[str]) -> DataFrame:
    """Attach a rank table to the rows it was computed from (NULL-safe on every key)."""
    renamed = ranks.withColumnsRenamed({c: f"_r_{c}" for c in keys})
    cond = None
    for c in keys:
        e = df[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return df.join(renamed, cond, "inner").drop(*[f"_r_{c}" for c in keys])


def competition_rank(df: DataFrame, value: str, out: str, group: str | None = None,
                     then: tuple[str, ...] = (), ranges: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + the number of rows (within ``group`` when given) ordered strictly before each row.

    With ``then`` naming a unique key the rank is a row number. NULL values rank
    after all others; a NULL group is one group of its own. The input is
    checkpointed first, so its plan runs once however often the ranking reads it.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    ranks = rank_table(df, value, out, group, then, ranges)
    return join_ranks(df, ranks, [*([group] if group else []), value, *then])


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond
