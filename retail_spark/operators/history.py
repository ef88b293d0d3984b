"""Type 2 history (slowly changing dimension) maintained from full or partial extracts.

Applying extracts one at a time in time order gives the same history as one
windowed pass over all of them: per key, sorted by extract time, a row opens a
new version exactly when one of its tracked columns differs (NULL-safe) from
the previous row of that key, because the open version always carries the
tracked values of the last row seen. Untracked changes never open a version,
and keys missing from an extract are simply not in that extract's rows.

An existing history joins the pass through the open versions of the keys the
new extracts mention, which stand before the new rows of their key; open
versions of other keys are carried over unchanged. A row at or before the start of its own key's
open version is ignored, so replaying an applied extract changes nothing, while an extract that
arrives in several parts is applied whole. The window is
partitioned by key; a key holds at most one row per extract, so its partition
is bounded by the number of extracts, not by the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.operators.joins import broadcast_if_small
from retail_spark.session import checkpoint_root

META = ["scd_id", "scd_updated_at", "valid_from", "valid_to"]


def scd_id(key: str, valid_from: Column) -> Column:
    """Version id: a hash of the key and the version start, unique per (key, valid_from)."""
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), valid_from.cast("string")))


def apply_extracts(feed: DataFrame, key: str, tracked: Sequence[str], columns: Sequence[str],
                   history: DataFrame | None = None, ts_col: str = "extracted_at") -> DataFrame:
    """Next state of the history after applying every extract in ``feed`` in ``ts_col`` order.

    ``feed`` holds one row per (key, extract), repeats being exact copies;
    ``columns`` are the entity columns stored in each version.
    """
    rows = feed.dropDuplicates([key, ts_col])
    new = rows.select(*columns, F.col(ts_col).alias("valid_from"), F.lit(False).alias("_prior"))

    carried = None
    if history is not None:
        open_rows = history.filter(F.col("valid_to").isNull())
        closed = history.filter(F.col("valid_to").isNotNull()).select(*columns, *META)
        # Only keys present in the new extracts can change: their open versions join the
        # window, the others are carried over as they are, without a shuffle when the
        # extracts' keys are few enough to broadcast.
        checkpoint_root(new.sparkSession)
        keys = new.select(key).distinct().checkpoint()
        keys = broadcast_if_small(keys, keys.count())
        carried = open_rows.join(keys, key, "left_anti").select(*columns, *META)
        touched = open_rows.join(keys, key, "left_semi").select(*columns, "valid_from", F.lit(True).alias("_prior"))
        since = touched.select(key, F.col("valid_from").alias("_since"))
        new = (new.join(since, key, "left").filter(F.col("_since").isNull() | (F.col("valid_from") > F.col("_since")))
               .drop("_since"))
        seq = touched.unionByName(new)
    else:
        closed = None
        seq = new

    w = Window.partitionBy(key).orderBy("valid_from")
    changed: Column = F.lag("valid_from").over(w).isNull()
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    kept = seq.withColumn("_open", F.col("_prior") | (~F.col("_prior") & changed)).filter("_open")
    versions = kept.withColumn("valid_to", F.lead("valid_from").over(w))
    versions = versions.select(*columns, scd_id(key, F.col("valid_from")).alias("scd_id"),
                               F.col("valid_from").alias("scd_updated_at"), "valid_from", "valid_to")
    if closed is None:
        return versions
    return closed.unionByName(carried).unionByName(versions)


def version_at(history: DataFrame, at) -> DataFrame:
    """The version of each key valid at ``at``: valid_from <= at < valid_to (open versions have no end)."""
    t = F.lit(at).cast("timestamp_ntz")
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
