"""As-of join: give each event the version of its key that was valid at its time.

Versions are packed in time order, a few dozen to a row. An event meets the packs of its
key, of which one covers its time, and looks inside that one only. So a key with
thousands of versions costs an event little more than one with a single version, and a
join group stays small enough that adaptive execution can split a hot key's events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.operators.joins import MAX_BROADCAST_BYTES, row_width
from retail_spark.session import checkpoint_root

PACK = 32


def as_of_join(events: DataFrame, versions: DataFrame, key: str, at: str, columns: Sequence[str], how: str = "left",
               max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``events`` with the ``columns`` of the version of their ``key`` that is valid at the time ``at``.

    The versions of a key follow each other: each ends (``valid_to``) where the next begins (``valid_from``), and the
    last may be open. Events before the first version, or without a key or time, have NULLs, or are left out of an
    ``inner`` join. The packs are stored once, and broadcast if all versions fit ``max_bytes``.
    """
    checkpoint_root(events.sparkSession)
    order = Window.partitionBy(key).orderBy("valid_from")
    version = F.struct(F.col("valid_from").alias("_from"), *[F.col(c).alias(f"_v{i}") for i, c in enumerate(columns)])
    packs = (versions.withColumn("_pack", F.floor((F.row_number().over(order) - 1) / PACK))
             .groupBy(F.col(key).alias("_key"), "_pack")
             .agg(F.sort_array(F.collect_list(version)).alias("_versions"), F.min("valid_from").alias("_start"),
                  F.max_by("valid_to", "valid_from").alias("_end"), F.count(F.lit(1)).alias("_n")).checkpoint())
    size = (packs.agg(F.sum("_n")).first()[0] or 0) * row_width(versions.select(key, "valid_from", *columns))
    if size <= max_bytes:
        packs = F.broadcast(packs)
    covers = ((events[key] == F.col("_key")) & (F.col("_start") <= events[at])
              & (F.col("_end").isNull() | (events[at] < F.col("_end"))))
    # Of the versions that had begun, the last one is valid.
    found = F.try_element_at(F.filter("_versions", lambda v: v["_from"] <= F.col(at)), F.lit(-1))
    joined = events.join(packs, covers, how).withColumn("_found", found)
    return joined.select(*[events[c] for c in events.columns],
                         *[F.col(f"_found._v{i}").alias(c) for i, c in enumerate(columns)])
