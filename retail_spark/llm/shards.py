"""Shards of nearly equal size that never part equal texts.

Texts are ordered by their hash, and all copies of one are an atomic group. The
smallest capacity with which the given number of shards holds all groups in that
order is found by binary search: a capacity is tried by filling one shard after the
other. The cuts are then places in the order of hashes, so a document's shard follows
from its own text, and no text is ever shuffled.

The running sizes of the groups stay in Spark. The driver knows a bounded number of
them, with which it bounds the capacity from both sides. It asks for more only around
the cuts that are still in doubt, until both bounds agree.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.llm.common import free_name, stored, table

SHARDS = 8
RANGES = 2048  # of running sizes that the driver looks at first
FINER = 256    # how much finer it looks each time around the cuts in doubt
SLICES = 4096


def text_size(text_col: str) -> Column:
    """UTF-8 bytes of the text and one for its end. NULL has no bytes."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long")


def text_hash(text_col: str) -> Column:
    """Place of a text in the order of groups. NULL is in the group of the empty text."""
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def running_sizes(groups: DataFrame) -> DataFrame:
    """(hash, end) with ``end``, the size of all groups up to and with this one, in the order of their hash.

    Hashes are spread evenly, so ranges of equal width have about as many groups each.
    """
    placed = groups.withColumn("slice", F.shiftright("hash", 52))
    totals = placed.groupBy("slice").agg(F.sum("size").alias("total"))
    # One row for each of the 4096 ranges.
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("slice", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("slice").orderBy("hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.withColumn("sum", F.sum("size").over(within)).join(F.broadcast(starts), "slice")
            .select("hash", (F.col("start") + F.col("sum")).alias("end")))


class KnownEnds:
    """Some of the running sizes in order, with their hashes; ``more`` tells where others lie before the next one."""

    def __init__(self, sizes: DataFrame, total: int, last_hash: int):
        self.sizes, self.total = sizes, total
        self.ends, self.hashes = np.array([0, total]), np.array([0, last_hash])
        self.more = np.array([True, False])

    def look_into(self, regions: list[tuple[int, int]], step: int) -> None:
        """Learn the first and last running size in each range of ``step`` between pairs of known ones."""
        end, pair = F.col("end"), F.struct("end", "hash")
        asked = reduce(or_, [(end > low) & (end < high) for low, high in regions])
        found = (self.sizes.filter(asked).groupBy(F.floor(end / step))
                 .agg(F.min(pair).alias("low"), F.max(pair).alias("high"), F.count(F.lit(1)).alias("n")).collect())
        replaced = np.zeros(len(self.ends), bool)
        for low, high in regions:
            replaced |= (self.ends > low) & (self.ends < high)
            self.more[self.ends == low] = False
        rows = [(*r["low"], r["n"] > 2) for r in found] + [(*r["high"], False) for r in found if r["n"] > 1]
        rows += zip(*(a[~replaced].tolist() for a in (self.ends, self.hashes, self.more)))
        self.ends, self.hashes, self.more = map(np.array, zip(*sorted(rows)))

    def last_within(self, limit: int, hopeful: bool = False) -> int:
        """The last known end up to ``limit``; ``hopeful`` takes ``limit`` itself where an unknown one may be there."""
        i = int(np.searchsorted(self.ends, limit, "right")) - 1
        return limit if hopeful and self.more[i] else int(self.ends[i])

    def filled(self, capacity: int, shards: int, hopeful: bool = False) -> list[int]:
        """Where each shard ends if one after the other takes groups as long as they fit."""
        at = [0]
        for _ in range(shards):
            at.append(min(self.last_within(at[-1] + capacity, hopeful), self.total))
        return at

    def doubtful(self, low: int, high: int, shards: int) -> list[tuple[int, int]]:
        """Regions between known ends in which the cuts for capacities from ``low`` to ``high`` lie."""
        regions: list[tuple[int, int]] = []
        for a, b in zip(self.filled(low, shards)[1:], self.filled(high, shards, hopeful=True)[1:]):
            b = int(self.ends[np.searchsorted(self.ends, b)])
            if regions and a <= regions[-1][1]:
                regions[-1] = (regions[-1][0], max(b, regions[-1][1]))
            elif a < b:
                regions.append((a, b))
        return regions

    def least_capacity(self, shards: int, hopeful: bool = False) -> int:
        low, high = 0, self.total
        while low < high:
            middle = (low + high) // 2
            if self.filled(middle, shards, hopeful)[-1] == self.total:
                high = middle
            else:
                low = middle + 1
        return low


def even_cuts(sizes: DataFrame, total: int, last_hash: int, shards: int) -> tuple[int, list[int | None]]:
    """The least capacity of ``shards`` contiguous shards, and the hash of the last group before each cut.

    A cut before the first group is None. Among the cuts that keep to the capacity, each is the one that leaves the
    shards after it the most even share.
    """
    known, step = KnownEnds(sizes, total, last_hash), max(total // RANGES, 1)
    known.look_into([(0, total)], step)
    while (low := known.least_capacity(shards, hopeful=True)) < (high := known.least_capacity(shards)):
        step = max(step // FINER, 1)
        regions = known.doubtful(low, high, shards)
        if sum(b - a for a, b in regions) > RANGES * FINER * step:
            regions = known.doubtful((low + high) // 2, (low + high) // 2, shards)
        known.look_into(regions, step)

    earliest = [total]
    for _ in range(shards - 1):
        earliest.append(int(known.ends[np.searchsorted(known.ends, max(earliest[-1] - high, 0))]))
    cuts, at = [], 0
    for left, first in zip(range(shards, 1, -1), reversed(earliest[1:])):
        fair = known.ends[np.argmin(np.abs(known.ends - (at + (total - at) / left)))]
        at = int(min(max(fair, first), known.last_within(at + high)))
        cuts.append(int(known.hashes[np.searchsorted(known.ends, at)]) if at else None)
    return high, cuts


@dataclass
class ShardPlan:
    """Where a text goes: by its hash between ``cuts``, or to a shard of its own if it is one of ``large``."""

    cuts: list[int | None]
    large: list[int]

    def shard(self, text_col: str) -> Column:
        place = text_hash(text_col)
        shard = F.lit(0)
        for cut in self.cuts:
            shard = shard + (F.lit(1) if cut is None else (place > cut).cast("int"))
        for i, own in enumerate(self.large):
            shard = F.when(place == own, len(self.cuts) + 1 + i).otherwise(shard)
        return shard.cast("int")


def plan_shards(docs: DataFrame, text_col: str = "text", shards: int = SHARDS) -> ShardPlan:
    """Divide ``docs`` into ``shards`` by size.

    A group of copies that is larger than an even share of what is left can't be balanced, so
    it has a shard to itself, and the others share the rest.
    """
    groups = stored(docs.select(text_hash(text_col).alias("hash"), text_size(text_col).alias("size"))
                    .groupBy("hash").agg(F.sum("size").alias("size")), "text-groups")
    rest = groups.agg(F.sum("size")).first()[0] or 0
    large = []
    for group in groups.orderBy(F.desc("size"), "hash").limit(shards - 1).collect():
        if group["size"] * (shards - len(large)) <= rest:
            break
        large.append(group["hash"])
        rest -= group["size"]
    others = groups.filter(~F.col("hash").isin(large)) if large else groups
    left = shards - len(large)
    if left == 1 or not rest:
        return ShardPlan([None] * (left - 1), large)
    sizes = stored(running_sizes(others), "running-sizes")
    return ShardPlan(even_cuts(sizes, rest, sizes.agg(F.max_by("hash", "end")).first()[0], left)[1], large)


def with_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row of ``docs``; slots count from 0 in each shard without gaps.

    Equal texts share a shard, and NULL counts as the empty text. Slots follow a hash of the id, so a shard that holds one
    very frequent text is numbered by many tasks too. Rows that repeat an id have a slot each.
    """
    placed = stored(docs.select(
        F.col(id_col).alias("id"), text_size(text_col).alias("size"),
        F.crc32(F.coalesce(text_col, F.lit("")).cast("binary")).alias("text_crc32"),
        plan_shards(docs, text_col, shards).shard(text_col).alias("shard"))
        .withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(SLICES))), "sharded-documents")
    # One row for each slice of each shard.
    counts = placed.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "slice").orderBy("id", "text_crc32", "size")
    return (placed.withColumn("at", F.row_number().over(within) - 1).join(F.broadcast(starts), ["shard", "slice"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("at")).alias("slot")))


def write_shards(docs: DataFrame, folder: str, text_col: str = "text", shards: int = SHARDS) -> str:
    """Write the rows of ``docs`` to a new ``folder`` with one sub-folder for each shard; returns the name of their column."""
    name = free_name(docs, "shard")
    docs.withColumn(name, plan_shards(docs, text_col, shards).shard(text_col)).write.partitionBy(name).parquet(folder)
    return name


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents with nearly the same number of bytes, none of which parts equal texts."""
    return with_shards(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
