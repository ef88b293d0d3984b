"""Near-duplicate documents by min-max hashing of word shingles.

Every random permutation of a document's shingles gives two signature values,
the smallest and the largest hash, so a signature of 288 values costs 144 hash
passes. Six values make a band; two documents that agree on a band are compared.
At a similarity of 0.8 a pair is missed with a probability of about 5 in 10
million.

A band can hold a large part of all documents, so its members are not paired
with each other. They are compared with the band's smallest document id, the
pivot. What is left are links between two documents of which at least one, the
outsider, is not similar enough to their pivot. Such a link is only possible if
both differ from the pivot in common shingles, so those pairs are found by a
prefix join on the differences (``_side_links``), which loses none of them.

Full shingle sets are only made for documents that share a band with another. A
bit map of fixed size picks them while the texts are read, so texts are never
shuffled; the few others that it lets through do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.llm.common import list_array, map_batches, stored, table, text_bytes
from retail_spark.operators.components import connected_components

PERMUTATIONS = 144
BAND_VALUES = 6
MAP_BITS = 1 << 22
_FACTORS = np.random.default_rng(20).integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
_BAND_FACTORS = np.random.default_rng(21).integers(1, 2**63, 2 * PERMUTATIONS, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    A text with fewer words is one shingle; one without words has none.
    """
    tokens = text.lower().split() if text else []
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    out = np.zeros(len(tokens) - width + 1, np.uint64)
    for k in range(width):
        out = _mixed(out + hashes[k:k + len(out)])
    return np.unique(out)


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest, then largest hash of the shingles under each permutation."""
    low, high = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for start in range(0, len(shingles), 4096):
        hashes = ((shingles[start:start + 4096, None] * _FACTORS) >> np.uint64(32)).astype(np.uint32)
        low, high = np.minimum(low, hashes.min(0)), np.maximum(high, hashes.max(0))
    return np.concatenate([low, high])


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; equal keys of two documents mean equal bands."""
    parts = (signature.astype(np.uint64) * _BAND_FACTORS).reshape(-1, BAND_VALUES)
    return _mixed(parts.sum(1) + np.arange(len(parts), dtype=np.uint64)).view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, set_key, bands) for each row; bands is NULL where there is no shingle."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([band_keys(min_max_signature(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["id", "n_shingles", "set_key", "bands"])

    return map_batches(docs, sketch, "id long, n_shingles long, set_key binary, bands array<long>")


def _shingles_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, shingles) of at least the rows of ``docs`` whose id is in ``ids``."""
    def slot(column: str) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(MAP_BITS)).cast("int")

    words_of_map = (ids.select(slot("id").alias("slot"))
                    .groupBy(F.shiftright("slot", 4).alias("word"))
                    .agg(F.bit_or(F.expr("shiftleft(1, slot & 15)")).alias("bits")).collect())
    bits = np.zeros(MAP_BITS >> 4, np.uint16)
    for row in words_of_map:
        bits[row["word"]] = row["bits"]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((bits[slots >> 4] >> (slots & 15)) & 1 == 1))
            hashes = [shingle_set(t, words).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), list_array(hashes, pa.int64())], ["id", "shingles"])

    known = docs.filter("id is not null").withColumn("slot", slot("id"))
    return map_batches(known, sets, "id long, shingles array<long>")


def _pivot_differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For each (pivot, doc): both set sizes, the shingles that only one of them has, and whether they are linked."""
    joined = (pairs.join(sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("p")), "pivot")
              .join(sets.select(F.col("id").alias("doc"), F.col("shingles").alias("d")), "doc"))
    return (joined.select("pivot", "doc", F.size("p").alias("n_pivot"), F.size("d").alias("n_doc"),
                          F.concat(F.array_except("d", "p"), F.array_except("p", "d")).alias("differences"))
            .withColumn("n_diff", F.size("differences"))
            .withColumn("linked", _similar("n_diff", "n_pivot", "n_doc", percent)))


def _similar(n_diff: str, n_a: str, n_b: str, percent: int) -> F.Column:
    """100 * intersection >= percent * union, in terms of the size of the symmetric difference."""
    return F.col(n_diff) * (100 + percent) <= (F.col(n_a) + F.col(n_b)) * (100 - percent)


def _side_links(pairs: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) between documents of one pivot that its own links have not joined yet.

    Let D(x) be the differences between document x and the pivot. The symmetric
    difference of u and v has |D(u)| + |D(v)| - 2 |D(u) & D(v)| members and may be
    at most b (|u| + |v|), with b = (100 - percent) / (100 + percent). That bounds
    the overlap of D(u) and D(v) from below, and two sets with an overlap of c or
    more share a member among the first |D| - c + 1 of each in one common order.
    Differences that many documents of the pivot share come last in it.
    Where they meet first, at least c members must be left in both. For an outsider
    u, |D(u)| > b (|u| + |pivot|), which makes c at least 1.
    """
    b = (100 - percent) / (100 + percent)
    group = pairs.join(labels.withColumnRenamed("node", "doc"), "doc", "left") \
        .withColumn("label", F.coalesce("label", "doc"))
    # What is known of each pivot is stored before it is joined: a join with a stored table can split a large pivot.
    mixed = stored(group.groupBy("pivot")
                   .agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("docs"),
                        F.bool_or(~F.col("linked")).alias("outsiders"))
                   .filter(F.col("outsiders") & (F.col("low") < F.col("high"))).select("pivot", "docs"), "mixed-pivots")
    own, pivot, diff = F.col("n_doc"), F.col("n_pivot"), F.col("n_diff")
    # The overlap that a link needs at least: with an outsider, and with any document at all.
    with_outsider = F.greatest(F.lit(1), F.ceil((diff - b * own + b * pivot) / 2 - 1e-6))
    with_any = F.greatest(F.lit(1), F.ceil((diff - b * own - b * pivot + (1 - b)) / 2 - 1e-6))
    group = group.join(mixed, "pivot", "left_semi")
    # At most sixteen times as many as a document has on average.
    common = (group.select("pivot", F.explode("differences").alias("shingle")).groupBy("pivot", "shingle").count()
              .join(mixed, "pivot").filter(F.col("count") * 16 >= F.col("docs")).groupBy("pivot")
              .agg(F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("common"))
              .select("pivot", F.col("common.shingle").alias("common")))
    group = (group.join(stored(common, "common-differences"), "pivot", "left").withColumn("common", F.coalesce("common", F.array()))
             .withColumn("differences", F.concat(F.array_sort(F.array_except("differences", "common")),
                                                 F.array_intersect("common", "differences")))
             .withColumn("short", (diff - with_outsider + 1).cast("int"))
             .withColumn("long", F.when(F.col("linked"), F.col("short")).otherwise(diff - with_any + 1).cast("int")))
    members = (group.filter("long > 0")
               .select("pivot", "doc", "label", "linked", "n_doc", "n_diff", "short",
                       F.posexplode(F.slice("differences", 1, F.col("long"))).alias("place", "member"))
               .withColumn("early", F.col("place") < F.col("short"))
               .withColumn("left", F.col("n_diff") - F.col("place")).drop("place", "short"))
    a = members.filter("not linked").alias("a")
    c = members.filter("early").alias("c")
    needed = (F.col("a.n_diff") + F.col("c.n_diff") - b * (F.col("a.n_doc") + F.col("c.n_doc"))) / 2 - 1e-6
    enough = F.least("a.left", "c.left") >= needed
    once = F.col("c.linked") | (F.col("a.early") & (F.col("a.doc") < F.col("c.doc")))
    found = (a.join(c, (F.col("a.pivot") == F.col("c.pivot")) & (F.col("a.member") == F.col("c.member"))
                    & (F.col("a.label") != F.col("c.label")) & enough & once)
             .groupBy(F.col("a.doc").alias("u"), F.col("c.doc").alias("v")).agg(F.min("a.pivot").alias("pivot")))
    sides = pairs.select("pivot", "doc", "n_doc", "differences")
    return (found.join(sides.withColumnsRenamed({"doc": "u", "n_doc": "n_u", "differences": "d_u"}), ["pivot", "u"])
            .join(sides.withColumnsRenamed({"doc": "v", "n_doc": "n_v", "differences": "d_v"}), ["pivot", "v"])
            .withColumn("n_diff", F.size("d_u") + F.size("d_v") - 2 * F.size(F.array_intersect("d_u", "d_v")))
            .filter(_similar("n_diff", "n_u", "n_v", percent))
            .select(F.col("u").alias("src"), F.col("v").alias("dst")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more, transitively.

    Returns one row for each row of ``docs``: the id, ``n_shingles``, ``component_id``
    (the smallest id of the group) and ``kept`` (whether the row has that id).
    A text that is NULL, empty or white space alone has no shingles and stays on its
    own. Texts with equal shingle sets are one group. Rows that repeat an id count as
    one document. A row without an id is linked with nothing, has no group and is kept.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    sketches = stored(_sketches(texts, words), "shingle-sketches")
    classes = (sketches.filter("bands is not null and id is not null").groupBy("set_key")
               .agg(F.min("id").alias("first_id"), F.any_value("bands").alias("bands")))
    members = classes.select(F.col("first_id").alias("doc"), F.explode("bands").alias("band"))
    pivots = members.groupBy("band").agg(F.min("doc").alias("pivot"), F.max("doc").alias("last")) \
        .filter("pivot < last").drop("last")
    pairs = stored(members.join(pivots, "band").filter("pivot < doc").select("pivot", "doc").distinct(), "band-pairs")
    compared = pairs.select(F.col("pivot").alias("id")).union(pairs.select("doc"))
    # Repeated ids go before the sets are stored, so that the joins with them can split a large pivot.
    sets = stored(_shingles_of(texts, compared, words).dropDuplicates(["id"]), "shingle-sets")
    pairs = stored(_pivot_differences(pairs, sets, percent), "pivot-differences")

    links = pairs.filter("linked").select(F.col("pivot").alias("src"), F.col("doc").alias("dst"))
    ends = links.select(F.col("src").alias("node")).union(links.select("dst"))
    labels = connected_components(ends, links).checkpoint()
    side = stored(_side_links(pairs, labels, percent), "side-links")
    links = links.union(side)
    ends = links.select(F.col("src").alias("node")).union(links.select("dst"))
    groups = connected_components(ends, links)

    by_set = classes.select("set_key", "first_id").join(groups, F.col("first_id") == F.col("node"), "left") \
        .select("set_key", F.coalesce("label", "first_id").alias("group_id"))
    own = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("group_id")), F.col("id"))
    return (sketches.drop("bands").join(stored(by_set, "set-groups"), "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` with the document of the smallest id for each group of near duplicates."""
    found = near_duplicates(docs, id_col, text_col, words, percent)
    dropped = stored(found.filter("not kept").select(id_col), "near-duplicates")
    return docs.join(dropped.distinct(), id_col, "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, on pairs of words at a similarity of 0.8."""
    return near_duplicates(table(spark, data_dir, "documents"), words=2, percent=80)
