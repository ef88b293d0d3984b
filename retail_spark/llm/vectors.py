"""Vectors in blocks: how the search operators bring queries and candidates together.

Candidates and queries are packed into blocks of a fixed number of rows, one
table row for each block. Within a group, every block of candidates meets every
block of queries in a task row of its own, so memory is bounded by two blocks and
a group with most of the vectors is just more of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.llm.common import map_batches

BLOCK_ROWS = 16384
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector as array<double>) of rows with an id, and with a vector of finite components only.

    Rows that repeat an id count as one, the one with the least vector.
    """
    vector = F.col(vector_col).cast("array<double>")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .filter(F.col("id").isNotNull() & (F.size("vector") > 0) & ~odd)
            .groupBy("id").agg(F.min("vector").alias("vector")))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """(grp, block, blocks, ids, components) from (grp, id, vector); ``blocks`` is the number in the group.

    Ids are spread over the blocks by hash, so a block has about ``rows`` rows or fewer. The sizes have one row for
    each group, so they are sent to the vectors, which stay where they are.
    """
    sizes = vectors.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias("blocks"))
    placed = vectors.join(F.broadcast(sizes), "grp").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    rows_of = F.collect_list(F.struct("id", "vector"))
    return (placed.groupBy("grp", "block", "blocks").agg(rows_of.alias("rows"))
            .select("grp", "block", "blocks", F.col("rows.id").alias("ids"),
                    F.flatten("rows.vector").alias("components")))


def search_blocks(candidates: DataFrame, queries: DataFrame, search: Search, k: int, score_type: str,
                  rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best candidates of each query: query_id, rank, vec_id and score, equal scores by smaller id.

    Both sides are (grp, id, vector) with vectors of one length in a group. ``search``
    gets the ids and the matrix of a candidate block and of a query block, and yields
    for each query its id and the ids and scores of all candidates that can be among its ``k`` best.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, components, query_ids, query_components = (
                    c[i].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                for query_id, found, scores in search(ids, components.reshape(len(ids), -1), query_ids,
                                                      query_components.reshape(len(query_ids), -1)):
                    keep = found != query_id
                    found, scores = found[keep], scores[keep]
                    best = np.lexsort((found, -scores))[:k]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(best), query_id), pa.int64()), pa.array(found[best], pa.int64()),
                        pa.array(scores[best])], ["query_id", "vec_id", "score"])

    tasks = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own, asked = _blocks(candidates, rows), _blocks(queries, rows)
    asked = asked.withColumnsRenamed({"block": "q_block", "blocks": "q_blocks", "ids": "q_ids",
                                      "components": "q_components"})
    # Each block is sent once for each block of the other side of its group.
    own_counts = own.select("grp", "blocks").distinct()
    asked_counts = asked.select("grp", "q_blocks").distinct()
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keys = ["grp", "block", "q_block"]
    own = own.join(asked_counts, "grp").withColumn("q_block", numbers("q_blocks"))
    asked = asked.join(own_counts, "grp").withColumn("block", numbers("blocks"))
    met = own.repartition(tasks, *keys).join(asked.repartition(tasks, *keys), keys)
    found = map_batches(met.select("ids", "components", "q_ids", "q_components"), run,
                        f"query_id long, vec_id long, score {score_type}", rows=1)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
