"""Exact top-k search by inner product over an impact-ordered index.

Vectors have integer components. The index lists, for each dimension, the rows in
segments of equal quantised component. For a query, the worst segment of each
dimension is the starting point, and every other segment raises the scores of its
rows by a known least amount, its impact. Segments of all dimensions are processed
by falling impact. At any time, a row's score is at least what it has been given,
and exceeds that by no more than what the best open segment of each dimension and
the quantisation can add. Rows that this proves to be outside the k best are done
with; the others are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.llm.common import table
from retail_spark.llm.vectors import search_blocks, usable_vectors

LEVELS = 16
EXACT_DOUBLE = 2.0**52
LONG_RANGE = 2**63 - 1


class ImpactIndex:
    """The segments of a block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low = vectors.min(0)
        self.step = np.maximum(np.ceil((vectors.max(0) - self.low + 1) / LEVELS), 1)
        levels = ((vectors - self.low) // self.step).astype(np.int8)
        self.rows, self.starts = [], []
        for column in levels.T:
            self.rows.append(np.argsort(column, kind="stable"))
            self.starts.append(np.searchsorted(column[self.rows[-1]], np.arange(LEVELS + 1)))

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that can be among the ``k`` with the largest inner product."""
        count = len(self.vectors)
        if count <= k:
            return np.arange(count)
        weight = np.abs(query) * self.step
        # The level counts from the end where the query's sign makes scores smallest.
        impacts = weight[:, None] * np.arange(LEVELS)
        order = np.argsort(-impacts, axis=None, kind="stable")
        order = order[impacts.ravel()[order] > 0]
        given, open_impact = np.zeros(count), impacts[:, -1].copy()
        for part in np.array_split(order, 8):
            for segment in part:
                d, level = divmod(int(segment), LEVELS)
                at = level if query[d] > 0 else LEVELS - 1 - level
                rows = self.rows[d][self.starts[d][at]:self.starts[d][at + 1]]
                given[rows] += impacts[d, level]
                open_impact[d] = impacts[d, level - 1]
            least = np.partition(given, count - k)[count - k]
            rows = np.flatnonzero(given + open_impact.sum() + weight.sum() >= least)
            if len(rows) <= max(4 * k, count // 50):
                break
        return rows if len(order) else np.arange(count)


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integers. Products beyond what doubles hold exactly are worked out in whole numbers, within long range."""
    if np.abs(vectors).max(initial=0) * np.abs(query).sum() < EXACT_DOUBLE:
        return (vectors @ query).astype(np.int64)
    whole = np.array([[int(x) for x in row] for row in vectors], object) @ np.array([int(x) for x in query], object)
    return np.array([max(-LONG_RANGE, min(LONG_RANGE, x)) for x in whole], np.int64)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest inner products of each query with all vectors but its own: query_id, rank, vec_id, score.

    Both sides are (id, vector) with whole numbers as components. Only vectors of
    equal length are compared; equal scores are ordered by the smaller id.
    """
    def search(ids: np.ndarray, block: np.ndarray, query_ids: np.ndarray,
               asked: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        index = ImpactIndex(block)
        for query_id, query in zip(query_ids, asked, strict=True):
            # One more than k, as the query's own row does not count.
            rows = index.possible(query, k + np.count_nonzero(ids == query_id))
            yield query_id, ids[rows], _inner_products(block[rows], query)

    by_length = F.size("vector").alias("grp")
    return search_blocks(vectors.select(by_length, "id", "vector"), queries.select(by_length, "id", "vector"),
                         search, k, "long")


def quantised_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best matches, in 1024ths, of every hundredth embedding among all of them."""
    vectors = usable_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    scaled = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 1024).cast("double")))
    return exact_top_k(scaled, scaled.filter("id % 100 = 0"))
