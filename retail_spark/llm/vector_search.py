"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are divided into lists around centroids, and a query is compared with the
lists nearest to it. A list is scanned in blocks of columns after a random
rotation, which makes every block of columns a fair sample of the distance. After
each one, a hypothesis test drops the candidates whose partial distance already
shows that they are too far away. Those that reach the last column are scored on
their original vectors.

There are about as many lists as the square root of the number of vectors. How many of them
a query needs is measured on a sample, whose neighbours are known. Vectors without much
structure would need most lists; they get fewer and larger ones, so that a query is not copied too often.

The largest inner product is the smallest distance once each candidate has one
more component that brings it to the length of the longest vector.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.llm.common import map_batches, stored, table
from retail_spark.llm.vectors import search_blocks, usable_vectors
from retail_spark.operators.sampling import uniform

LISTS = 64
MOST_LISTS = 1000
# Beyond this many lists for each query, fewer and larger lists are tried, down to LISTS.
MOST_PROBED = 48
LISTS_RECALL = 0.98
SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 500
COLUMN_BLOCKS = 4
CONFIDENCE = 2.1
# Queries times candidates whose distances a task holds at once.
PAIRS = 1 << 19


@dataclass
class Lists:
    """Centroids of candidates with their extra component, for vectors up to a length of ``longest``."""

    centroids: np.ndarray
    longest: float
    probed: int = 1
    sizes: np.ndarray | None = None  # the number of candidates in each list

    def extended(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest lists of each row."""
        far = np.einsum("ij,ij->i", self.centroids, self.centroids) - 2 * vectors @ self.centroids.T
        return np.argsort(far, axis=1, kind="stable")[:, :count]

    def fit(self, rows: np.ndarray, count: int) -> None:
        """K-means of extended rows."""
        self.centroids = rows[np.random.default_rng(9).permutation(len(rows))[:count]].copy()
        for _ in range(10):
            own = self.nearest(rows, 1)[:, 0]
            for i in range(len(self.centroids)):
                if (own == i).any():
                    self.centroids[i] = rows[own == i].mean(0)

    def lists_needed(self, rows: np.ndarray, k: int) -> int:
        """How many lists hold ``LISTS_RECALL`` of the ``k`` nearest among ``rows`` of some of them.

        The nearest of a sample are farther away than those of all rows, so all rows need no more lists.
        """
        if len(rows) < 2:
            return 1
        picked = np.random.default_rng(10).permutation(len(rows))[:SAMPLE_QUERIES]
        asked = rows[picked].copy()
        asked[:, -1] = 0
        scores = asked @ rows.T
        scores[np.arange(len(picked)), picked] = -np.inf
        near = np.argsort(-scores, axis=1)[:, :min(k, len(rows) - 1)]
        place = np.argsort(self.nearest(asked, len(self.centroids)), axis=1)
        needed = np.take_along_axis(place, self.nearest(rows, 1)[:, 0][near], 1) + 1
        return int(np.quantile(needed, LISTS_RECALL, method="higher"))

    def searched(self, queries: np.ndarray, k: int, probed: int | None) -> list[np.ndarray]:
        """The lists to search for each query: ``probed`` or those needed, and more until ``k`` others are in them."""
        order = self.nearest(queries, len(self.centroids))
        enough = (np.cumsum(self.sizes[order], axis=1) <= k).sum(1) + 1
        return [row[:n] for row, n in zip(order, np.maximum(enough, probed or self.probed), strict=True)]


def fit_lists(vectors: DataFrame, k: int = 20, sample_rows: int = SAMPLE_ROWS) -> Lists | None:
    """Lists fitted to a sample of about ``sample_rows`` rows, for ``k`` neighbours; None if there are no vectors."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = vectors.agg(F.count(F.lit(1)), F.max(norm)).first()
    if not count:
        return None
    picked = vectors.filter(uniform(9, "lists", "id") < sample_rows / count).limit(2 * sample_rows)
    rows = np.array([r["vector"] for r in picked.orderBy("id").select("vector").collect()])
    if not len(rows):
        rows = np.array([vectors.first()["vector"]])
    found = Lists(np.empty(0), longest)
    rows = found.extended(rows)
    lists = min(max(LISTS, math.isqrt(count)), MOST_LISTS)
    while True:
        found.fit(rows, lists)
        found.probed = found.lists_needed(rows, k)
        if found.probed <= MOST_PROBED or lists == LISTS:
            return found
        lists = max(lists // 2, LISTS)


def _in_lists(vectors: DataFrame, lists: dict[int, Lists],
              choose: Callable[[Lists, np.ndarray], list[np.ndarray]]) -> DataFrame:
    """(grp, id, vector) for each list that ``choose`` names for a vector, among those of its number of components."""
    shared = vectors.sparkSession.sparkContext.broadcast(lists)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                if known := shared.value.get(size):
                    part = batch.filter(pa.array(sizes == size))
                    chosen = choose(known, np.array(part.column(1).to_pylist()))
                    near = pa.array([c + size * MOST_LISTS for c in chosen], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([*part.columns, near], ["id", "vector", "lists"])

    placed = map_batches(vectors.select("id", "vector"), place, "id long, vector array<double>, lists array<long>")
    return placed.select(F.explode("lists").alias("grp"), "id", "vector")


def _distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Squared distances of every query to every row."""
    lengths = np.einsum("ij,ij->i", queries, queries)[:, None] + np.einsum("ij,ij->i", rows, rows)
    return lengths - 2 * queries @ rows.T


class RotatedColumns:
    """A block of candidates, rotated and cut into blocks of columns."""

    def __init__(self, vectors: np.ndarray):
        size = vectors.shape[1]
        self.rotation = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
        self.edges = np.linspace(0, size, min(COLUMN_BLOCKS, size) + 1).astype(int)[1:]
        self.turned = vectors @ self.rotation
        # Distances are differences of squared lengths, so they are only as exact as those.
        self.rounding = 1e-12 * np.einsum("ij,ij->i", vectors, vectors).max(initial=0)

    def near(self, queries: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """For each query, the rows that are not shown to be farther away than its k-th nearest.

        Rows are scanned in steps, each against the k-th nearest of the steps before, for many queries at once.
        """
        step = max(8 * k, len(self.turned) // 8)
        many = max(PAIRS // step, 1)
        for start in range(0, len(queries), many):
            yield from self._scan(queries[start:start + many] @ self.rotation, k, step)

    def _scan(self, queries: np.ndarray, k: int, step: int) -> list[np.ndarray]:
        best = np.full((len(queries), k), np.inf)
        found = []
        for start in range(0, len(self.turned), step):
            rows, limits = self.turned[start:start + step], best.max(1)
            # The first rows have nothing to be tested against.
            edges = self.edges if start else self.edges[-1:]
            partial = _distances(queries[:, :edges[0]], rows[:, :edges[0]])
            query, row = np.nonzero(partial <= self._allowed(limits, edges[0])[:, None])
            partial = partial[query, row]
            for begin, end in zip(edges, edges[1:]):
                gap = rows[row, begin:end] - queries[query, begin:end]
                partial += np.einsum("ij,ij->i", gap, gap)
                stay = partial <= self._allowed(limits, end)[query]
                query, row, partial = query[stay], row[stay], partial[stay]
            whole = np.full((len(queries), len(rows)), np.inf)
            whole[query, row] = partial
            best = np.partition(np.hstack([best, whole]), k - 1, axis=1)[:, :k]
            found.append((query, row + start, partial))
        query, row, distance = (np.concatenate(part) for part in zip(*found))
        stay = distance <= self._allowed(best.max(1), self.edges[-1])[query]
        query, row = query[stay], row[stay]
        order = np.argsort(query, kind="stable")
        return np.split(row[order], np.cumsum(np.bincount(query, minlength=len(queries)))[:-1])

    def _allowed(self, limits: np.ndarray, columns: int) -> np.ndarray:
        """The largest partial distance over ``columns`` columns with which a row can still be within ``limits``.

        A partial distance over d of D columns, scaled to D, stands for the whole one. Its
        deviation falls with the square root of d, and ``CONFIDENCE`` deviations are allowed for.
        """
        size = self.edges[-1]
        share = (1 + CONFIDENCE / np.sqrt(columns))**2 * columns / size if columns < size else 1
        return limits * share * (1 + 1e-9) + self.rounding


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, probed: int | None = None) -> DataFrame:
    """The ``k`` candidates found with the largest inner product for each query: query_id, rank, vec_id, score.

    Both sides are (id, vector). A query is compared with vectors of its own number of
    components, which have lists of their own. Every candidate is in the index; a query does not find itself.
    ``probed`` sets the number of lists to search, which is measured otherwise. A query finds all candidates
    where there are no more than ``k``.
    """
    vectors = stored(vectors, "vectors")
    sizes = [r["n"] for r in vectors.select(F.size("vector").alias("n")).distinct().collect()]
    lists = {n: fit_lists(vectors.filter(F.size("vector") == n), k) for n in sizes}
    if not lists:
        return vectors.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                              F.lit(0.0).alias("score"))

    placed = stored(_in_lists(vectors, lists, lambda own, rows: list(own.nearest(own.extended(rows), 1))), "lists")
    # One number for each list.
    counts = dict(placed.groupBy("grp").count().collect())
    for n, own in lists.items():
        own.sizes = np.array([counts.get(n * MOST_LISTS + i, 0) for i in range(len(own.centroids))])

    def search(ids: np.ndarray, block: np.ndarray, query_ids: np.ndarray,
               asked: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        columns = RotatedColumns(lists[block.shape[1]].extended(block))
        # One more than k, as a query is among its own nearest.
        near = columns.near(np.hstack([asked, np.zeros((len(asked), 1))]), k + 1)
        for query_id, query, rows in zip(query_ids, asked, near, strict=True):
            yield query_id, ids[rows], np.einsum("ij,j->i", block[rows], query)

    asked = _in_lists(queries, lists, lambda own, rows: own.searched(np.hstack([rows, np.zeros((len(rows), 1))]), k, probed))
    return search_blocks(placed, asked, search, k, "double")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest neighbours of every twentieth embedding among all of them."""
    vectors = usable_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding") \
        .filter(F.exists("vector", lambda x: x != 0))
    return nearest_vectors(vectors, vectors.filter("id % 20 = 0"))
