"""Exact and approximate vector search against a scan of all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from retail_spark.llm import impact_search, vector_search
from retail_spark.llm.vectors import usable_vectors
from tests.conftest import data_root

SCHEMA = "vec_id long, embedding array<double>"


def scanned(vectors, step, k):
    """(query_id, rank, vec_id, score) of the k largest inner products."""
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    out = []
    for i in ids[ids % step == 0]:
        scores = matrix @ vectors[i]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        out += [(int(i), n + 1, int(ids[j]), scores[j]) for n, j in enumerate(order)]
    return sorted(out)


def test_exact_search_with_ties_and_both_signs(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-9, 10, 6).astype(float) for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 440)}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "id long, vector array<double>")
    found = impact_search.exact_top_k(df, df.filter("id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == scanned(vectors, 10, 10)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, []),
            (None, [1.0, 1.0]), (6, [3.0, 1.0]), (7, [1e18, 1e18]), (8, [0.0, 0.0])]
    vectors = usable_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding")
    assert {r["id"] for r in vectors.collect()} == {0, 6, 7, 8}
    for search in (impact_search.exact_top_k, vector_search.nearest_vectors):
        assert [r["vec_id"] for r in search(vectors, vectors.filter("id = 0")).orderBy("rank").collect()] == [7, 6, 8]
        assert search(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_rows_are_found_once(spark):
    rows = [(i, [float(9 - i), 1.0]) for i in range(8)]
    vectors = usable_vectors(spark.createDataFrame(rows + rows[:1] * 3 + rows[3:4], SCHEMA), "vec_id", "embedding")
    for search in (impact_search.exact_top_k, vector_search.nearest_vectors):
        found = search(vectors, vectors.filter("id = 0"), 4).orderBy("rank").collect()
        assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_vectors_of_every_length_are_searched(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=3 if i % 3 else 5).tolist()) for i in range(90)]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    found = vector_search.nearest_vectors(df, df.filter("id < 12"), 5, vector_search.LISTS)
    exact = {(q, r, v) for n in (3, 5) for q, r, v, _ in scanned({i: np.array(v) for i, v in rows if len(v) == n}, 1, 5)}
    assert {(r[0], r[1], r[2]) for r in found.collect()} == {e for e in exact if e[0] < 12}


def test_lists_follow_the_data(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LISTS", 8)
    monkeypatch.setattr(vector_search, "MOST_PROBED", 6)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16)) * 8
    near = lambda i: centres[i % 40] + rng.normal(size=16)
    # The last vectors are far from all others, and too few to fill a result alone.
    vectors = {i: near(i) for i in range(2000)} | {i: -90 * np.ones(16) + rng.normal(size=16) for i in range(2000, 2003)}
    frame = lambda rows: spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "id long, vector array<double>")
    df = frame(vectors)
    lists = vector_search.fit_lists(df)
    assert len(lists.centroids) == 44 and lists.probed <= 6
    found = {(r[0], r[2]) for r in vector_search.nearest_vectors(df, df.filter("id % 20 = 0")).collect()}
    truth = {(q, v) for q, _, v, _ in scanned(vectors, 20, 20)}
    assert len(found) == len(truth) and len(found & truth) >= 0.9 * len(truth)
    # Without structure, lists are fewer.
    assert len(vector_search.fit_lists(frame({i: rng.normal(size=16) for i in range(2000)})).centroids) == 8


def test_neighbours_found_in_the_embeddings_table(spark):
    data_dir = f"{data_root()}/sf0.1"
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding"))
    vectors = {r[0]: np.array(r[1], float) for r in table.collect()}
    found = {(r[0], r[2]): r[3] for r in map(tuple, vector_search.nearest_embeddings(spark, data_dir).collect())}
    truth = {(q, v): s for q, _, v, s in scanned(vectors, 20, 20)}
    assert len(found) == len(truth)
    print("recall", len(found.keys() & truth.keys()) / len(truth))
    assert len(found.keys() & truth.keys()) >= 0.9 * len(truth)
    assert all(abs(s - vectors[q] @ vectors[v]) < 1e-12 for (q, v), s in found.items())
