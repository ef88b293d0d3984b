"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from retail_spark.llm.near_dedup import drop_near_duplicates, near_duplicate_documents, near_duplicates, shingle_set
from tests.conftest import data_root

SCHEMA = "doc_id long, text string"


def compared_pairwise(rows, words, percent):
    """doc_id to (number of shingles, smallest id of its group), by comparing every pair."""
    sets = {i: set(shingle_set(None if t is None else t.encode(), words).tolist()) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def edited(words, rng, rate):
    """Made-up near copies: words replaced, dropped and inserted at random."""
    out = []
    for w in words:
        kind = rng.random()
        out += [] if kind < rate / 3 else [f"new{rng.randrange(10**6)}"] if kind < rate * 2 / 3 else \
            [w, f"new{rng.randrange(10**6)}"] if kind < rate else [w]
    return " ".join(out)


@pytest.mark.parametrize("words", [2, 5])
def test_copies_around_the_threshold_form_the_same_groups_as_all_pairs(spark, words):
    rng = random.Random(words)
    base = [f"w{rng.randrange(400)}" for _ in range(150)]
    side = edited(base, rng, 0.12).split()
    texts = [edited(base, rng, rng.uniform(0, 0.12)) for _ in range(120)]
    texts += [edited(side, rng, rng.uniform(0, 0.08)) for _ in range(80)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert found(near_duplicates(spark.createDataFrame(rows, SCHEMA), words=words)) == compared_pairwise(rows, words, 80)


def test_odd_rows(spark):
    rows = [(5, None), (4, ""), (3, " \n\t"), (9, "One"), (8, "one"), (7, "one two"), (6, "ONE  two\n"),
            (None, "one two"), (2, "x" * 50_000), (1, "naïve Ñ"), (0, "naïve ñ")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit(1)).withColumn("kept", F.lit("no"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(df, words=2).collect()}
    assert got == {5: (0, 5, True), 4: (0, 4, True), 3: (0, 3, True), 9: (1, 8, False), 8: (1, 8, True),
                   7: (1, 6, False), 6: (1, 6, True), None: (1, None, True), 2: (1, 2, True), 1: (1, 1, True),
                   0: (1, 0, True)}
    kept = drop_near_duplicates(df, words=2)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == {5, 4, 3, 8, 6, None, 2, 1, 0}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_documents_table(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert found(near_duplicate_documents(spark, data_dir)) == compared_pairwise(rows, 2, 80)
