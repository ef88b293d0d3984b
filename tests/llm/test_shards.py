"""Shards against the best contiguous division that trying every capacity finds."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from retail_spark.llm import shards


def fits(sizes, capacity, count):
    used, filled = 1, 0
    for size in sizes:
        if size > capacity:
            return False
        if filled + size > capacity:
            used, filled = used + 1, 0
        filled += size
    return used <= count


@pytest.mark.parametrize("seed, groups, count, ranges", [(1, 40, 8, 4), (2, 500, 8, 16), (3, 500, 3, 2), (4, 9, 8, 2048)])
def test_least_capacity(spark, monkeypatch, seed, groups, count, ranges):
    monkeypatch.setattr(shards, "RANGES", ranges)
    monkeypatch.setattr(shards, "FINER", 4)
    sizes = np.random.default_rng(seed).geometric(0.02, groups).tolist()
    ends = np.cumsum(sizes).tolist()
    df = spark.createDataFrame([(100 + i, end) for i, end in enumerate(ends)], "hash long, end long").cache()
    capacity, cuts = shards.even_cuts(df, ends[-1], 99 + groups, count)
    assert fits(sizes, capacity, count) and not fits(sizes, capacity - 1, count)
    at = [0, *(0 if c is None else ends[c - 100] for c in cuts), ends[-1]]
    assert len(at) == count + 1 and max(b - a for a, b in zip(at, at[1:])) == capacity


def check(rows, found, count=shards.SHARDS):
    """Sizes by shard, after checking everything that must hold for any division."""
    assert len(found) == len(rows)
    texts = {i: t or "" for i, t, _ in rows}
    homes, slots, sizes = defaultdict(set), defaultdict(list), Counter()
    for r in found:
        data = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        homes[data].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(count))
    return sizes


def test_copies_stay_together_and_the_rest_is_even(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "x" * int(rng.integers(0, 300)) + str(i), "a") for i in range(3000)]
    rows += [(i, "a very frequent text" * 20, "b") for i in range(3000, 4500)] + [(5000, None, "c"), (5001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    sizes = check(rows, shards.with_shards(docs).collect())
    own = max(sizes, key=sizes.get)
    others = [n for s, n in sizes.items() if s != own]
    assert sizes[own] == 1500 * 401 and len(others) == 7 and max(others) - min(others) < 1000


def test_few_and_no_documents(spark, tmp_dir):
    rows = [(1, "a", "x"), (2, None, "y"), (3, "a", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    check(rows, shards.with_shards(docs).collect())
    assert shards.with_shards(docs.limit(0)).count() == 0
    name = shards.write_shards(docs, f"{tmp_dir}/out")
    stored = spark.read.parquet(f"{tmp_dir}/out")
    assert name == "shard_" and sorted(map(tuple, stored.select(docs.columns).collect())) == sorted(rows)


def test_documents_table(spark, sf001):
    rows = [(r[0], r[1], None) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    sizes = check(rows, shards.document_shards(spark, sf001).collect())
    assert max(sizes.values()) < 1.1 * sum(sizes.values()) / 8
