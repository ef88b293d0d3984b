"""The distributed rank equals Spark's window rank, with ties, NULL values and NULL groups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retail_spark.operators.ranking import competition_rank


@pytest.mark.parametrize("ranges", [None, 6])
@pytest.mark.parametrize("group", [None, "g"])
def test_equals_window_rank(spark, group, ranges):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([None, *range(40)])) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = competition_rank(df, "v", "r", group=group, ranges=ranges)
    w = (Window.partitionBy(group) if group else Window.partitionBy(F.lit(1))).orderBy(F.desc_nulls_last("v"))
    want = df.withColumn("r", F.rank().over(w).cast("long"))
    assert sorted(tuple(r) for r in got.select("id", "r").collect()) == \
        sorted(tuple(r) for r in want.select("id", "r").collect())


def test_tie_break_gives_row_numbers(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(300)], "id long, v long")
    got = competition_rank(df, "v", "pos", then=("id",), ranges=4)
    w = Window.orderBy(F.desc("v"), "id")
    want = df.withColumn("pos", F.row_number().over(w).cast("long"))
    assert sorted(tuple(r) for r in got.select("id", "pos").collect()) == \
        sorted(tuple(r) for r in want.select("id", "pos").collect())


def test_rows_that_share_one_value_are_divided(spark, monkeypatch):
    df = spark.createDataFrame([(i, 7) for i in range(4000)], "id long, v long")
    sizes = []
    checkpoint = type(df).checkpoint
    monkeypatch.setattr(type(df), "checkpoint", lambda self: (
        kept := checkpoint(self), "_b" in kept.columns and sizes.extend(r[1] for r in kept.groupBy("_b").count().collect()))[0])
    got = competition_rank(df, "v", "pos", then=("id",), ranges=8)
    assert {r.id: r.pos for r in got.collect()} == {i: i + 1 for i in range(4000)}
    assert sum(sizes) == 4000 and max(sizes) < 1000
