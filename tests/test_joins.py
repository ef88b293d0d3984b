"""The size-checked broadcast."""

from __future__ import annotations

from retail_spark.operators.joins import broadcast_if_small, row_width


def test_broadcast_only_within_the_bound(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    bound = 100 * row_width(small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(broadcast_if_small(small, 10, bound), "k")
        plain = big.join(broadcast_if_small(small, 1000, bound), "k")
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plain._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_text_columns_count_for_more(spark):
    assert row_width(spark.createDataFrame([], "k long, name string")) > row_width(
        spark.createDataFrame([], "k long, n long"))
