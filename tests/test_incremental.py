"""Delete-and-insert and the stored fact across runs, on built rows and the small tables."""

from __future__ import annotations

import datetime as dt
import os

from retail_spark.operators.upsert import delete_insert, replaces_any
from retail_spark.plans.warehouse import fact_from_raw, sales_fact
from tests.oracle import rows_of_spark


def test_delete_insert_keeps_batch_duplicates(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string")
    batch = spark.createDataFrame([(2, "B"), (2, "B2"), (3, "C")], "k long, v string")
    got = sorted(rows_of_spark(delete_insert(target, batch, "k")), key=str)
    assert got == sorted([(1, "a"), (None, "n"), (2, "B"), (2, "B2"), (3, "C")], key=str)
    assert replaces_any(target, batch, "k")
    assert not replaces_any(target, batch.filter("k = 3"), "k")


def _orders(spark, rows):
    from retail_spark.sources.raw import ORDER_HEADERS
    full = [(oid, 1, ts, st, None, None, None, None, "paypal", None, None, None, None, ts, upd)
            for oid, ts, st, upd in rows]
    return spark.createDataFrame(full, ORDER_HEADERS)
