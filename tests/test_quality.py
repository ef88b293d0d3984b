"""Data checks, freshness and audits against their reference SQL, plus small built cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from retail_spark.operators import checks
from retail_spark.plans import quality
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (quality.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.check_accepted_values, quality.CHECK_ACCEPTED_VALUES_SQL),
    (quality.check_relationships, quality.CHECK_RELATIONSHIPS_SQL),
    (quality.run_data_tests, quality.RUN_DATA_TESTS_SQL),
    (quality.row_counts, quality.ROW_COUNTS_SQL),
    (quality.source_freshness, quality.SOURCE_FRESHNESS_SQL),
    (quality.line_total_check, quality.LINE_TOTAL_CHECK_SQL),
    (quality.order_totals_reconciliation, quality.ORDER_TOTALS_RECONCILIATION_SQL),
    (quality.category_name_mismatches, quality.CATEGORY_NAME_MISMATCHES_SQL),
    (quality.check_fact_relationships, quality.CHECK_FACT_RELATIONSHIPS_SQL),
    (quality.duplicate_emails, quality.DUPLICATE_EMAILS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, d), d, sql)


def test_check_operators_on_built_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b"), (3, "Premium")], "k long, s string")
    assert sorted(tuple(r) for r in checks.duplicates(df, "k").collect()) == [(1, 2)]
    assert {r.column_name: r.failures for r in checks.null_counts(df, ["k", "s"]).collect()} == {"k": 1, "s": 1}
    bad = {r.value: r.rows for r in checks.unaccepted(df, "s", ["a", "b"]).collect()}
    assert bad == {"Premium": 1}
    parent = spark.createDataFrame([(1,), (None,)], "k long")
    assert sorted(tuple(r) for r in checks.orphans(df, "k", parent, "k").collect()) == [(2, 1), (3, 1)]


def test_duplicate_emails_ignore_case_and_blanks(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame(
        [(1, "Ann@Example.com"), (2, " ann@example.com\t"), (2, "ann@example.com"), (3, "a nn@example.com"),
         (4, None), (5, "bob@example.com")], "customer_id long, email string")
    rows = [tuple(r) for r in quality.shared_emails(df).collect()]
    assert rows == [("ann@example.com", 2, [1, 2])]


def test_freshness_limits_are_exclusive(spark):
    run = dt.datetime(2026, 7, 1)
    df = spark.createDataFrame([(run - dt.timedelta(hours=48),)], "updated_at timestamp_ntz")

    class One:
        def table(self, name):
            return df
    rows = {r.table_name: r for r in quality.freshness(One(), run).collect()}
    assert rows["customers"].status == "warn" and rows["customers"].age_seconds == 48 * 3600
    assert rows["order_headers"].status == "error"


def test_freshness_ages_around_the_order_limits(spark):
    run = dt.datetime(2026, 7, 1)
    expected = {-1: "pass", 12: "pass", 13: "warn", 24: "warn", 25: "error"}
    for hours, status in expected.items():
        df = spark.createDataFrame([(run - dt.timedelta(hours=hours),)], "updated_at timestamp_ntz")

        class One:
            def table(self, name):
                return df
        row = {r.table_name: r for r in quality.freshness(One(), run).collect()}["order_headers"]
        assert (row.status, row.age_seconds) == (status, hours * 3600), hours


def test_empty_table_fails_freshness(spark):
    df = spark.createDataFrame([], "updated_at timestamp_ntz")

    class Empty:
        def table(self, name):
            return df
    rows = quality.freshness(Empty(), dt.datetime(2026, 7, 1)).collect()
    assert {(r.max_loaded_at, r.age_seconds, r.status) for r in rows} == {(None, None, "error")}
