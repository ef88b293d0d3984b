"""The declared checks on the warehouse and its marts."""

from __future__ import annotations

from retail_spark.plans import warehouse_checks
from tests.oracle import assert_matches_sql


def test_warehouse_checks_match_reference_sql(spark, sf001):
    report = warehouse_checks.run_warehouse_tests(spark, sf001)
    assert report.count() == 43
    assert_matches_sql(report, sf001, warehouse_checks.RUN_WAREHOUSE_TESTS_SQL)
