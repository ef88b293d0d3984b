"""Physical plans of the main jobs: no Python UDFs, no nested-loop or Cartesian joins, pruned scans."""

from __future__ import annotations

import pytest

from retail_spark.plans import analytics, history, marts, quality, staging, warehouse
from retail_spark.sources.raw import Raw

JOBS = [
    staging.current_orders_job, warehouse.dim_customers, warehouse.dim_products, marts.mart_sales_daily,
    marts.mart_customer_lifetime, quality.run_data_tests, quality.check_fact_relationships,
    analytics.sales_by_category_month, analytics.customer_cohort_retention, analytics.days_between_orders,
    analytics.revenue_by_state, analytics.revenue_bridge_monthly, history.sales_by_segment_at_order_time,
    history.customer_segment_migration,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_slow_operators(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_fact_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(marts.mart_sales_daily(spark, sf0001))
    assert "shipping_address" not in plan and "description" not in plan


def test_fact_plan_is_code_generated(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(marts.mart_sales_daily(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "*(" in plan


def test_fact_shuffles_its_lines_once_and_by_order(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(warehouse.fact_from_raw(Raw(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(order_" in line]
    assert len(shuffles) == 2 and not any("order_item_id" in line for line in shuffles), plan


def test_repeated_lines_leave_without_sorting_joined_rows(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(warehouse.fact_from_raw(Raw(spark, sf0001)).select("sales_key", "order_status", "order_date"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortAggregate(key=[order_id" not in plan, plan
