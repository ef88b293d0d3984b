"""Staging, dimension, fact and mart jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from retail_spark.plans import marts, staging, warehouse
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (staging.stg_customers, staging.STG_CUSTOMERS_SQL),
    (staging.stg_products, staging.STG_PRODUCTS_SQL),
    (staging.stg_orders, staging.STG_ORDERS_SQL),
    (staging.stg_order_items, staging.STG_ORDER_ITEMS_SQL),
    (staging.current_orders_job, staging.CURRENT_ORDERS_SQL),
    (warehouse.dim_customers, warehouse.DIM_CUSTOMERS_SQL),
    (warehouse.dim_products, warehouse.DIM_PRODUCTS_SQL),
    (warehouse.fact_sales, warehouse.FACT_SALES_SQL),
    (marts.mart_sales_daily, marts.MART_SALES_DAILY_SQL),
    (marts.mart_customer_lifetime, marts.MART_CUSTOMER_LIFETIME_SQL),
    (marts.mart_product_performance, marts.MART_PRODUCT_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, d), d, sql)


def test_daily_mart_is_sorted(spark, sf0001):
    days = [r.date_key for r in marts.mart_sales_daily(spark, sf0001).collect()]
    non_null = [d for d in days if d is not None]
    assert non_null == sorted(non_null)


def test_dim_date_covers_every_order_day(spark, sf001):
    import duckdb
    cal = warehouse.dim_date(spark, sf001)
    lo, hi = duckdb.sql(f"SELECT min(order_date)::DATE, max(order_date)::DATE "
                        f"FROM '{sf001}/order_headers.parquet'").fetchall()[0]
    days = cal.select("date_key").distinct().count()
    first, last = cal.agg({"date_key": "min"}).first()[0], cal.agg({"date_key": "max"}).first()[0]
    assert first == min(lo, warehouse.CALENDAR_START) and last == max(hi, warehouse.CALENDAR_END)
    assert days == (last - first).days + 1 == cal.count()


def test_calendar_shape(spark):
    cal = warehouse.calendar(spark)
    rows = {r.date_key.isoformat(): r for r in cal.collect()}
    assert len(rows) == 1461
    first = rows["2023-01-01"]
    assert first.week_of_year == 52 and first.day_of_week == 0 and first.is_weekend
    assert first.month_name == "January  " and first.day_name == "Sunday   "
    assert rows["2024-05-15"].year_quarter == "2024-2Q2"
