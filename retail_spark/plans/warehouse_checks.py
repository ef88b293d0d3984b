"""Declared checks on the dimensions, the sales fact and the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retail_spark.plans.marts import (
    MART_CUSTOMER_LIFETIME_SQL, MART_PRODUCT_PERFORMANCE_SQL, MART_SALES_DAILY_SQL, customer_lifetime, daily_sales,
    product_performance,
)
from retail_spark.plans.quality import Checks, check_results, suite_sql
from retail_spark.plans.warehouse import (
    DEFAULT_AS_OF, DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, FACT_SALES_SQL, calendar, customer_dimension, fact_from_raw,
    product_dimension,
)
from retail_spark.session import scratch_path
from retail_spark.sources.raw import Raw

# The key of each table: one row for each value, and never NULL.
KEYS = {
    "dim_customers": "customer_id", "dim_products": "product_id", "dim_date": "date_key", "fact_sales": "sales_key",
    "mart_sales_daily": "date_key", "mart_customer_lifetime": "customer_id", "mart_product_performance": "product_id",
}
# Further columns that must hold a value.
REQUIRED = {
    "dim_customers": ["email"], "dim_products": ["sku", "product_name", "price"],
    "dim_date": ["date_day", "year", "is_weekend", "is_weekday"],
    "fact_sales": ["order_id", "customer_id", "product_id", "date_key", "order_status", "quantity", "unit_price",
                   "gross_amount", "order_date"],
}
# Labels that the warehouse derives itself.
LABELS = [
    ("dim_customers", "tenure_segment", ["New", "Active", "Mature", "Veteran"]),
    ("dim_products", "price_tier", ["Budget", "Mid-Range", "Premium", "Luxury"]),
    ("dim_products", "stock_status", ["Out of Stock", "Low Stock", "Normal", "Well Stocked"]),
    ("dim_date", "quarter", [1, 2, 3, 4]),
    ("mart_customer_lifetime", "purchase_frequency_segment", ["Never Purchased", "One-Time", "Repeat", "Loyal", "VIP"]),
    ("mart_customer_lifetime", "recency_segment", ["Never Purchased", "Active", "Recent", "Lapsed", "Dormant"]),
    ("mart_customer_lifetime", "value_segment", ["No Value", "Low Value", "Medium Value", "High Value", "Premium"]),
]
WAREHOUSE_CHECKS = Checks(
    unique=[*KEYS.items(), ("dim_products", "sku")],
    not_null={t: [key, *REQUIRED.get(t, [])] for t, key in KEYS.items()},
    accepted=[("dim_customers", "segment", ["new", "occasional", "regular", "premium"]), *LABELS],
    relationships=[("fact_sales", "customer_id", "dim_customers", "customer_id"),
                   ("fact_sales", "product_id", "dim_products", "product_id"),
                   ("fact_sales", "date_key", "dim_date", "date_key")],
)


def checks_of(table: str) -> Checks:
    """The declared checks on one table."""
    return Checks(*[[c for c in group if c[0] == table] if isinstance(group, list)
                    else {t: cols for t, cols in group.items() if t == table} for group in WAREHOUSE_CHECKS])


def run_warehouse_tests(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Build the warehouse tables and evaluate every declared check on them: one row per check."""
    raw = Raw(spark, data_dir)

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    customers = stored(customer_dimension(raw.customers, as_of), "dim_customers")
    products = stored(product_dimension(raw.products), "dim_products")
    fact, dates = stored(fact_from_raw(raw), "fact_sales"), calendar(spark)
    tables = {
        "dim_customers": customers, "dim_products": products, "dim_date": dates, "fact_sales": fact,
        "mart_sales_daily": stored(daily_sales(fact, dates), "mart_sales_daily"),
        "mart_customer_lifetime": stored(customer_lifetime(customers, fact, as_of), "mart_customer_lifetime"),
        "mart_product_performance": stored(product_performance(products, fact), "mart_product_performance"),
    }
    return check_results(tables.__getitem__, WAREHOUSE_CHECKS)


RUN_WAREHOUSE_TESTS_SQL = f"""
WITH dim_customers AS ({DIM_CUSTOMERS_SQL}), dim_products AS ({DIM_PRODUCTS_SQL}), fact_sales AS ({FACT_SALES_SQL}),
dim_date AS (
  SELECT CAST(d AS DATE) AS date_key, date_key AS date_day, year(d) AS year, quarter(d) AS quarter,
         dayofweek(d) IN (0, 6) AS is_weekend, NOT is_weekend AS is_weekday
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) t(d)),
mart_sales_daily AS ({MART_SALES_DAILY_SQL}), mart_customer_lifetime AS ({MART_CUSTOMER_LIFETIME_SQL}),
mart_product_performance AS ({MART_PRODUCT_PERFORMANCE_SQL})
{suite_sql(WAREHOUSE_CHECKS)}"""
