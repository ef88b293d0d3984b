"""Warehouse layer: customer and product dimensions, the calendar and the sales fact.

The fact joins each order line to the latest version of its order and to its
product. The lines are shuffled and sorted once, by order and line. That order shows
repeated lines, which are removed on the way into the join, so no task holds the keys of all
lines it reads or sorts joined lines. The product side is broadcast after a
size check, so the joined lines are not shuffled again by product and the hot
product is no single join group; beyond the bound it is a sort-merge join whose
hot product partition adaptive execution splits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.functions.labels import price_tier, stock_status, tenure_segment
from retail_spark.functions.money import amount
from retail_spark.operators.joins import broadcast_if_small, rows_upper_bound
from retail_spark.operators.versions import distinct_by_key
from retail_spark.plans.sqltext import FACT_CTE, percent_ratio
from retail_spark.plans.staging import current_orders, stage_customers, stage_products
from retail_spark.sources.raw import Raw

DEFAULT_AS_OF = dt.date(2026, 7, 1)
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)

FACT_COLUMNS = [
    "sales_key", "order_id", "customer_id", "product_id", "date_key", "order_status", "payment_method",
    "quantity", "unit_price", "discount", "discounted_price", "gross_amount", "cost_amount", "profit_amount",
    "order_date", "created_at",
]

# The stored fact: its columns and the month it is partitioned by.
STORED_FACT = """
    sales_key long, order_id long, customer_id long, product_id long, date_key date, order_status string,
    payment_method string, quantity int, unit_price decimal(10,2), discount decimal(10,2),
    discounted_price decimal(18,2), gross_amount decimal(10,2), cost_amount decimal(18,2),
    profit_amount decimal(18,2), order_date timestamp_ntz, created_at timestamp_ntz, order_month string"""


def customer_dimension(customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per customer with days since registration and a tenure segment."""
    staged = stage_customers(distinct_by_key(customers, "customer_id"))
    days = F.datediff(F.lit(as_of), F.col("registration_date"))
    return staged.select(
        "customer_id", "email", "first_name", "last_name", "full_name", "phone", "address", "city", "state",
        "zip_code", "country", "segment", "registration_date", "is_active",
        days.alias("days_since_registration"), tenure_segment(days).alias("tenure_segment"),
        "created_at", "updated_at",
    )


def product_dimension(products: DataFrame) -> DataFrame:
    """One row per product with price tier and stock status."""
    staged = stage_products(distinct_by_key(products, "product_id"))
    return staged.select(
        "product_id", "sku", "product_name", "description", "category_id", "category_name", "price", "cost",
        "profit_margin", "margin_percent", "stock_quantity", "is_active",
        price_tier(F.col("price")).alias("price_tier"), stock_status(F.col("stock_quantity")).alias("stock_status"),
        "created_at", "updated_at",
    )


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with date parts, names, labels and flags.

    Weekdays count from Sunday as 0; full month and day names are blank-padded to
    nine characters; ``year_quarter`` reads like ``2024-2Q2``. The fiscal year
    equals the calendar year.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_key"))
    d = F.col("date_key")
    dow = (F.dayofweek(d) - 1).cast("int")
    year, quarter = F.year(d).cast("int"), F.quarter(d).cast("int")
    return days.select(
        d.alias("date_key"), d.alias("date_day"), year.alias("year"), quarter.alias("quarter"),
        F.month(d).cast("int").alias("month"), F.weekofyear(d).cast("int").alias("week_of_year"),
        F.dayofmonth(d).cast("int").alias("day_of_month"), dow.alias("day_of_week"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        F.date_format(d, "EEE").alias("day_short"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.format_string("%d-%dQ%d", year, quarter, quarter).alias("year_quarter"),
        dow.isin(0, 6).alias("is_weekend"), dow.between(1, 5).alias("is_weekday"),
        year.alias("fiscal_year"), quarter.alias("fiscal_quarter"),
    )


def single_lines(items: DataFrame) -> DataFrame:
    """Each line of an order once. The rows come out by order, which a following join on ``order_id`` reuses."""
    lines = Window.partitionBy("order_id").orderBy("order_item_id")
    # Repeats share the rank of the first of them.
    return (items.withColumns({"_row": F.row_number().over(lines), "_rank": F.rank().over(lines)})
            .filter("_row = _rank").drop("_row", "_rank"))


def sales_fact(items: DataFrame, orders: DataFrame, products: DataFrame,
               order_extra: tuple[str, ...] = (), product_extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct order line whose order and product exist; every status kept.

    ``orders`` is the raw order extract (all versions); the latest version of
    each order is used. ``order_extra`` and ``product_extra`` name further order
    and product columns to carry along (appended after the fact columns), so
    reports need no second join on the same keys.
    """
    current = current_orders(orders).select(
        "order_id", "customer_id", "order_date", "status", "payment_method", "created_at", *order_extra)
    prods = distinct_by_key(products, "product_id").select("product_id", "cost", *product_extra)
    # Products are few next to lines: broadcast them when their count allows, so the joined
    # lines keep their order_id partitioning and the hot product is not one join group.
    prods = broadcast_if_small(prods, rows_upper_bound(products))
    joined = single_lines(items).join(current, "order_id").join(prods, "product_id")
    cost_amount = F.col("cost") * F.col("quantity")
    return joined.select(
        F.col("order_item_id").alias("sales_key"), "order_id", "customer_id", "product_id",
        F.to_date("order_date").alias("date_key"), F.col("status").alias("order_status"), "payment_method",
        "quantity", "unit_price", "discount",
        amount(F.col("unit_price") - F.col("discount")).alias("discounted_price"),
        F.col("line_total").alias("gross_amount"),
        amount(cost_amount).alias("cost_amount"),
        amount(F.col("line_total") - cost_amount).alias("profit_amount"),
        "order_date", "created_at", *order_extra, *product_extra,
    )


def write_fact(fact: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the fact partitioned by order month (``order_month`` = 'YYYY-MM' of ``order_date``) to a new folder.

    The rebalance hint lets adaptive execution split a large month over several
    tasks and merge small ones, so file sizes stay even however the months grow.
    """
    (fact.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
     .hint("rebalance", "order_month")
     .write.mode(mode).partitionBy("order_month").parquet(path))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored fact, dropping the partition column."""
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def fact_from_raw(raw: Raw, order_extra: tuple[str, ...] = (), product_extra: tuple[str, ...] = ()) -> DataFrame:
    """The sales fact built from a folder of raw extracts."""
    return sales_fact(raw.order_items, raw.order_headers, raw.products, order_extra, product_extra)


# Jobs over a folder of raw extracts.

def dim_customers(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension as of ``as_of``."""
    return customer_dimension(Raw(spark, data_dir).customers, as_of)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension."""
    return product_dimension(Raw(spark, data_dir).products)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension covering the default span and every order day in the extract.

    Order days outside the default span (old or future-dated orders) extend the
    calendar instead of falling outside it. The span comes from one aggregate
    over the order dates, so only two dates reach the driver.
    """
    lo, hi = Raw(spark, data_dir).order_headers.agg(F.min("order_date"), F.max("order_date")).first()
    start = min(CALENDAR_START, lo.date()) if lo else CALENDAR_START
    end = max(CALENDAR_END, hi.date()) if hi else CALENDAR_END
    return calendar(spark, start, end)


def fact_sales(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the sales fact, store it partitioned by order month, and return the stored table.

    Without ``out_path`` the table goes to a new location below the session's
    warehouse folder.
    """
    from retail_spark.session import fresh_warehouse_path
    path = out_path or fresh_warehouse_path(spark, "fact_sales")
    write_fact(fact_from_raw(Raw(spark, data_dir)), path)
    return read_fact(spark, path)


DIM_CUSTOMERS_SQL = """
SELECT customer_id, email, first_name, last_name, first_name || ' ' || last_name AS full_name, phone, address,
       city, state, zip_code, country, segment, registration_date, is_active,
       CAST(DATE '2026-07-01' - registration_date AS INTEGER) AS days_since_registration,
       CASE WHEN DATE '2026-07-01' - registration_date < 90 THEN 'New'
            WHEN DATE '2026-07-01' - registration_date < 365 THEN 'Active'
            WHEN DATE '2026-07-01' - registration_date < 730 THEN 'Mature' ELSE 'Veteran' END AS tenure_segment,
       created_at, updated_at
FROM (SELECT DISTINCT * FROM customers)"""

FACT_SALES_SQL = f"""
WITH {FACT_CTE}
SELECT * FROM fact"""

DIM_PRODUCTS_SQL = f"""
SELECT product_id, sku, name AS product_name, description, category_id, category_name, price, cost,
       CAST(price - cost AS DECIMAL(18,2)) AS profit_margin,
       {percent_ratio("price - cost", "price")} AS margin_percent, stock_quantity, is_active,
       CASE WHEN price < 25 THEN 'Budget' WHEN price < 100 THEN 'Mid-Range' WHEN price < 500 THEN 'Premium'
            ELSE 'Luxury' END AS price_tier,
       CASE WHEN stock_quantity = 0 THEN 'Out of Stock' WHEN stock_quantity < 20 THEN 'Low Stock'
            WHEN stock_quantity < 100 THEN 'Normal' ELSE 'Well Stocked' END AS stock_status,
       created_at, updated_at
FROM (SELECT DISTINCT * FROM products)"""
