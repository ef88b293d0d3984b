"""Staging: the raw extracts with light derived columns, nothing filtered or cleaned.

Staging keeps every row as delivered (repeats and order versions included) so
that checks downstream see the data exactly as it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.operators.versions import latest_version
from retail_spark.plans.sqltext import percent_ratio
from retail_spark.sources.raw import Raw


def _after(columns: list[str], column: str, expression: str) -> list[str]:
    """The columns with a derived one placed after ``column``."""
    pos = columns.index(column) + 1
    return [*columns[:pos], expression, *columns[pos:]]


def _percent(part: str, whole: str) -> str:
    """``part`` as a percentage of ``whole``, rounded once to 2 places; NULL on a zero or NULL ``whole``."""
    return (f"CAST(round(try_divide(CAST({part} AS DECIMAL(18,2)) * 100, nullif(CAST({whole} AS DECIMAL(20,2)), 0)), 2)"
            " AS DECIMAL(18,2))")


def staged_columns(table: str, columns: list[str]) -> list[str]:
    """The staged form of a raw table's columns, as SQL expressions.

    Customers gain a full name (NULL if either part is), products the unit margin
    and its percentage of the price, orders their calendar day, and order lines
    the discounted price and the discount as a percentage of the unit price.
    """
    if table == "customers":
        return _after(columns, "last_name", "concat(first_name, ' ', last_name) AS full_name")
    if table == "products":
        renamed = ["name AS product_name" if c == "name" else c for c in columns]
        margin = _after(renamed, "cost", "CAST(price - cost AS DECIMAL(18,2)) AS profit_margin")
        return _after(margin, margin[margin.index("cost") + 1], f"{_percent('price - cost', 'price')} AS margin_percent")
    if table == "order_headers":
        return _after(columns, "order_date", "CAST(order_date AS DATE) AS order_date_day")
    return [*columns, "CAST(unit_price - discount AS DECIMAL(18,2)) AS discounted_price",
            f"{_percent('discount', 'unit_price')} AS discount_percent"]


def stage_customers(customers: DataFrame) -> DataFrame:
    """Customers with their full name."""
    return customers.selectExpr(*staged_columns("customers", customers.columns))


def stage_products(products: DataFrame) -> DataFrame:
    """Products with ``name`` as ``product_name``, the unit margin and the margin percent of price."""
    return products.selectExpr(*staged_columns("products", products.columns))


def stage_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``order_date_day``, the calendar day of ``order_date``."""
    return orders.selectExpr(*staged_columns("order_headers", orders.columns))


def stage_order_items(items: DataFrame) -> DataFrame:
    """Order lines with the discounted unit price and the discount percent."""
    return items.selectExpr(*staged_columns("order_items", items.columns))


def current_orders(orders: DataFrame) -> DataFrame:
    """The latest version of each order: the row with the greatest ``updated_at`` per ``order_id``."""
    return latest_version(orders, "order_id", "updated_at")


# Jobs over a folder of raw extracts.

def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers: every raw row, with ``full_name``."""
    return stage_customers(Raw(spark, data_dir).customers)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged products: every raw row, with ``product_name``, unit margin and margin percent."""
    return stage_products(Raw(spark, data_dir).products)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order rows: every version and repeat, with ``order_date_day``."""
    return stage_orders(Raw(spark, data_dir).order_headers)


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order lines with discounted price and discount percent."""
    return stage_order_items(Raw(spark, data_dir).order_items)


def current_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: its latest version in the order extract."""
    return current_orders(Raw(spark, data_dir).order_headers)


STG_CUSTOMERS_SQL = """
SELECT customer_id, email, first_name, last_name, first_name || ' ' || last_name AS full_name, phone, address,
       city, state, zip_code, country, segment, registration_date, is_active, created_at, updated_at
FROM customers"""

STG_PRODUCTS_SQL = f"""
SELECT product_id, sku, name AS product_name, description, category_id, category_name, price, cost,
       CAST(price - cost AS DECIMAL(18,2)) AS profit_margin,
       {percent_ratio("price - cost", "price")} AS margin_percent,
       stock_quantity, is_active, created_at, updated_at
FROM products"""

STG_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, CAST(order_date AS DATE) AS order_date_day, status, subtotal, shipping,
       tax, total, payment_method, shipping_address, shipping_city, shipping_state, shipping_zip,
       created_at, updated_at
FROM order_headers"""

STG_ORDER_ITEMS_SQL = f"""
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount, line_total,
       CAST(unit_price - discount AS DECIMAL(18,2)) AS discounted_price,
       {percent_ratio("discount", "unit_price")} AS discount_percent
FROM order_items"""

CURRENT_ORDERS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS _rn FROM order_headers)
WHERE _rn = 1"""

