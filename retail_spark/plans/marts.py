"""Marts: daily sales, customer lifetime value and product performance.

Every mart aggregates to one row per order first (date, customer and status
come from the order, so they are constant within it) and then to its own
grain. Distinct order counts become plain counts of order rows, hot customers
and products are pre-aggregated map-side, and no exchange carries more than one
row per order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.functions.labels import (
    purchase_frequency_segment, recency_segment, value_segment,
)
from retail_spark.functions.money import amount, ratio, zero_amount
from retail_spark.operators.ranking import join_ranks, rank_table
from retail_spark.plans.sqltext import FACT_CTE, money_ratio, percent_ratio
from retail_spark.plans.warehouse import (
    DEFAULT_AS_OF, calendar, customer_dimension, fact_from_raw, product_dimension,
)
from retail_spark.session import checkpoint_root
from retail_spark.sources.raw import Raw

EXCLUDED_STATUSES = ("cancelled", "returned")


def kept_sales(fact: DataFrame) -> DataFrame:
    """Sales that count toward customer and product value: not cancelled or returned; NULL status dropped."""
    return fact.filter(~F.col("order_status").isin(*EXCLUDED_STATUSES))


def _sums(prefix_cols: dict[str, str]) -> list:
    return [F.sum(src).alias(dst) for dst, src in prefix_cols.items()]


def daily_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Per sales day: order, customer, unit and money totals, ratios and status counts; sorted by day."""
    per_order = fact.groupBy("date_key", "order_id", "customer_id", "order_status").agg(
        F.sum("quantity").alias("units"), F.sum("gross_amount").alias("gross"), F.sum("discount").alias("disc"),
        F.sum("cost_amount").alias("cost"), F.sum("profit_amount").alias("profit"))
    per_day = per_order.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("units").alias("total_units_sold"),
        amount(F.sum("gross")).alias("gross_revenue"),
        amount(F.sum("disc")).alias("total_discounts"),
        amount(F.sum("cost")).alias("total_cost"),
        amount(F.sum("profit")).alias("gross_profit"),
        *[F.count(F.when(F.col("order_status") == s, 1)).alias(f"{s}_orders")
          for s in ("completed", "cancelled", "returned")],
    )
    # The calendar is a fixed span of days, so its broadcast size does not grow with the sales.
    cal = F.broadcast(dates.select("date_key", "year", "quarter", "month", "month_name", "day_of_week",
                                   "day_name", "is_weekend", "year_month", "year_quarter"))
    return (per_day.join(cal, "date_key", "left").select(
        "date_key", "year", "quarter", "month", "month_name", "day_of_week", "day_name", "is_weekend",
        "year_month", "year_quarter", "total_orders", "unique_customers", "total_units_sold", "gross_revenue",
        "total_discounts", "total_cost", "gross_profit",
        ratio("gross_revenue", "total_orders").alias("avg_order_value"),
        ratio("gross_profit", "gross_revenue", percent=True).alias("profit_margin_pct"),
        "completed_orders", "cancelled_orders", "returned_orders",
    ).orderBy(F.col("date_key").asc_nulls_last()))


def sale_totals(fact: DataFrame, key: str) -> DataFrame:
    """Orders, units, amounts and first and last order time of the kept sales of each customer or product."""
    amounts = {"units": "quantity", "rev": "gross_amount", "cst": "cost_amount", "profit": "profit_amount",
               "disc": "discount"}
    sales = kept_sales(fact).select(key, "order_id", F.col("order_date").alias("first"), F.col("order_date").alias("last"),
                                    *[F.col(c).alias(name) for name, c in amounts.items()])
    if key == "customer_id":
        # An order has one customer, so its lines become one row before they are shuffled.
        sales = sales.groupBy(key, "order_id").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), *_sums({c: c for c in amounts}))
        orders = F.count(F.lit(1))
    else:
        # An order has about as many products as lines. One line of each pair counts the order, which takes
        # a sort instead of hash tables of nearly all lines.
        pair = Window.partitionBy("order_id", key).orderBy("order_id")
        sales, orders = sales.withColumn("line", F.row_number().over(pair)), F.count_if(F.col("line") == 1)
    return sales.groupBy(key).agg(
        orders.alias("orders"), F.min("first").alias("first"), F.max("last").alias("last"), *_sums({c: c for c in amounts}))


def customer_lifetime(customers_dim: DataFrame, fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Lifetime totals and recency, frequency and value segments for every customer, buyer or not."""
    return customer_value(customers_dim, sale_totals(fact, "customer_id"), as_of)


def customer_value(customers_dim: DataFrame, totals: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The customer mart from the ``sale_totals`` of customers."""
    totals = totals.withColumnsRenamed({"first": "first_order_date", "last": "last_order_date"})
    j = customers_dim.join(totals, "customer_id", "left")
    days = F.datediff(F.lit(as_of), F.to_date("last_order_date"))
    revenue = zero_amount("rev")
    return j.select(
        "customer_id", "email", "full_name", "segment", "tenure_segment", "registration_date", "is_active",
        "city", "state",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("total_units_purchased"),
        revenue.alias("lifetime_revenue"), zero_amount("profit").alias("lifetime_profit"),
        zero_amount("disc").alias("lifetime_discounts"),
        ratio(revenue, F.col("orders")).alias("avg_order_value"),
        "first_order_date", "last_order_date", days.alias("days_since_last_order"),
        purchase_frequency_segment(F.col("orders")).alias("purchase_frequency_segment"),
        recency_segment(days).alias("recency_segment"),
        value_segment(F.col("rev")).alias("value_segment"),
    )


def product_performance(products_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Sales totals, ratios, first and last sale and four ranks for every product, sold or not."""
    return product_value(products_dim, sale_totals(fact, "product_id"))


def product_value(products_dim: DataFrame, totals: DataFrame) -> DataFrame:
    """The product mart from the ``sale_totals`` of products."""
    totals = totals.withColumnsRenamed({"first": "first_sale_date", "last": "last_sale_date"})
    j = products_dim.join(totals, "product_id", "left")
    out = j.select(
        "product_id", "sku", "product_name", "category_id", "category_name", "price", "cost", "price_tier",
        "stock_quantity", "stock_status", "is_active",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("total_units_sold"),
        zero_amount("rev").alias("total_revenue"), zero_amount("cst").alias("total_cost"),
        zero_amount("profit").alias("total_profit"), zero_amount("disc").alias("total_discounts"),
        ratio(zero_amount("rev"), F.col("units")).alias("avg_selling_price"),
        ratio(zero_amount("profit"), F.col("rev"), percent=True).alias("profit_margin_pct"),
        "first_sale_date", "last_sale_date",
    )
    # One row per product, stored once; the four rank tables are computed from it and joined back.
    checkpoint_root(out.sparkSession)
    base = out = out.checkpoint()
    for value, name, group in [("total_revenue", "revenue_rank_in_category", "category_name"),
                               ("total_units_sold", "units_rank_in_category", "category_name"),
                               ("total_revenue", "overall_revenue_rank", None),
                               ("total_units_sold", "overall_units_rank", None)]:
        keys = [group, value] if group else [value]
        out = join_ranks(out, rank_table(base, value, name, group), keys)
    return out.select(
        "product_id", "sku", "product_name", "category_id", "category_name", "price", "cost", "price_tier",
        "stock_quantity", "stock_status", "is_active", "total_orders", "total_units_sold", "total_revenue",
        "total_cost", "total_profit", "total_discounts", "avg_selling_price", "profit_margin_pct",
        "first_sale_date", "last_sale_date", "revenue_rank_in_category", "units_rank_in_category",
        "overall_revenue_rank", "overall_units_rank")


# Jobs over a folder of raw extracts.

def mart_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales mart over all statuses, joined to the calendar."""
    return daily_sales(fact_from_raw(Raw(spark, data_dir)), calendar(spark))


def mart_customer_lifetime(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer lifetime value mart as of ``as_of``."""
    raw = Raw(spark, data_dir)
    return customer_lifetime(customer_dimension(raw.customers, as_of), fact_from_raw(raw), as_of)


def mart_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product performance mart with category and overall ranks."""
    raw = Raw(spark, data_dir)
    return product_performance(product_dimension(raw.products), fact_from_raw(raw))


_DIM_DATE_CTE = """cal AS (
  SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, rpad(strftime(d, '%B'), 9, ' ') AS month_name,
         CAST(dayofweek(d) AS INTEGER) AS day_of_week, rpad(strftime(d, '%A'), 9, ' ') AS day_name,
         dayofweek(d) IN (0, 6) AS is_weekend, strftime(d, '%Y-%m') AS year_month,
         year(d) || '-' || quarter(d) || 'Q' || quarter(d) AS year_quarter
  FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d))"""

MART_SALES_DAILY_SQL = f"""
WITH {FACT_CTE}, {_DIM_DATE_CTE},
daily AS (
  SELECT date_key, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
         sum(quantity) AS total_units_sold, sum(gross_amount) AS g, sum(discount) AS di, sum(cost_amount) AS c,
         sum(profit_amount) AS p,
         count(DISTINCT CASE WHEN order_status = 'completed' THEN order_id END) AS completed_orders,
         count(DISTINCT CASE WHEN order_status = 'cancelled' THEN order_id END) AS cancelled_orders,
         count(DISTINCT CASE WHEN order_status = 'returned' THEN order_id END) AS returned_orders
  FROM fact GROUP BY date_key)
SELECT d.date_key, cal.year, cal.quarter, cal.month, cal.month_name, cal.day_of_week, cal.day_name,
       cal.is_weekend, cal.year_month, cal.year_quarter,
       CAST(total_orders AS BIGINT) AS total_orders, CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(total_units_sold AS BIGINT) AS total_units_sold,
       CAST(g AS DECIMAL(18,2)) AS gross_revenue, CAST(di AS DECIMAL(18,2)) AS total_discounts,
       CAST(c AS DECIMAL(18,2)) AS total_cost, CAST(p AS DECIMAL(18,2)) AS gross_profit,
       {money_ratio("g", "total_orders")} AS avg_order_value,
       {percent_ratio("p", "g")} AS profit_margin_pct,
       CAST(completed_orders AS BIGINT) AS completed_orders, CAST(cancelled_orders AS BIGINT) AS cancelled_orders,
       CAST(returned_orders AS BIGINT) AS returned_orders
FROM daily d LEFT JOIN cal ON d.date_key = cal.date_key
ORDER BY d.date_key NULLS LAST"""

MART_CUSTOMER_LIFETIME_SQL = f"""
WITH {FACT_CTE},
cust AS (SELECT DISTINCT * FROM customers),
kept AS (SELECT * FROM fact WHERE order_status NOT IN ('cancelled', 'returned')),
t AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(gross_amount) AS rev,
         sum(profit_amount) AS profit, sum(discount) AS disc, min(order_date) AS first_order_date,
         max(order_date) AS last_order_date
  FROM kept GROUP BY customer_id)
SELECT c.customer_id, c.email, c.first_name || ' ' || c.last_name AS full_name, c.segment,
       CASE WHEN DATE '2026-07-01' - c.registration_date < 90 THEN 'New'
            WHEN DATE '2026-07-01' - c.registration_date < 365 THEN 'Active'
            WHEN DATE '2026-07-01' - c.registration_date < 730 THEN 'Mature' ELSE 'Veteran' END AS tenure_segment,
       c.registration_date, c.is_active, c.city, c.state,
       CAST(coalesce(t.orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(t.units, 0) AS BIGINT) AS total_units_purchased,
       CAST(coalesce(t.rev, 0) AS DECIMAL(18,2)) AS lifetime_revenue,
       CAST(coalesce(t.profit, 0) AS DECIMAL(18,2)) AS lifetime_profit,
       CAST(coalesce(t.disc, 0) AS DECIMAL(18,2)) AS lifetime_discounts,
       {money_ratio("t.rev", "t.orders")} AS avg_order_value,
       t.first_order_date, t.last_order_date,
       CAST(DATE '2026-07-01' - CAST(t.last_order_date AS DATE) AS INTEGER) AS days_since_last_order,
       CASE WHEN t.orders IS NULL THEN 'Never Purchased' WHEN t.orders = 1 THEN 'One-Time'
            WHEN t.orders BETWEEN 2 AND 3 THEN 'Repeat' WHEN t.orders BETWEEN 4 AND 10 THEN 'Loyal'
            ELSE 'VIP' END AS purchase_frequency_segment,
       CASE WHEN t.last_order_date IS NULL THEN 'Never Purchased'
            WHEN DATE '2026-07-01' - CAST(t.last_order_date AS DATE) <= 30 THEN 'Active'
            WHEN DATE '2026-07-01' - CAST(t.last_order_date AS DATE) <= 90 THEN 'Recent'
            WHEN DATE '2026-07-01' - CAST(t.last_order_date AS DATE) <= 180 THEN 'Lapsed'
            ELSE 'Dormant' END AS recency_segment,
       CASE WHEN t.rev IS NULL OR t.rev = 0 THEN 'No Value' WHEN t.rev < 100 THEN 'Low Value'
            WHEN t.rev < 500 THEN 'Medium Value' WHEN t.rev < 2000 THEN 'High Value'
            ELSE 'Premium' END AS value_segment
FROM cust c LEFT JOIN t ON c.customer_id = t.customer_id"""

MART_PRODUCT_PERFORMANCE_SQL = f"""
WITH {FACT_CTE},
kept AS (SELECT * FROM fact WHERE order_status NOT IN ('cancelled', 'returned')),
t AS (
  SELECT product_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(gross_amount) AS rev,
         sum(cost_amount) AS cost, sum(profit_amount) AS profit, sum(discount) AS disc,
         min(order_date) AS first_sale_date, max(order_date) AS last_sale_date
  FROM kept GROUP BY product_id),
base AS (
  SELECT p.product_id, p.sku, p.name AS product_name, p.category_id, p.category_name, p.price, p.cost,
         CASE WHEN p.price < 25 THEN 'Budget' WHEN p.price < 100 THEN 'Mid-Range' WHEN p.price < 500 THEN 'Premium'
              ELSE 'Luxury' END AS price_tier,
         p.stock_quantity,
         CASE WHEN p.stock_quantity = 0 THEN 'Out of Stock' WHEN p.stock_quantity < 20 THEN 'Low Stock'
              WHEN p.stock_quantity < 100 THEN 'Normal' ELSE 'Well Stocked' END AS stock_status,
         p.is_active,
         CAST(coalesce(t.orders, 0) AS BIGINT) AS total_orders,
         CAST(coalesce(t.units, 0) AS BIGINT) AS total_units_sold,
         CAST(coalesce(t.rev, 0) AS DECIMAL(18,2)) AS total_revenue,
         CAST(coalesce(t.cost, 0) AS DECIMAL(18,2)) AS total_cost,
         CAST(coalesce(t.profit, 0) AS DECIMAL(18,2)) AS total_profit,
         CAST(coalesce(t.disc, 0) AS DECIMAL(18,2)) AS total_discounts,
         {money_ratio("coalesce(t.rev, 0)", "t.units")} AS avg_selling_price,
         {percent_ratio("coalesce(t.profit, 0)", "t.rev")} AS profit_margin_pct,
         t.first_sale_date, t.last_sale_date
  FROM (SELECT DISTINCT * FROM products) p LEFT JOIN t ON p.product_id = t.product_id)
SELECT *,
  CAST(rank() OVER (PARTITION BY category_name ORDER BY total_revenue DESC) AS BIGINT) AS revenue_rank_in_category,
  CAST(rank() OVER (PARTITION BY category_name ORDER BY total_units_sold DESC) AS BIGINT) AS units_rank_in_category,
  CAST(rank() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS overall_revenue_rank,
  CAST(rank() OVER (ORDER BY total_units_sold DESC) AS BIGINT) AS overall_units_rank
FROM base"""
