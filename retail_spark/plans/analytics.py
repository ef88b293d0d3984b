"""Sales and customer analytics over the fact and the order extract.

Each report aggregates to one row per order (or per customer and day) before
its own grain, so the shuffles carry pre-aggregated rows and a hot customer or
product is combined map-side. Windows are only used over bounded partitions:
versions of one order, days of one calendar year, months of one cohort, or the
days of one customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.functions.money import amount, ratio, zero_amount
from retail_spark.operators.ranking import competition_rank
from retail_spark.operators.versions import distinct_by_key
from retail_spark.plans.marts import customer_lifetime, kept_sales
from retail_spark.plans.sqltext import (
    CURRENT_ORDERS_CTE, FACT_CTE, count_percent, money_ratio, percent_ratio,
)
from retail_spark.plans.staging import current_orders
from retail_spark.plans.warehouse import (
    CALENDAR_END, CALENDAR_START, DEFAULT_AS_OF, calendar, customer_dimension, fact_from_raw,
)
from retail_spark.session import checkpoint_root
from retail_spark.sources.raw import Raw

_WS = r"(?U)^\s+|\s+$"


def _in_calendar(c: str = "date_key"):
    return F.col(c).between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))


def status_transitions(orders: DataFrame) -> DataFrame:
    """Status changes between consecutive versions of each order: (from_status, to_status, transitions).

    Versions are compared within one order and month, then the last of a month
    with the first of the order's next month with versions, so no window holds
    all versions of an order.
    """
    versions = (distinct_by_key(orders.select("order_id", "updated_at", "status"), ["order_id", "updated_at"])
                .filter(F.col("updated_at").isNotNull())
                .withColumn("_month", F.trunc(F.to_date("updated_at"), "month")))
    in_month = Window.partitionBy("order_id", "_month").orderBy("updated_at")
    within = versions.select(F.lag("status").over(in_month).alias("from_status"), F.col("status").alias("to_status"),
                             F.lag("updated_at").over(in_month).isNotNull().alias("_follows"))
    months = versions.groupBy("order_id", "_month").agg(F.min_by("status", "updated_at").alias("to_status"),
                                                        F.max_by("status", "updated_at").alias("_last"))
    in_order = Window.partitionBy("order_id").orderBy("_month")
    across = months.select(F.lag("_last").over(in_order).alias("from_status"), "to_status",
                           F.lag("_month").over(in_order).isNotNull().alias("_follows"))
    return (within.unionByName(across)
            .filter(F.col("_follows") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
            .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions")))


def late_arrivals(orders: DataFrame, threshold_hours: int = 120) -> DataFrame:
    """Orders first seen in the extract more than ``threshold_hours`` after they were placed."""
    per_order = orders.groupBy("order_id").agg(
        F.max_by("order_date", "updated_at").alias("order_date"), F.min("updated_at").alias("first_seen"))
    hours = (F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("first_seen")) / F.lit(3_600_000_000)) \
        .cast("long")
    return (per_order.filter(F.col("order_date").isNotNull()).withColumn("lateness_hours", hours)
            .filter(F.col("lateness_hours") > threshold_hours))


def category_month_sales(fact: DataFrame) -> DataFrame:
    """Kept sales per (year_month, category_name): orders, units and revenue."""
    per_order = (kept_sales(fact).withColumn("year_month", F.date_format("date_key", "yyyy-MM"))
                 .groupBy("year_month", "category_name", "order_id")
                 .agg(F.sum("quantity").alias("u"), F.sum("gross_amount").alias("r")))
    return per_order.groupBy("year_month", "category_name").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("u").cast("long").alias("total_units"),
        amount(F.sum("r")).alias("revenue"))


def _daily_totals(fact: DataFrame) -> DataFrame:
    per_order = fact.groupBy("date_key", "order_id").agg(
        F.sum("gross_amount").alias("g"), F.sum("profit_amount").alias("p"))
    return per_order.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("g").alias("g"), F.sum("p").alias("p"))


def calendar_filled_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Every calendar day with orders, revenue, profit and average order value (zeros on days without sales)."""
    daily = _daily_totals(fact.filter(_in_calendar()))
    j = dates.select("date_key").join(daily, "date_key", "left")
    return j.select(
        "date_key", F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("total_orders"),
        zero_amount("g").alias("gross_revenue"), zero_amount("p").alias("gross_profit"),
        ratio("g", "orders").alias("avg_order_value"))


def rolling_7d(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue and distinct orders over each calendar day and the six days before it.

    An order belongs to exactly one day, so distinct orders over a span are the
    sum of the daily counts. The calendar is a fixed span of days, so the
    ordered window covers a bounded number of rows.
    """
    filled = calendar_filled_sales(fact, dates)
    w = Window.orderBy("date_key").rowsBetween(-6, 0)
    return filled.select("date_key", amount(F.sum("gross_revenue").over(w)).alias("revenue_7d"),
                         F.sum("total_orders").over(w).cast("long").alias("orders_7d"))


def running_ytd(fact: DataFrame) -> DataFrame:
    """Revenue per day with sales and its running total within the calendar year."""
    daily = fact.groupBy("date_key").agg(F.sum("gross_amount").alias("g"))
    w = (Window.partitionBy(F.year("date_key")).orderBy("date_key")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("date_key", amount(F.col("g")).alias("gross_revenue"),
                        amount(F.sum("g").over(w)).alias("ytd_revenue"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Monthly activity of customers grouped by the month of their first kept purchase."""
    active = (kept_sales(fact).filter(F.col("customer_id").isNotNull() & _in_calendar())
              .select("customer_id", F.trunc("date_key", "month").alias("month")).distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    j = active.join(first, "customer_id")
    months = F.months_between("month", "cohort").cast("int")
    counts = j.groupBy("cohort", months.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, "cohort")
    pct = F.round(F.try_divide(F.col("active_customers").cast("decimal(20,0)") * 100,
                               F.col("cohort_size").cast("decimal(20,0)")), 2).cast("decimal(18,2)")
    return out.select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since",
                      F.col("cohort_size").cast("long").alias("cohort_size"),
                      F.col("active_customers").cast("long").alias("active_customers"), pct.alias("retention_pct"))


def order_gaps(fact: DataFrame) -> DataFrame:
    """Average and longest gap in days between consecutive kept orders of each repeat customer.

    Orders without a date are not counted.

    Gaps are found in two bounded steps: consecutive orders within one
    customer-day, then between the last order of a day and the first of the
    customer's next day with orders. No window holds all orders of a customer.
    """
    orders = (kept_sales(fact).filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", "order_id", "order_date").distinct()
              .withColumn("_day", F.to_date("order_date")))
    secs = F.unix_micros(F.col("order_date").cast("timestamp")) / F.lit(1_000_000)
    w_day = Window.partitionBy("customer_id", "_day").orderBy("order_date")
    within = orders.withColumn("_s", secs).withColumn("_gap", F.col("_s") - F.lag("_s").over(w_day))
    per_day = within.groupBy("customer_id", "_day").agg(
        F.count(F.lit(1)).alias("n"), F.min("_s").alias("lo"), F.max("_s").alias("hi"), F.max("_gap").alias("g"))
    w_cust = Window.partitionBy("customer_id").orderBy("_day")
    per_day = per_day.withColumn("_cross", F.col("lo") - F.lag("hi").over(w_cust))
    per_cust = per_day.groupBy("customer_id").agg(
        F.sum("n").alias("orders"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.greatest(F.max("g"), F.max("_cross")).alias("mx"))
    return (per_cust.filter(F.col("orders") >= 2).select(
        "customer_id", F.col("orders").cast("long").alias("orders"),
        ((F.col("hi") - F.col("lo")) / (F.col("orders") - 1) / 86400.0).alias("avg_gap_days"),
        (F.col("mx") / 86400.0).alias("max_gap_days")))


def top_products(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Products ranked at most ``k`` by kept revenue within their category (ties included)."""
    revenue = kept_sales(fact).groupBy("product_id").agg(F.sum("gross_amount").alias("r"))
    prods = distinct_by_key(products, "product_id").select("product_id", "category_name")
    totals = prods.join(revenue, "product_id", "left").select(
        "category_name", "product_id", zero_amount("r").alias("total_revenue"))
    ranked = competition_rank(totals, "total_revenue", "revenue_rank_in_category", group="category_name")
    return ranked.filter(F.col("revenue_rank_in_category") <= k).select(
        "category_name", "product_id", "total_revenue", "revenue_rank_in_category")


def category_return_rates(fact: DataFrame) -> DataFrame:
    """Per category: orders, returned and cancelled orders and the return rate."""
    per_order = fact.select("category_name", "order_id", "order_status").distinct()
    agg = per_order.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(F.col("order_status") == "returned", 1)).alias("returned_orders"),
        F.count(F.when(F.col("order_status") == "cancelled", 1)).alias("cancelled_orders"))
    pct = F.round(F.try_divide(F.col("returned_orders").cast("decimal(20,0)") * 100,
                               F.when(F.col("total_orders") != 0, F.col("total_orders").cast("decimal(20,0)"))),
                  2).cast("decimal(18,2)")
    return agg.select("category_name", F.col("total_orders").cast("long"), F.col("returned_orders").cast("long"),
                      F.col("cancelled_orders").cast("long"), pct.alias("return_rate_pct"))


def payment_mix(orders: DataFrame, start: dt.date = dt.date(2023, 1, 1), end: dt.date = dt.date(2026, 6, 30)):
    """Per month and payment method: orders, order value and share of the month's orders."""
    cur = current_orders(orders).filter(
        (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end + dt.timedelta(days=1))))
    agg = cur.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"), "payment_method").agg(
        F.count(F.lit(1)).alias("orders"), amount(F.sum("total")).alias("order_total"))
    month_total = F.sum("orders").over(Window.partitionBy("year_month"))
    share = F.round(F.try_divide(F.col("orders").cast("decimal(20,0)") * 100, month_total.cast("decimal(20,0)")),
                    2).cast("decimal(18,2)")
    return agg.select("year_month", "payment_method", F.col("orders").cast("long"), "order_total",
                      share.alias("share_pct"))


def state_revenue(fact: DataFrame) -> DataFrame:
    """Kept revenue per normalised shipping state (surrounding blanks removed, upper-cased)."""
    key = F.upper(F.regexp_replace("shipping_state", _WS, ""))
    per_order = (kept_sales(fact).withColumn("state_key", key)
                 .groupBy("state_key", "order_id").agg(F.sum("gross_amount").alias("r")))
    return per_order.groupBy("state_key").agg(F.count(F.lit(1)).alias("total_orders"),
                                              amount(F.sum("r")).alias("revenue"))


def restated_revenue(orders: DataFrame) -> DataFrame:
    """Revenue by order month and by the month in which it was booked or later revised.

    Every version of an order is worth its subtotal, or nothing once cancelled,
    returned or without status. The first version books the order; each later
    one revises it by the difference from the version before.
    """
    versions = Window.partitionBy("order_id").orderBy("updated_at")
    worth = F.when(F.col("status").isNull() | F.col("status").isin("cancelled", "returned"), 0).otherwise(
        F.coalesce("subtotal", F.lit(0))).cast("decimal(18,2)")
    whole_order = versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    changes = (distinct_by_key(orders.select("order_id", "order_date", "status", "subtotal", "updated_at"),
                               ["order_id", "updated_at"]).withColumn("worth", worth)
               .select("order_id", F.date_format(F.last("order_date").over(whole_order), "yyyy-MM").alias("order_month"),
                       F.date_format("updated_at", "yyyy-MM").alias("booked_month"), "worth",
                       F.lag("worth").over(versions).alias("before")))
    first, change = F.col("before").isNull(), F.col("worth") - F.col("before")
    # One row for each order and month first, so that revised orders can simply be counted.
    per_order = changes.groupBy("order_id", "order_month", "booked_month").agg(
        F.count_if(first).alias("new"), F.sum(F.when(first, F.col("worth"))).alias("new_worth"),
        F.max(F.coalesce(change != 0, F.lit(False)).cast("int")).alias("revised"), F.sum(change).alias("change"))
    return per_order.groupBy("order_month", "booked_month").agg(
        F.sum("new").alias("new_orders"), zero_amount(F.sum("new_worth")).alias("new_revenue"),
        F.sum("revised").alias("revised_orders"), zero_amount(F.sum("change")).alias("revised_revenue"))


def revenue_deciles(lifetime: DataFrame) -> DataFrame:
    """Buyers in ten equal-sized groups by lifetime revenue, with each group's revenue share."""
    # Counted and then ranked: stored once, so that the mart runs once.
    checkpoint_root(lifetime.sparkSession)
    buyers = lifetime.filter(F.col("total_orders") > 0).select("customer_id", "lifetime_revenue").checkpoint()
    n = buyers.count()
    if n == 0:
        return buyers.sparkSession.createDataFrame(
            [], "decile int, customers long, revenue decimal(18,2), revenue_share_pct decimal(18,2)")
    ranked = competition_rank(buyers, "lifetime_revenue", "_pos", then=("customer_id",))
    decile = F.ceil(F.col("_pos") * 10 / F.lit(n)).cast("int")
    per = ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lifetime_revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    share = F.round(F.try_divide(F.col("revenue").cast("decimal(20,2)") * 100,
                                 F.when(total != 0, total.cast("decimal(20,2)"))), 2).cast("decimal(18,2)")
    return per.select("decile", F.col("customers").cast("long"), amount(F.col("revenue")).alias("revenue"),
                      share.alias("revenue_share_pct"))


def stock_cover(fact: DataFrame, products: DataFrame, as_of: dt.datetime = dt.datetime(2026, 7, 1),
                days: int = 28) -> DataFrame:
    """Days of stock left for each active product at its selling rate over the last ``days`` days."""
    start = as_of - dt.timedelta(days=days)
    recent = (kept_sales(fact).filter((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(as_of)))
              .groupBy("product_id").agg(F.sum("quantity").alias("u")))
    active = distinct_by_key(products, "product_id").filter(F.col("is_active")).select("product_id", "stock_quantity")
    j = active.join(recent, "product_id", "left").withColumn("units_28d", F.coalesce(F.col("u"), F.lit(0)).cast("long"))
    cover = F.when((F.col("units_28d") != 0) & F.col("stock_quantity").isNotNull(),
                   F.col("stock_quantity").cast("double") * days / F.col("units_28d"))
    return j.select("product_id", "stock_quantity", "units_28d", cover.alias("days_of_cover"))


def revenue_bridge(orders: DataFrame, items: DataFrame, start: dt.date = dt.date(2023, 1, 1),
                   end: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Monthly list revenue, line discounts, net revenue, shipping and tax of completed and shipped orders."""
    cur = current_orders(orders).filter(
        F.col("status").isin("completed", "shipped")
        & (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end + dt.timedelta(days=1))))
    # Repeats are dropped on (order, line), spreading a huge order, and sums are pre-aggregated per task.
    lines = items.dropDuplicates(["order_id", "order_item_id"])
    per_order = lines.groupBy("order_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("lr"),
        F.sum(F.col("discount") * F.col("quantity")).alias("ld"), F.sum("line_total").alias("nr"))
    j = cur.select("order_id", "order_date", "shipping", "tax").join(per_order, "order_id", "left")
    return j.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        zero_amount(F.sum("lr")).alias("list_revenue"), zero_amount(F.sum("ld")).alias("line_discounts"),
        zero_amount(F.sum("nr")).alias("net_revenue"), zero_amount(F.sum("shipping")).alias("shipping"),
        zero_amount(F.sum("tax")).alias("tax"), F.count(F.lit(1)).alias("orders"))


# Jobs over a folder of raw extracts.

def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes between consecutive versions of the same order."""
    return status_transitions(Raw(spark, data_dir).order_headers)


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that reached the extract more than five days after they were placed."""
    return late_arrivals(Raw(spark, data_dir).order_headers)


def sales_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly kept sales per product category."""
    return category_month_sales(fact_from_raw(Raw(spark, data_dir), product_extra=("category_name",)))


def sales_daily_calendar_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales on every calendar day, zeros where there were none."""
    return calendar_filled_sales(fact_from_raw(Raw(spark, data_dir)), calendar(spark))


def revenue_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling revenue and order count for every calendar day."""
    return rolling_7d(fact_from_raw(Raw(spark, data_dir)), calendar(spark))


def revenue_running_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date revenue on each day with sales."""
    return running_ytd(fact_from_raw(Raw(spark, data_dir)))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of first-purchase cohorts."""
    return cohort_retention(fact_from_raw(Raw(spark, data_dir)))


def days_between_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and longest interval between consecutive orders of repeat customers."""
    return order_gaps(fact_from_raw(Raw(spark, data_dir)))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five products by kept revenue in each category, ties included."""
    raw = Raw(spark, data_dir)
    return top_products(fact_from_raw(raw), raw.products)


def return_rates_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders returned or cancelled per product category."""
    return category_return_rates(fact_from_raw(Raw(spark, data_dir), product_extra=("category_name",)))


def payment_method_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mix of payment methods by order count and value."""
    return payment_mix(Raw(spark, data_dir).order_headers)


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept revenue per normalised shipping state."""
    return state_revenue(fact_from_raw(Raw(spark, data_dir), order_extra=("shipping_state",)))


def customer_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue concentration across ten equal groups of buyers."""
    raw = Raw(spark, data_dir)
    return revenue_deciles(customer_lifetime(customer_dimension(raw.customers), fact_from_raw(raw), DEFAULT_AS_OF))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's revenue changed after it was first booked."""
    return restated_revenue(Raw(spark, data_dir).order_headers)


def days_of_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of stock left at the last 28 days' selling rate for each active product."""
    raw = Raw(spark, data_dir)
    return stock_cover(fact_from_raw(raw), raw.products)


def revenue_bridge_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bridge from list revenue through discounts to net revenue, with shipping and tax."""
    raw = Raw(spark, data_dir)
    return revenue_bridge(raw.order_headers, raw.order_items)


REVENUE_RESTATEMENTS_SQL = """
WITH v AS (SELECT DISTINCT order_id, order_date, updated_at,
                  CASE WHEN status IS NULL OR status IN ('cancelled', 'returned') THEN 0 ELSE coalesce(subtotal, 0) END AS w
           FROM order_headers),
c AS (SELECT order_id, strftime(last_value(order_date) OVER (PARTITION BY order_id ORDER BY updated_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), '%Y-%m') AS order_month,
             strftime(updated_at, '%Y-%m') AS booked_month, w,
             lag(w) OVER (PARTITION BY order_id ORDER BY updated_at) AS b FROM v)
SELECT order_month, booked_month, count(*) FILTER (WHERE b IS NULL) AS new_orders,
       CAST(coalesce(sum(w) FILTER (WHERE b IS NULL), 0) AS DECIMAL(18,2)) AS new_revenue,
       count(DISTINCT order_id) FILTER (WHERE w <> b) AS revised_orders,
       CAST(coalesce(sum(w - b), 0) AS DECIMAL(18,2)) AS revised_revenue
FROM c GROUP BY order_month, booked_month"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT order_id, updated_at, status FROM order_headers),
p AS (SELECT lag(status) OVER w AS from_status, status AS to_status, lag(updated_at) OVER w AS prev
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY updated_at))
SELECT from_status, to_status, count(*) AS transitions FROM p
WHERE prev IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY ALL"""

LATE_ORDER_ARRIVALS_SQL = """
WITH g AS (SELECT order_id, arg_max(order_date, updated_at) AS order_date, min(updated_at) AS first_seen
           FROM order_headers GROUP BY order_id)
SELECT order_id, order_date, first_seen,
       CAST(trunc(epoch_us(first_seen - order_date) / 3600000000) AS BIGINT) AS lateness_hours
FROM g WHERE order_date IS NOT NULL AND trunc(epoch_us(first_seen - order_date) / 3600000000) > 120"""

_FACT_WITH_CATEGORY = FACT_CTE.replace("o.order_date, o.created_at\n", "o.order_date, o.created_at, p.category_name, o.shipping_state\n")

SALES_BY_CATEGORY_MONTH_SQL = f"""
WITH {_FACT_WITH_CATEGORY}
SELECT strftime(date_key, '%Y-%m') AS year_month, category_name, count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units, CAST(sum(gross_amount) AS DECIMAL(18,2)) AS revenue
FROM fact WHERE order_status NOT IN ('cancelled', 'returned') GROUP BY ALL"""

_DAILY = f"""WITH {FACT_CTE},
cal AS (SELECT CAST(d AS DATE) AS date_key FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT date_key, count(DISTINCT order_id) AS o, sum(gross_amount) AS g, sum(profit_amount) AS p
          FROM fact GROUP BY date_key)"""

SALES_DAILY_CALENDAR_FILLED_SQL = f"""
{_DAILY}
SELECT cal.date_key, CAST(coalesce(o, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(g, 0) AS DECIMAL(18,2)) AS gross_revenue, CAST(coalesce(p, 0) AS DECIMAL(18,2)) AS gross_profit,
       {money_ratio("g", "o")} AS avg_order_value
FROM cal LEFT JOIN daily ON cal.date_key = daily.date_key"""

REVENUE_ROLLING_7D_SQL = f"""
{_DAILY}
SELECT c.date_key, CAST(coalesce(sum(d.g), 0) AS DECIMAL(18,2)) AS revenue_7d,
       CAST(coalesce(sum(d.o), 0) AS BIGINT) AS orders_7d
FROM cal c LEFT JOIN daily d ON d.date_key BETWEEN c.date_key - 6 AND c.date_key
GROUP BY c.date_key"""

REVENUE_RUNNING_YTD_SQL = f"""
WITH {FACT_CTE},
daily AS (SELECT date_key, sum(gross_amount) AS g FROM fact GROUP BY date_key)
SELECT date_key, CAST(g AS DECIMAL(18,2)) AS gross_revenue,
       CAST(sum(g) OVER (PARTITION BY year(date_key) ORDER BY date_key) AS DECIMAL(18,2)) AS ytd_revenue
FROM daily"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {FACT_CTE},
a AS (SELECT DISTINCT customer_id, date_trunc('month', date_key) AS m FROM fact
      WHERE order_status NOT IN ('cancelled', 'returned') AND customer_id IS NOT NULL
        AND date_key BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'),
f AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort),
c AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, a.m) AS INTEGER) AS months_since, count(*) AS act
      FROM a JOIN f USING (customer_id) GROUP BY ALL)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, months_since, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(act AS BIGINT) AS active_customers, {count_percent("act", "cohort_size")} AS retention_pct
FROM c JOIN s USING (cohort)"""

DAYS_BETWEEN_ORDERS_SQL = f"""
WITH {FACT_CTE},
o AS (SELECT DISTINCT customer_id, order_id, order_date FROM fact
      WHERE order_status NOT IN ('cancelled', 'returned') AND customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_id, epoch_us(order_date) / 1e6
             - lag(epoch_us(order_date) / 1e6) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap,
             order_date FROM o)
SELECT customer_id, count(*) AS orders,
       (epoch_us(max(order_date)) - epoch_us(min(order_date))) / 1e6 / (count(*) - 1) / 86400.0 AS avg_gap_days,
       max(gap) / 86400.0 AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH {FACT_CTE},
r AS (SELECT product_id, sum(gross_amount) AS rev FROM fact WHERE order_status NOT IN ('cancelled', 'returned')
      GROUP BY product_id),
t AS (SELECT p.category_name, p.product_id, CAST(coalesce(r.rev, 0) AS DECIMAL(18,2)) AS total_revenue
      FROM (SELECT DISTINCT * FROM products) p LEFT JOIN r USING (product_id)),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY category_name ORDER BY total_revenue DESC) AS BIGINT)
               AS revenue_rank_in_category FROM t)
SELECT * FROM k WHERE revenue_rank_in_category <= 5"""

RETURN_RATES_BY_CATEGORY_SQL = f"""
WITH {_FACT_WITH_CATEGORY},
g AS (SELECT category_name, count(DISTINCT order_id) AS t,
             count(DISTINCT CASE WHEN order_status = 'returned' THEN order_id END) AS r,
             count(DISTINCT CASE WHEN order_status = 'cancelled' THEN order_id END) AS c
      FROM fact GROUP BY category_name)
SELECT category_name, CAST(t AS BIGINT) AS total_orders, CAST(r AS BIGINT) AS returned_orders,
       CAST(c AS BIGINT) AS cancelled_orders, {count_percent("r", "t")} AS return_rate_pct
FROM g"""

PAYMENT_METHOD_MIX_MONTHLY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
g AS (SELECT strftime(order_date, '%Y-%m') AS year_month, payment_method, count(*) AS n, sum(total) AS tot
      FROM current_o WHERE order_date >= TIMESTAMP '2023-01-01' AND order_date < TIMESTAMP '2026-07-01' GROUP BY ALL)
SELECT year_month, payment_method, CAST(n AS BIGINT) AS orders, CAST(tot AS DECIMAL(18,2)) AS order_total,
       {count_percent("n", "sum(n) OVER (PARTITION BY year_month)")} AS share_pct
FROM g"""

REVENUE_BY_STATE_SQL = f"""
WITH {_FACT_WITH_CATEGORY}
SELECT upper(trim(shipping_state)) AS state_key, count(DISTINCT order_id) AS total_orders,
       CAST(sum(gross_amount) AS DECIMAL(18,2)) AS revenue
FROM fact WHERE order_status NOT IN ('cancelled', 'returned') GROUP BY ALL"""

DAYS_OF_STOCK_COVER_SQL = f"""
WITH {FACT_CTE},
u AS (SELECT product_id, sum(quantity) AS u FROM fact WHERE order_status NOT IN ('cancelled', 'returned')
      AND order_date >= TIMESTAMP '2026-06-03' AND order_date < TIMESTAMP '2026-07-01' GROUP BY product_id)
SELECT p.product_id, p.stock_quantity, CAST(coalesce(u.u, 0) AS BIGINT) AS units_28d,
       CASE WHEN coalesce(u.u, 0) <> 0 AND p.stock_quantity IS NOT NULL
            THEN p.stock_quantity * 28.0 / u.u END AS days_of_cover
FROM (SELECT DISTINCT * FROM products) p LEFT JOIN u USING (product_id) WHERE p.is_active"""

REVENUE_BRIDGE_MONTHLY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (SELECT * FROM current_o WHERE status IN ('completed', 'shipped')
      AND order_date >= TIMESTAMP '2023-01-01' AND order_date < TIMESTAMP '2026-07-01'),
l AS (SELECT order_id, sum(unit_price * quantity) AS lr, sum(discount * quantity) AS ld, sum(line_total) AS nr
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT strftime(o.order_date, '%Y-%m') AS year_month, CAST(coalesce(sum(lr), 0) AS DECIMAL(18,2)) AS list_revenue,
       CAST(coalesce(sum(ld), 0) AS DECIMAL(18,2)) AS line_discounts,
       CAST(coalesce(sum(nr), 0) AS DECIMAL(18,2)) AS net_revenue,
       CAST(coalesce(sum(shipping), 0) AS DECIMAL(18,2)) AS shipping, CAST(coalesce(sum(tax), 0) AS DECIMAL(18,2)) AS tax,
       count(*) AS orders
FROM o LEFT JOIN l USING (order_id) GROUP BY ALL"""

CUSTOMER_REVENUE_DECILES_SQL = f"""
WITH {FACT_CTE},
t AS (SELECT customer_id, sum(gross_amount) AS rev FROM fact WHERE order_status NOT IN ('cancelled', 'returned')
      GROUP BY customer_id),
b AS (SELECT c.customer_id, CAST(t.rev AS DECIMAL(18,2)) AS rev FROM (SELECT DISTINCT customer_id FROM customers) c
      JOIN t USING (customer_id)),
p AS (SELECT rev, row_number() OVER (ORDER BY rev DESC, customer_id) AS pos, count(*) OVER () AS n FROM b),
d AS (SELECT CAST(ceil(10.0 * pos / n) AS INTEGER) AS decile, count(*) AS customers, sum(rev) AS revenue
      FROM p GROUP BY 1)
SELECT decile, CAST(customers AS BIGINT) AS customers, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       {percent_ratio("revenue", "sum(revenue) OVER ()")} AS revenue_share_pct
FROM d"""
