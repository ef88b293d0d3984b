"""Daily extract for the finance system: what customers were charged against the revenue that the warehouse reports.

Orders carry the amounts that were charged, and the sales fact carries what their lines
add up to. The two part where an order's stored subtotal is stale, and where a line names
no known product and so is missing from the fact. The extract shows both for every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.functions.money import amount, zero_amount
from retail_spark.operators.joins import broadcast_if_small, rows_upper_bound
from retail_spark.operators.versions import distinct_by_key
from retail_spark.plans.sqltext import FACT_CTE
from retail_spark.plans.staging import current_orders
from retail_spark.session import fresh_warehouse_path
from retail_spark.sources.csv_io import read_typed, write_csv
from retail_spark.sources.raw import Raw

CHARGES = ("subtotal", "shipping", "tax", "total")


def daily_charges(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Charged, booked and unbooked amounts of each day with an order; orders without a date form one row.

    Orders of every status count, in their latest version. ``difference`` is the part of the
    charged subtotals that no line explains; it is negative where lines exceed them.
    """
    known = distinct_by_key(products, "product_id").select("product_id", F.lit(True).alias("known"))
    lines = (items.dropDuplicates(["order_id", "order_item_id"])
             .join(broadcast_if_small(known, rows_upper_bound(products)), "product_id", "left"))
    # One row for each order, so that an order with very many lines is added up before the join.
    sums = lines.groupBy("order_id").agg(F.sum(F.when(F.col("known"), F.col("line_total"))).alias("booked"),
                                         F.sum(F.when(F.col("known").isNull(), F.col("line_total"))).alias("unbooked"))
    days = (current_orders(orders).select("order_id", F.to_date("order_date").alias("date_key"), *CHARGES)
            .join(sums, "order_id", "left").groupBy("date_key").agg(
                F.count(F.lit(1)).alias("orders"),
                *[zero_amount(F.sum(c)).alias(f"charged_{c}") for c in CHARGES],
                zero_amount(F.sum("booked")).alias("booked_revenue"),
                zero_amount(F.sum("unbooked")).alias("unbooked_revenue")))
    return days.withColumn(
        "difference", amount(F.col("charged_subtotal") - F.col("booked_revenue") - F.col("unbooked_revenue")))


def write_extract(days: DataFrame, path: str) -> DataFrame:
    """Write the days in order as one headed CSV file in a new folder, and return what the file holds.

    There is one row for each day, so the file stays small however many orders there are.
    """
    write_csv(days.repartition(1).sortWithinPartitions(F.col("date_key").asc_nulls_last()), path)
    return read_typed(days.sparkSession, path, days.schema)


def finance_revenue_extract(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the finance extract of a folder of raw extracts, by default below the warehouse folder."""
    raw = Raw(spark, data_dir)
    return write_extract(daily_charges(raw.order_items, raw.order_headers, raw.products),
                         out_path or fresh_warehouse_path(spark, "finance_revenue"))


FINANCE_REVENUE_EXTRACT_SQL = f"""
WITH {FACT_CTE},
booked AS (SELECT date_key, sum(gross_amount) AS revenue FROM fact GROUP BY date_key),
unbooked AS (
  SELECT CAST(o.order_date AS DATE) AS date_key, sum(l.line_total) AS revenue
  FROM lines l JOIN current_o o ON l.order_id = o.order_id
  WHERE NOT EXISTS (SELECT 1 FROM prods p WHERE p.product_id = l.product_id)
  GROUP BY 1),
charged AS (
  SELECT CAST(order_date AS DATE) AS date_key, count(*) AS orders, coalesce(sum(subtotal), 0) AS subtotal,
         coalesce(sum(shipping), 0) AS shipping, coalesce(sum(tax), 0) AS tax, coalesce(sum(total), 0) AS total
  FROM current_o GROUP BY 1)
SELECT c.date_key, c.orders, CAST(c.subtotal AS DECIMAL(18,2)) AS charged_subtotal,
       CAST(c.shipping AS DECIMAL(18,2)) AS charged_shipping, CAST(c.tax AS DECIMAL(18,2)) AS charged_tax,
       CAST(c.total AS DECIMAL(18,2)) AS charged_total, CAST(coalesce(b.revenue, 0) AS DECIMAL(18,2)) AS booked_revenue,
       CAST(coalesce(u.revenue, 0) AS DECIMAL(18,2)) AS unbooked_revenue,
       CAST(c.subtotal - coalesce(b.revenue, 0) - coalesce(u.revenue, 0) AS DECIMAL(18,2)) AS difference
FROM charged c LEFT JOIN booked b ON b.date_key IS NOT DISTINCT FROM c.date_key
LEFT JOIN unbooked u ON u.date_key IS NOT DISTINCT FROM c.date_key"""
