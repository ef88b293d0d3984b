"""The daily warehouse run: newly arrived order versions applied to the stored fact and its marts.

The store keeps the current version of every order in slices of neighbouring order ids, so a
run reads only the slices of the orders that arrived. The stored version tells the month in
which an order's fact rows lie, and only months that lose rows are written anew. What
changed in the fact then moves the marts: touched days are counted again, and
customers and products get the difference added to their stored totals.

All tables switch at once when the run commits. Versions that are not newer than the
stored ones are ignored, so applying a batch again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_spark.functions.money import amount
from retail_spark.operators.joins import broadcast_if_small
from retail_spark.plans.incremental import FACT_SCHEMA, fact_of_orders, order_month, side_by_side
from retail_spark.plans.marts import customer_value, daily_sales, kept_sales, product_value, sale_totals
from retail_spark.plans.staging import current_orders
from retail_spark.plans.warehouse import DEFAULT_AS_OF, calendar, customer_dimension, product_dimension, sales_fact
from retail_spark.session import checkpoint_root
from retail_spark.sources.raw import ORDER_HEADERS
from retail_spark.sources.sliced import SlicedTables, slices_of

ORDERS, FACT, DAILY = "current_orders", "fact_sales", "mart_sales_daily"
CUSTOMERS, PRODUCTS = "mart_customer_lifetime", "mart_product_performance"
TOTALS = {"customer_id": "customer_totals", "product_id": "product_totals"}
ORDER_SCHEMA = StructType([ORDER_HEADERS[c] for c in (
    "order_id", "customer_id", "order_date", "status", "payment_method", "created_at", "updated_at")])
ORDERS_PER_SLICE = 5_000_000
SUMS = ("orders", "units", "rev", "cst", "profit", "disc")
RANKS = ("revenue_rank_in_category", "units_rank_in_category", "overall_revenue_rank", "overall_units_rank")
REPORT = """table_name string, key_value string, action string, revenue_before decimal(18,2),
    revenue_after decimal(18,2)"""


def order_slice() -> Column:
    return F.floor(F.col("order_id") / ORDERS_PER_SLICE).cast("string")


def build(spark: SparkSession, base: str, orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame,
          as_of: dt.date = DEFAULT_AS_OF) -> None:
    """Build every table of the store from all order versions."""
    tables = SlicedTables(spark, base)
    tables.parts = []
    tables.add(ORDERS, current_orders(orders).select(*ORDER_SCHEMA.names), order_slice())
    tables.add(FACT, sales_fact(items, tables.read(ORDERS, ORDER_SCHEMA), products), order_month())
    fact = tables.read(FACT, FACT_SCHEMA)
    tables.replace(DAILY, daily_sales(fact, calendar(spark)))
    totals = {key: tables.replace(name, sale_totals(fact, key)) for key, name in TOTALS.items()}
    tables.replace(CUSTOMERS, customer_value(customer_dimension(customers, as_of), totals["customer_id"], as_of))
    tables.replace(PRODUCTS, product_value(product_dimension(products), totals["product_id"]))
    tables.commit()


def fresh_orders(tables: SlicedTables, arrived: DataFrame) -> DataFrame:
    """The latest arrived version of each order that is newer than the stored one, with the stored ``known_date``.

    ``known_at`` is NULL for orders that are not stored. Only the slices of the arrived orders are read.
    """
    batch = current_orders(arrived).select(*ORDER_SCHEMA.names).checkpoint()
    ids = broadcast_if_small(batch.select("order_id"), batch.count())
    known = (tables.read(ORDERS, ORDER_SCHEMA, slices_of(batch, order_slice())).join(ids, "order_id", "left_semi")
             .select("order_id", F.col("order_date").alias("known_date"), F.col("updated_at").alias("known_at")))
    return (batch.join(known, "order_id", "left")
            .filter(F.col("known_at").isNull() | (F.col("updated_at") > F.col("known_at"))).checkpoint())


def revised_totals(stored: DataFrame, key: str, before: DataFrame, after: DataFrame, fact: DataFrame) -> DataFrame:
    """``sale_totals`` of ``fact`` from the stored ones and the fact rows of changed orders ``before`` and ``after``.

    First and last order times follow from the totals, too, unless the order that held one left and no
    other took its place. Those alone are looked up in ``fact``.
    """
    none = F.lit(None).cast("timestamp_ntz")

    def signed(totals: DataFrame, sign: int, kind: str) -> DataFrame:
        dates = [(F.col(c) if k == kind else none).alias(f"{k}_{c}") for k in ("old", "out", "new") for c in ("first", "last")]
        return totals.select(key, *[(F.col(c) * sign).alias(c) for c in SUMS], *dates)

    moved = (signed(stored, 1, "old").unionByName(signed(sale_totals(before, key), -1, "out"))
             .unionByName(signed(sale_totals(after, key), 1, "new")).groupBy(key).agg(
        *[F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in SUMS],
        *[of(f"{k}_{c}").alias(f"{k}_{c}") for k in ("old", "out", "new") for c, of in (("first", F.min), ("last", F.max))])
        .filter("orders > 0"))
    gone = {"first": F.expr("out_first <= old_first AND NOT coalesce(new_first <= old_first, false)"),
            "last": F.expr("out_last >= old_last AND NOT coalesce(new_last >= old_last, false)")}
    moved = moved.withColumns({f"{c}_gone": F.coalesce(g, F.lit(False)) for c, g in gone.items()}).checkpoint()
    asked = moved.filter("first_gone OR last_gone").select(F.col(key).alias("asked"))
    asked = broadcast_if_small(asked, asked.count())
    found = (kept_sales(fact).join(asked, F.col(key).eqNullSafe(F.col("asked"))).groupBy("asked")
             .agg(F.min("order_date").alias("found_first"), F.max("order_date").alias("found_last")))
    pick = {"first": F.least, "last": F.greatest}
    return moved.join(found, F.col(key).eqNullSafe(F.col("asked")), "left").select(
        key, "orders", *[F.when(F.col(f"{c}_gone"), F.col(f"found_{c}"))
                         .otherwise(pick[c](f"old_{c}", f"new_{c}")).alias(c) for c in pick], *SUMS[1:])


def _report(sides: DataFrame, table: str, revenue: str) -> DataFrame:
    """Rows of ``sides`` (key, and the row before as ``s`` and after as ``r``) in the form of the run's report."""
    action = F.when(F.col("s").isNull(), "added").when(F.col("r").isNull(), "removed").otherwise("changed")
    return sides.select(F.lit(table).alias("table_name"), F.col("key").cast("string").alias("key_value"),
                        action.alias("action"), amount(F.col(f"s.{revenue}")).alias("revenue_before"),
                        amount(F.col(f"r.{revenue}")).alias("revenue_after"))


def _changes(before: DataFrame, after: DataFrame, table: str, revenue: str) -> DataFrame:
    """Report rows for the rows of a mart, keyed by its first column, that differ in more than a rank."""
    key, compared = after.columns[0], [c for c in after.columns if c not in RANKS]
    old = before.select(F.col(key).alias("old_key"), F.struct(*compared).alias("s"))
    new = after.select(F.col(key).alias("new_key"), F.struct(*compared).alias("r"))
    sides = old.join(new, F.col("old_key").eqNullSafe(F.col("new_key")), "full").filter(~F.col("s").eqNullSafe(F.col("r")))
    return _report(sides.withColumn("key", F.coalesce("new_key", "old_key")), table, revenue)


def apply_orders(spark: SparkSession, base: str, arrived: DataFrame, items: DataFrame, products: DataFrame,
                 customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One run: apply the ``arrived`` order versions and return every row of the fact and marts that changed.

    A row has its table, key and action (added, changed or removed) and its revenue before and after.
    """
    checkpoint_root(spark)
    tables = SlicedTables(spark, base)
    fresh = fresh_orders(tables, arrived)
    if fresh.isEmpty():
        return spark.createDataFrame([], REPORT)
    known = fresh.filter("known_at IS NOT NULL")
    ids = broadcast_if_small(fresh.select("order_id"), fresh.count())

    before = (tables.read(FACT, FACT_SCHEMA, slices_of(known, order_month("known_date")))
              .join(ids, "order_id", "left_semi").checkpoint())
    after = fact_of_orders(fresh.select(*ORDER_SCHEMA.names), items, products).checkpoint()
    changed = side_by_side(before, after).filter("differs").checkpoint()
    lost, won = changed.filter("s IS NOT NULL").select("s.*"), changed.filter("r IS NOT NULL").select("r.*")
    tables.revise(FACT, FACT_SCHEMA, order_month(), slices_of(lost, order_month()), lost.select("sales_key"), lost.count(),
                  "sales_key", won)
    tables.revise(ORDERS, ORDER_SCHEMA, order_slice(), slices_of(known, order_slice()), known.select("order_id"),
                  known.count(), "order_id", fresh.select(*ORDER_SCHEMA.names))
    fact = tables.read(FACT, FACT_SCHEMA)

    # One row for each day that the arrived orders touch.
    days = lost.unionByName(won).select(F.col("date_key").alias("day")).distinct().checkpoint()
    touched = F.col("date_key").eqNullSafe(F.col("day"))
    sold = tables.read(FACT, FACT_SCHEMA, slices_of(days, order_month("day"))).join(F.broadcast(days), touched, "left_semi")
    daily = tables.read_whole(DAILY)
    counted = daily_sales(sold, calendar(spark)).checkpoint()
    report = _report(changed.withColumn("key", F.col("sales_key")), FACT, "gross_amount").unionByName(
        _changes(daily.join(F.broadcast(days), touched, "left_semi"), counted, DAILY, "gross_revenue"))
    tables.replace(DAILY, daily.join(F.broadcast(days), touched, "left_anti").unionByName(counted))

    totals = {key: tables.replace(name, revised_totals(tables.read_whole(name), key, before, after, fact))
              for key, name in TOTALS.items()}
    marts = {CUSTOMERS: customer_value(customer_dimension(customers, as_of), totals["customer_id"], as_of),
             PRODUCTS: product_value(product_dimension(products), totals["product_id"])}
    for (name, mart), revenue in zip(marts.items(), ("lifetime_revenue", "total_revenue")):
        stored = tables.read_whole(name)
        report = report.unionByName(_changes(stored, tables.replace(name, mart), name, revenue))
    report = report.checkpoint()
    tables.commit()
    return report
