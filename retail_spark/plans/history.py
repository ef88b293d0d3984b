"""Customer and product histories and the reports built on them.

The histories replay the daily extracts (``customer_feed``, ``product_feed``)
into Type 2 versions and are stored as versioned tables, so each run adds a new
committed version of the whole history and an interrupted run leaves the last
one in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.functions.money import amount
from retail_spark.operators.asof import as_of_join
from retail_spark.operators.history import apply_extracts, version_at
from retail_spark.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from retail_spark.plans.marts import kept_sales
from retail_spark.plans.sqltext import FACT_CTE
from retail_spark.plans.warehouse import fact_from_raw
from retail_spark.session import checkpoint_root
from retail_spark.sources import history_store
from retail_spark.sources.raw import CUSTOMERS, PRODUCTS, Raw

# Columns whose change opens a new version.
CUSTOMER_TRACKED = ("segment", "is_active", "address", "city", "state", "zip_code")
PRODUCT_TRACKED = ("price", "cost", "stock_quantity", "is_active")
CUSTOMER_COLUMNS = tuple(f.name for f in CUSTOMERS.fields)
PRODUCT_COLUMNS = tuple(f.name for f in PRODUCTS.fields)

DEFAULT_AT = dt.datetime(2025, 7, 1)


def customer_history(feed: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Next customer history after applying the extracts in ``feed``."""
    return apply_extracts(feed, "customer_id", CUSTOMER_TRACKED, CUSTOMER_COLUMNS, history)


def product_history(feed: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Next product history after applying the extracts in ``feed``."""
    return apply_extracts(feed, "product_id", PRODUCT_TRACKED, PRODUCT_COLUMNS, history)


def refresh_history(spark: SparkSession, feed: DataFrame, base: str, name: str, build) -> DataFrame:
    """Apply ``feed`` to the stored history ``base/name`` and return the whole stored history.

    Only the open versions are read back in; the run appends the versions it
    closes and stores the new set of open versions.
    """
    return history_store.apply_run(spark, base, name, lambda open_rows: build(feed, open_rows))


def apply_newest_customers(spark: SparkSession, feed: DataFrame, base: str) -> DataFrame:
    """Apply the newest extract in ``feed`` to the stored customer history; the versions it closed and opened.

    Applying the same extract again leaves the history as it is and reports the same versions.
    """
    run_ts = F.lit(feed.agg(F.max("extracted_at")).first()[0]).cast("timestamp_ntz")
    history = refresh_history(spark, feed.filter(F.col("extracted_at") == run_ts), base, "snap_customers",
                              customer_history)
    return history.filter((F.col("valid_from") == run_ts) | (F.col("valid_to") == run_ts))


def attributes_as_of(history: DataFrame, at) -> DataFrame:
    """Each customer's tracked attributes in the version valid at ``at``."""
    return version_at(history, at).select("customer_id", *CUSTOMER_TRACKED, "valid_from")


def segment_sales(fact: DataFrame, history: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Kept revenue and orders by the customer segment valid when each order was placed.

    Lines are first reduced to one row per order, which then takes the segment of its customer at that time.
    """
    orders = kept_sales(fact).groupBy("order_id", "customer_id", "order_date").agg(F.sum("gross_amount").alias("g"))
    placed = as_of_join(orders, history, "customer_id", "order_date", ["segment"], max_bytes=broadcast_bytes)
    return placed.groupBy("segment").agg(F.count(F.lit(1)).alias("total_orders"),
                                         amount(F.sum("g")).alias("gross_revenue"))


def segment_migration(history: DataFrame) -> DataFrame:
    """Moves between segments across consecutive versions of each customer."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    pairs = history.select("customer_id", F.lag("segment").over(w).alias("from_segment"),
                           F.col("segment").alias("to_segment"), F.lag("valid_from").over(w).alias("_prev"))
    moves = pairs.filter(F.col("_prev").isNotNull() & ~F.col("from_segment").eqNullSafe(F.col("to_segment")))
    return moves.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("customer_id").alias("customers"))


def price_changes(history: DataFrame) -> DataFrame:
    """Per product: versions, price changes between consecutive versions, price range and current price."""
    w = Window.partitionBy("product_id").orderBy("valid_from")
    h = history.withColumn("_chg", (F.lag("valid_from").over(w).isNotNull()
                                     & ~F.col("price").eqNullSafe(F.lag("price").over(w))).cast("int"))
    return h.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_chg").cast("long").alias("price_changes"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.max(F.when(F.col("valid_to").isNull(), F.col("price"))).alias("current_price"),
        F.min("valid_from").alias("first_valid_from"))


def price_at_order_time(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Sales lines whose unit price differs from the product price valid when the order was placed.

    Lines of orders placed before the product's first version, or with a NULL price on either side, are not judged.
    """
    placed = fact.select(F.col("sales_key").alias("order_item_id"), "order_id", "product_id", "unit_price",
                         "order_date")
    versions = history.select("product_id", F.col("price").alias("version_price"), "valid_from", "valid_to")
    return (as_of_join(placed, versions, "product_id", "order_date", ["version_price", "valid_from"], "inner")
            .filter(F.col("unit_price").isNotNull() & F.col("version_price").isNotNull()
                    & (F.col("unit_price") != F.col("version_price")))
            .select("order_item_id", "order_id", "product_id", "order_date", "unit_price", "version_price",
                    "valid_from"))


def change_effects(fact: DataFrame, history: DataFrame, days: int = 28) -> DataFrame:
    """Each price change with the product's units and revenue in the ``days`` before and after it.

    The start, middle and end of every change cut a product's time into spans. Each sale is added to the one
    span that it lies in, and differences of running totals then give the sums for all changes, however many of them a
    sale is near.
    """
    w = Window.partitionBy("product_id").orderBy("valid_from")
    changes = (history.select("product_id", F.col("valid_from").alias("changed_at"), F.lag("price").over(w).alias("old_price"),
                              F.col("price").alias("new_price")).filter("old_price != new_price"))
    checkpoint_root(fact.sparkSession)
    span = F.expr(f"INTERVAL {days} DAYS")
    at = F.col("changed_at")
    edges = changes.select("*", F.explode(F.array(at - span, at, at + span)).alias("valid_from")).checkpoint()
    cuts = edges.select("product_id", "valid_from").distinct().withColumn("valid_to", F.lead("valid_from").over(w))
    sales = kept_sales(fact).select("product_id", "order_date", "quantity", "gross_amount")
    sums = (as_of_join(sales, cuts, "product_id", "order_date", ["valid_from"], "inner")
            .groupBy("product_id", "valid_from").agg(F.sum("quantity").alias("units"), F.sum("gross_amount").alias("revenue")))
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    running = cuts.join(sums, ["product_id", "valid_from"], "left").select(
        "product_id", "valid_from", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("units", "revenue")])

    def between(value: str, low: Column, high: Column) -> Column:
        until = lambda edge: F.sum(F.when(F.col("valid_from") == edge, F.col(value)))
        return until(high) - until(low)

    return (edges.join(running, ["product_id", "valid_from"]).groupBy("product_id", "changed_at", "old_price", "new_price")
            .agg(between("units", at - span, at).cast("long").alias("units_before"),
                 amount(between("revenue", at - span, at)).alias("revenue_before"),
                 between("units", at, at + span).cast("long").alias("units_after"),
                 amount(between("revenue", at, at + span)).alias("revenue_after")))


def backfill(spark: SparkSession, late: DataFrame, applied: DataFrame, base: str, name: str, key: str, build) -> DataFrame:
    """Work extracts that arrived ``late`` into the stored history; the versions that this added, changed or removed.

    ``applied`` holds the extracts that the history was made from. They are needed because one that opened no version may
    open one now, if a late extract just before it differs. Only keys in the late extracts are replayed, from their first late
    row on. With nothing to correct, the stored history stays as it is.
    """
    checkpoint_root(spark)
    history = history_store.read_history(spark, base, name)
    first = late.groupBy(F.col(key).alias("_key")).agg(F.min("extracted_at").alias("_late")).checkpoint()
    first = broadcast_if_small(first, first.count())
    stored = history.join(first, F.col(key) == F.col("_key")).drop("_key").checkpoint()
    still_open = F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("_late"))
    before = (stored.filter(F.col("valid_from") < F.col("_late"))
              .withColumn("valid_to", F.when(~still_open, F.col("valid_to"))).drop("_late"))
    replayed = (applied.unionByName(late).join(first, F.col(key) == F.col("_key"))
                .filter(F.col("extracted_at") >= F.col("_late")).drop("_key", "_late"))
    corrected = build(replayed, before).checkpoint()

    sides = (stored.select(key, "valid_from", F.struct(*corrected.columns).alias("s"))
             .join(corrected.select(key, "valid_from", F.struct(*corrected.columns).alias("r")), [key, "valid_from"], "full"))
    action = F.when(F.col("s").isNull(), "added").when(F.col("r").isNull(), "removed").otherwise("changed")
    changes = (sides.filter(F.col("s").isNull() | F.col("r").isNull() | ~F.col("s.valid_to").eqNullSafe(F.col("r.valid_to")))
               .select(action.alias("action"), F.coalesce("r", "s").alias("row")).select("action", "row.*").checkpoint())
    if not changes.isEmpty():
        others = history.join(first, F.col(key) == F.col("_key"), "left_anti")
        history_store.replace(spark, base, name, others.unionByName(corrected))
    return changes


def backfill_products(spark: SparkSession, late: DataFrame, applied: DataFrame, base: str) -> DataFrame:
    """Work late product extracts into the stored product history; the versions that this changed."""
    return backfill(spark, late, applied, base, "snap_products", "product_id", product_history)


# Jobs over a folder of raw extracts.

def snapshot_customers(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Replay the customer extracts into the stored customer history and return it."""
    from retail_spark.session import fresh_warehouse_path
    feed = Raw(spark, data_dir).customer_feed
    return refresh_history(spark, feed, base or fresh_warehouse_path(spark, "history"), "snap_customers",
                           customer_history)


def snapshot_products(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Replay the product extracts into the stored product history and return it."""
    from retail_spark.session import fresh_warehouse_path
    feed = Raw(spark, data_dir).product_feed
    return refresh_history(spark, feed, base or fresh_warehouse_path(spark, "history"), "snap_products",
                           product_history)


def customer_attributes_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Tracked customer attributes as they were at ``at``."""
    return attributes_as_of(customer_history(Raw(spark, data_dir).customer_feed), at)


def sales_by_segment_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept revenue by the customer segment valid at each order's time."""
    raw = Raw(spark, data_dir)
    return segment_sales(fact_from_raw(raw), customer_history(raw.customer_feed))


def customer_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of moves between customer segments over time."""
    return segment_migration(customer_history(Raw(spark, data_dir).customer_feed))


def price_at_order_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines priced differently from the product's price at the order time."""
    raw = Raw(spark, data_dir)
    return price_at_order_time(fact_from_raw(raw), product_history(raw.product_feed))


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue in the four weeks before and after each price change of each product."""
    raw = Raw(spark, data_dir)
    return change_effects(fact_from_raw(raw), product_history(raw.product_feed))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes per product from the product history."""
    return price_changes(product_history(Raw(spark, data_dir).product_feed))


def _history_sql(feed: str, key: str, tracked, columns) -> str:
    cmp = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in tracked)
    cols = ", ".join(columns)
    return f"""(
  SELECT {cols}, valid_from, lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) AS valid_to FROM (
    SELECT {cols}, extracted_at AS valid_from,
           (lag(extracted_at) OVER w IS NULL OR {cmp}) AS chg
    FROM (SELECT DISTINCT * FROM {feed}) WINDOW w AS (PARTITION BY {key} ORDER BY extracted_at))
  WHERE chg)"""


CUSTOMER_HISTORY_SQL = _history_sql("customer_feed", "customer_id", CUSTOMER_TRACKED, CUSTOMER_COLUMNS)
PRODUCT_HISTORY_SQL = _history_sql("product_feed", "product_id", PRODUCT_TRACKED, PRODUCT_COLUMNS)

SNAPSHOT_CUSTOMERS_SQL = f"""
SELECT {", ".join(CUSTOMER_COLUMNS)}, md5(customer_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       valid_from AS scd_updated_at, valid_from, valid_to
FROM {CUSTOMER_HISTORY_SQL}"""

SNAPSHOT_PRODUCTS_SQL = f"""
SELECT {", ".join(PRODUCT_COLUMNS)}, md5(product_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       valid_from AS scd_updated_at, valid_from, valid_to
FROM {PRODUCT_HISTORY_SQL}"""

CUSTOMER_ATTRIBUTES_AS_OF_SQL = f"""
SELECT customer_id, {", ".join(CUSTOMER_TRACKED)}, valid_from FROM {CUSTOMER_HISTORY_SQL}
WHERE valid_from <= TIMESTAMP '2025-07-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-07-01 00:00:00' < valid_to)"""

SALES_BY_SEGMENT_AT_ORDER_TIME_SQL = f"""
WITH {FACT_CTE}, h AS (SELECT * FROM {CUSTOMER_HISTORY_SQL})
SELECT h.segment, count(DISTINCT f.order_id) AS total_orders, CAST(sum(f.gross_amount) AS DECIMAL(18,2)) AS gross_revenue
FROM fact f LEFT JOIN h ON f.customer_id = h.customer_id AND h.valid_from <= f.order_date
     AND (h.valid_to IS NULL OR f.order_date < h.valid_to)
WHERE f.order_status NOT IN ('cancelled', 'returned')
GROUP BY h.segment"""

CUSTOMER_SEGMENT_MIGRATION_SQL = f"""
WITH h AS (SELECT * FROM {CUSTOMER_HISTORY_SQL}),
p AS (SELECT customer_id, lag(segment) OVER w AS from_segment, segment AS to_segment, lag(valid_from) OVER w AS prev
      FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT from_segment, to_segment, count(*) AS transitions, count(DISTINCT customer_id) AS customers
FROM p WHERE prev IS NOT NULL AND from_segment IS DISTINCT FROM to_segment GROUP BY ALL"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH h AS (SELECT * FROM {PRODUCT_HISTORY_SQL}),
c AS (SELECT *, CASE WHEN lag(valid_from) OVER w IS NOT NULL AND price IS DISTINCT FROM lag(price) OVER w
                     THEN 1 ELSE 0 END AS chg
      FROM h WINDOW w AS (PARTITION BY product_id ORDER BY valid_from))
SELECT product_id, count(*) AS versions, CAST(sum(chg) AS BIGINT) AS price_changes, min(price) AS min_price,
       max(price) AS max_price, max(CASE WHEN valid_to IS NULL THEN price END) AS current_price,
       min(valid_from) AS first_valid_from
FROM c GROUP BY product_id"""

PRICE_AT_ORDER_TIME_CHECK_SQL = f"""
WITH co AS (SELECT * EXCLUDE (_rn) FROM (
              SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS _rn FROM order_headers)
            WHERE _rn = 1),
l AS (SELECT DISTINCT * FROM order_items),
h AS (SELECT * FROM {PRODUCT_HISTORY_SQL})
SELECT l.order_item_id, l.order_id, l.product_id, co.order_date, l.unit_price, h.price AS version_price, h.valid_from
FROM l JOIN co ON l.order_id = co.order_id
JOIN (SELECT DISTINCT product_id FROM products) p ON l.product_id = p.product_id
JOIN h ON l.product_id = h.product_id AND h.valid_from <= co.order_date
      AND (h.valid_to IS NULL OR co.order_date < h.valid_to)
WHERE l.unit_price <> h.price"""


PRICE_CHANGE_EFFECT_SQL = f"""
WITH {FACT_CTE}, h AS (SELECT * FROM {PRODUCT_HISTORY_SQL}),
c AS (SELECT product_id, valid_from AS changed_at, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price,
             price AS new_price FROM h),
s AS (SELECT * FROM fact WHERE order_status NOT IN ('cancelled', 'returned'))
SELECT c.product_id, changed_at, old_price, new_price,
       CAST(coalesce(sum(quantity) FILTER (WHERE order_date < changed_at), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(gross_amount) FILTER (WHERE order_date < changed_at), 0) AS DECIMAL(18,2)) AS revenue_before,
       CAST(coalesce(sum(quantity) FILTER (WHERE order_date >= changed_at), 0) AS BIGINT) AS units_after,
       CAST(coalesce(sum(gross_amount) FILTER (WHERE order_date >= changed_at), 0) AS DECIMAL(18,2)) AS revenue_after
FROM c LEFT JOIN s ON c.product_id = s.product_id AND order_date >= changed_at - INTERVAL 28 DAY
     AND order_date < changed_at + INTERVAL 28 DAY
WHERE old_price <> new_price GROUP BY ALL"""
