"""Distributed synthesis of a consistent shop dataset from a seed.

Rows come from ``spark.range`` and every random choice is a hash of (seed,
purpose, row key), so the same parameters give the same rows under any
partitioning. Draws that need a population (customers for orders, products for
baskets) number that population in a distributed way and meet it by equi-joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.functions.money import amount
from retail_spark.operators.joins import broadcast_if_small
from retail_spark.operators.sampling import running_total, uniform, uniform_int, weighted_draws
from retail_spark.operators.versions import distinct_by_key
from retail_spark.plans.staging import current_orders
from retail_spark.session import checkpoint_root
from retail_spark.sources.raw import MONEY, Raw

DEFAULT_RUN_TS = dt.datetime(2026, 7, 1)
ORDERS_START = dt.datetime(2023, 1, 1)

# Order weight of a customer by segment; any other segment (or none) weighs 1.
SEGMENT_WEIGHTS = {"premium": 4, "regular": 2, "occasional": 1, "new": 1}
# Segment mix of synthesized customers.
SEGMENT_SHARES = [("premium", 0.10), ("regular", 0.40), ("occasional", 0.30), ("new", 0.20)]
# Order status and payment mixes.
STATUS_SHARES = [("completed", 0.5), ("shipped", 0.125), ("processing", 0.125), ("cancelled", 0.125),
                 ("returned", 0.125)]
PAYMENT_METHODS = ["credit_card", "debit_card", "paypal", "apple_pay"]

# Word lists for invented names and addresses.
FIRST_NAMES = ["Alex", "Blair", "Casey", "Dana", "Eli", "Frankie", "Gray", "Harper", "Indy", "Jules", "Kai",
               "Lee", "Morgan", "Noor", "Oakley", "Parker", "Quinn", "Reese", "Sage", "Taylor"]
LAST_NAMES = ["Abbott", "Baker", "Carver", "Dalton", "Ellis", "Fischer", "Garcia", "Hughes", "Ivanova", "Jensen",
              "Kowalski", "Lindqvist", "Moreau", "Nakamura", "Okafor", "Patel", "Quintero", "Rossi", "Silva", "Tanaka"]
STREETS = ["Maple", "Oak", "Pine", "Cedar", "Elm", "Birch", "Willow", "Lake", "Hill", "River"]
CITIES = [("Springfield", "IL"), ("Riverton", "WY"), ("Fairview", "TN"), ("Georgetown", "TX"),
          ("Salem", "OR"), ("Madison", "WI"), ("Clinton", "IA"), ("Franklin", "MA")]
PRODUCT_WORDS = ["classic", "compact", "deluxe", "everyday", "fresh", "handy", "lightweight", "modern",
                 "premium", "smart", "sturdy", "travel"]
PRODUCT_NOUNS = ["kit", "set", "pack", "bundle", "edition", "collection", "model", "series"]


def _pick(words: list[str], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (F.floor(u * len(words)) + 1).cast("int"))


def _shares(u: Column, shares: list[tuple[str, float]]) -> Column:
    expr = None
    acc = 0.0
    for value, share in shares[:-1]:
        acc += share
        expr = (F.when(u < acc, value) if expr is None else expr.when(u < acc, value))
    return expr.otherwise(shares[-1][0])


def _ts_between(u: Column, start: Column, end: Column) -> Column:
    """A timestamp uniform in [start, end] (whole seconds)."""
    s, e = F.unix_timestamp(start.cast("timestamp")), F.unix_timestamp(end.cast("timestamp"))
    secs = s + F.floor(u * (F.greatest(e - s, F.lit(0)) + 1))
    return F.timestamp_seconds(secs).cast("timestamp_ntz")


def synth_customer_table(spark: SparkSession, n: int, seed: int, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Customers 1..n: segment mix, registration by segment, 90% active, US addresses."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    def u(purpose):
        return uniform(seed, purpose, "customer_id")

    run = F.lit(run_ts).cast("timestamp_ntz")
    seg = _shares(u("segment"), SEGMENT_SHARES)
    today = F.to_date(run)
    # New customers registered within 3 months, premium 1 to 3 years ago, others 1 month to 2 years ago.
    lo_days = F.when(seg == "new", 0).when(seg == "premium", 365).otherwise(30)
    hi_days = F.when(seg == "new", 91).when(seg == "premium", 3 * 365).otherwise(2 * 365)
    reg = F.date_sub(today, uniform_int(u("registered"), lo_days, hi_days).cast("int"))
    first, last = _pick(FIRST_NAMES, u("first")), _pick(LAST_NAMES, u("last"))
    city_idx = (F.floor(u("city") * len(CITIES)) + 1).cast("int")
    cities = F.array(*[F.lit(c) for c, _ in CITIES])
    states = F.array(*[F.lit(s) for _, s in CITIES])
    return ids.select(
        "customer_id",
        F.lower(F.concat(first, F.lit("."), last, F.col("customer_id").cast("string"), F.lit("@example.com"))).alias("email"),
        first.alias("first_name"), last.alias("last_name"),
        F.format_string("555-%03d-%04d", uniform_int(u("ph1"), 100, 999), uniform_int(u("ph2"), 0, 9999)).alias("phone"),
        F.format_string("%d %s St", uniform_int(u("house"), 1, 9999), _pick(STREETS, u("street"))).alias("address"),
        F.element_at(cities, city_idx).alias("city"), F.element_at(states, city_idx).alias("state"),
        F.format_string("%05d", uniform_int(u("zip"), 501, 99950)).alias("zip_code"),
        F.lit("USA").alias("country"), seg.alias("segment"), reg.alias("registration_date"),
        (u("active") < 0.9).alias("is_active"),
        reg.cast("timestamp_ntz").alias("created_at"), reg.cast("timestamp_ntz").alias("updated_at"))


def synth_product_table(categories: DataFrame, n: int, seed: int,
                        run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Products 1..n over equally likely categories with category price ranges and margin-based cost."""
    spark = categories.sparkSession
    # The category table is small and fixed; numbering it on the driver is bounded by its size.
    cats = categories.select("id", "name", "margin").orderBy("id").collect()
    numbered = spark.createDataFrame([(i, c.id, c.name, c.margin) for i, c in enumerate(cats)],
                                     "_ci int, category_id int, category_name string, margin decimal(5,2)")
    ids = spark.range(1, n + 1).withColumnRenamed("id", "product_id")
    def u(purpose):
        return uniform(seed, purpose, "product_id")

    base = ids.withColumn("_ci", F.floor(u("category") * len(cats)).cast("int")).join(F.broadcast(numbered), "_ci")
    cid = F.col("category_id")
    lo = F.when(cid == 1, 5000).when(cid == 5, 1000).otherwise(1500)
    hi = F.when(cid == 1, 150000).when(cid == 5, 5000).otherwise(20000)
    price = (uniform_int(u("price"), lo, hi).cast("decimal(12,0)") / 100).cast(MONEY)
    cost = F.round(price * (F.lit(1) - F.col("margin")), 2).cast(MONEY)
    run = F.lit(run_ts).cast("timestamp_ntz")
    created = _ts_between(u("created"), F.add_months(run, -24), F.add_months(run, -6))
    name = F.initcap(F.concat_ws(" ", _pick(PRODUCT_WORDS, u("word")), F.lower(F.col("category_name")),
                                 _pick(PRODUCT_NOUNS, u("noun"))))
    return base.select(
        "product_id", F.format_string("SKU-%02d-%05d", cid, F.col("product_id")).alias("sku"), name.alias("name"),
        F.when(u("described") < 0.5, F.concat(F.lit("A "), F.lower(name), F.lit(" for everyday use.")))
        .alias("description"),
        "category_id", "category_name", price.alias("price"), cost.alias("cost"),
        uniform_int(u("stock"), 0, 500).cast("int").alias("stock_quantity"), (u("active") < 0.85).alias("is_active"),
        created.alias("created_at"), created.alias("updated_at"))


def segment_weight(segment: Column) -> Column:
    expr = None
    for seg, w in SEGMENT_WEIGHTS.items():
        expr = F.when(segment == seg, w) if expr is None else expr.when(segment == seg, w)
    return expr.otherwise(1)


def draw_customers(customers: DataFrame, n: int, seed: int) -> DataFrame:
    """Customer of each of ``n`` orders, drawn with replacement by segment weight: (draw, customer_id)."""
    people = distinct_by_key(customers, "customer_id").filter(F.col("customer_id").isNotNull())
    return weighted_draws(people.select("customer_id", segment_weight(F.col("segment")).alias("w")),
                          "customer_id", "w", n, seed)


def synth_order_table(customers: DataFrame, n: int, seed: int, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Order headers 1..n: weighted customer, time, status, payment method and the customer's address."""
    people = distinct_by_key(customers, "customer_id")
    draws = draw_customers(people, n, seed).withColumn("order_id", F.col("draw") + 1)
    j = draws.join(people.select("customer_id", "registration_date", "address", "city", "state", "zip_code"),
                   "customer_id")
    def u(purpose):
        return uniform(seed, purpose, "order_id")

    start = F.greatest(F.coalesce(F.col("registration_date").cast("timestamp_ntz"), F.lit(ORDERS_START)),
                       F.lit(ORDERS_START).cast("timestamp_ntz"))
    run = F.lit(run_ts).cast("timestamp_ntz")
    order_date = _ts_between(u("time"), start, run)
    updated = order_date + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                              F.floor(u("updated") * 5 * 86400).cast("decimal(18,6)"))
    return j.select(
        "order_id", "customer_id", order_date.alias("order_date"), _shares(u("status"), STATUS_SHARES).alias("status"),
        _pick(PAYMENT_METHODS, u("payment")).alias("payment_method"),
        F.col("address").alias("shipping_address"), F.col("city").alias("shipping_city"),
        F.col("state").alias("shipping_state"), F.col("zip_code").alias("shipping_zip"),
        order_date.alias("created_at"), updated.alias("updated_at"))


def fill_baskets(orders: DataFrame, customers: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """Lines of each order: distinct active products chosen uniformly, quantities and discount rates.

    Premium customers get 2 to 6 products, others 1 to 4, never more than the
    active catalogue. The products of one order are a uniform random subset
    drawn with Floyd's algorithm inside a column expression; each chosen
    position then meets its product by an equi-join on the product's number.
    """
    active = distinct_by_key(products, "product_id").filter(F.col("is_active")).select("product_id")
    numbered = running_total(active, "product_id", F.lit(1), "_pos")
    p = numbered.count()
    cur = current_orders(orders).select("order_id", "customer_id")
    segs = distinct_by_key(customers, "customer_id").select("customer_id", "segment")
    o = cur.join(segs, "customer_id", "left")
    def u(purpose, *keys):
        return uniform(seed, purpose, "order_id", *keys)

    premium = F.coalesce(F.col("segment") == "premium", F.lit(False))
    k = F.least(F.when(premium, uniform_int(u("size"), 2, 6)).otherwise(uniform_int(u("size"), 1, 4)), F.lit(p))
    steps = F.sequence(F.lit(p) - k, F.lit(p - 1)) if p > 0 else F.array().cast("array<long>")

    def floyd(acc, j):
        t = F.floor(uniform(seed, "pick", F.col("order_id"), j) * (j + 1)).cast("long")
        return F.when(F.array_contains(acc, t), F.array_append(acc, j)).otherwise(F.array_append(acc, t))

    picks = o.select("order_id", F.aggregate(steps, F.array().cast("array<long>"), floyd).alias("_picks"))
    lines = picks.select("order_id", F.posexplode("_picks").alias("_i", "_pos"))
    lines = lines.join(broadcast_if_small(numbered, p), "_pos")
    rate_u = u("rate", "product_id")
    rate = F.when(rate_u < 0.8, 0).when(rate_u < 0.8 + 0.2 / 3, 10).when(rate_u < 0.8 + 0.4 / 3, 15).otherwise(20)
    return lines.select(
        (F.col("order_id") * 100 + F.col("_i") + 1).alias("order_item_id"), "order_id", "product_id",
        uniform_int(u("qty", "product_id"), 1, 3).cast("int").alias("quantity"), rate.cast("int").alias("discount_rate"))


def price_basket_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Unit price from the product, per-unit discount from the rate (rounded to cents) and the line total."""
    prods = distinct_by_key(products, "product_id").select("product_id", "price")
    j = lines.join(prods, "product_id", "left")
    discount = F.round(F.col("price") * F.col("discount_rate") / F.lit(100), 2)
    return j.select(
        "order_item_id", "order_id", "product_id", "quantity", F.col("price").cast(MONEY).alias("unit_price"),
        discount.cast(MONEY).alias("discount"),
        ((F.col("price") - discount) * F.col("quantity")).cast(MONEY).alias("line_total"))


def order_totals(orders: DataFrame, lines: DataFrame, seed: int) -> DataFrame:
    """Orders with subtotal (sum of lines), shipping (free from 50), 8% tax and total."""
    sums = lines.groupBy("order_id").agg(F.sum("line_total").alias("_s"))
    j = orders.join(sums, "order_id", "left")
    subtotal = F.coalesce(F.col("_s"), F.lit(0)).cast(MONEY)
    fees = F.array(*[F.lit(v).cast(MONEY) for v in ("0.00", "5.99", "9.99", "14.99")])
    shipping = F.when(subtotal >= 50, F.lit(0).cast(MONEY)).otherwise(
        F.element_at(fees, (F.floor(uniform(seed, "shipping", "order_id") * 4) + 1).cast("int")))
    tax = F.round(subtotal * F.lit(0.08).cast("decimal(3,2)"), 2).cast(MONEY)
    out = j.withColumn("subtotal", subtotal).withColumn("shipping", shipping).withColumn("tax", tax)
    out = out.withColumn("total", amount(F.col("subtotal") + F.col("shipping") + F.col("tax")).cast(MONEY))
    return out.select("order_id", "customer_id", "order_date", "status", "subtotal", "shipping", "tax", "total",
                      "payment_method", "shipping_address", "shipping_city", "shipping_state", "shipping_zip",
                      "created_at", "updated_at")


def shop_dataset(categories: DataFrame, n_customers: int, n_products: int, n_orders: int, seed: int,
                 run_ts: dt.datetime = DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """Five consistent tables: categories, customers, products, order headers and order lines."""
    spark = categories.sparkSession
    customers = synth_customer_table(spark, n_customers, seed, run_ts)
    products = synth_product_table(categories, n_products, seed, run_ts)
    orders = synth_order_table(customers, n_orders, seed, run_ts)
    checkpoint_root(spark)
    lines = price_basket_lines(fill_baskets(orders, customers, products, seed), products).checkpoint()  # also totalled
    return {"categories": categories, "customers": customers, "products": products,
            "order_headers": order_totals(orders, lines, seed), "order_items": lines}


def write_dataset(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write each table as ``out_dir/<name>.parquet``, cutting lineage between dependent tables."""
    for name in ("categories", "customers", "products", "order_items", "order_headers"):
        tables[name].write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")


# Jobs over a folder of raw extracts.

def _distinct(df: DataFrame, key: str) -> int:
    return int(df.agg(F.count_distinct(key)).first()[0])


def synth_products(spark: SparkSession, data_dir: str, n: int = 200, seed: int = 42,
                   run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """A synthetic catalogue of ``n`` products over the categories table."""
    return synth_product_table(Raw(spark, data_dir).categories, n, seed, run_ts)


def synth_customers(spark: SparkSession, data_dir: str, seed: int = 42,
                    run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Synthetic customers, as many as the distinct customers of ``data_dir``."""
    return synth_customer_table(spark, _distinct(Raw(spark, data_dir).customers, "customer_id"), seed, run_ts)


def synth_order_totals(spark: SparkSession, data_dir: str, seed: int = 42,
                       run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Synthetic orders for the customers of ``data_dir`` (one per current order), priced from their baskets."""
    raw = Raw(spark, data_dir)
    orders = synth_order_table(raw.customers, _distinct(raw.order_headers, "order_id"), seed, run_ts)
    lines = price_basket_lines(fill_baskets(orders, raw.customers, raw.products, seed), raw.products)
    return order_totals(orders, lines, seed)


def weighted_sample(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Customers of ``n`` orders drawn with replacement by segment weight."""
    return draw_customers(Raw(spark, data_dir).customers, n, seed)


def synth_orders(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42,
                 run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """``n`` synthetic order headers for the customers table."""
    return synth_order_table(Raw(spark, data_dir).customers, n, seed, run_ts)


def sample_baskets(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Basket lines for every current order, drawn from the active products."""
    raw = Raw(spark, data_dir)
    return fill_baskets(raw.order_headers, raw.customers, raw.products, seed)


def price_lines(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Priced basket lines for every current order."""
    raw = Raw(spark, data_dir)
    return price_basket_lines(fill_baskets(raw.order_headers, raw.customers, raw.products, seed), raw.products)


def generate_shop_data(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42,
                       scale: float = 1.0) -> DataFrame:
    """Generate and store a five-table shop dataset sized like the given tables; returns rows per table.

    Table sizes follow the distinct customers, products and orders of
    ``data_dir`` times ``scale``; the categories are taken from it.
    """
    from retail_spark.session import fresh_warehouse_path
    raw = Raw(spark, data_dir)
    counts = (raw.customers.agg(F.count_distinct("customer_id")).first()[0],
              raw.products.agg(F.count_distinct("product_id")).first()[0],
              raw.order_headers.agg(F.count_distinct("order_id")).first()[0])
    n_c, n_p, n_o = (max(1, int(c * scale)) for c in counts)
    out = out_dir or fresh_warehouse_path(spark, "generated")
    write_dataset(shop_dataset(raw.categories, n_c, n_p, n_o, seed), out)
    parts = [spark.read.parquet(f"{out}/{t}.parquet").agg(F.lit(t).alias("table_name"),
                                                          F.count(F.lit(1)).alias("row_count"))
             for t in ("categories", "customers", "products", "order_headers", "order_items")]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
