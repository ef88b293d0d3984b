"""Declared data checks on the raw extracts and the warehouse, freshness and load audits.

The declarations below state which columns of the raw tables must be unique,
must hold a value, are restricted to a domain or must point to a parent row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.functions.money import amount
from retail_spark.operators.checks import (
    as_text, duplicates, missing_parents, null_counts, orphans, unaccepted, value_checks,
)
from retail_spark.operators.versions import distinct_by_key
from retail_spark.plans.sqltext import CURRENT_ORDERS_CTE, FACT_CTE
from retail_spark.plans.staging import current_orders
from retail_spark.plans.warehouse import calendar, fact_from_raw
from retail_spark.sources.raw import Raw

# Columns whose values must not repeat.
UNIQUE = [
    ("customers", "customer_id"), ("order_headers", "order_id"), ("products", "product_id"),
    ("products", "sku"), ("order_items", "order_item_id"),
]

# Columns that must hold a value.
NOT_NULL = {
    "customers": ["customer_id", "email", "first_name", "last_name", "registration_date", "is_active"],
    "order_headers": ["order_id", "customer_id", "order_date", "status", "subtotal", "total"],
    "products": ["product_id", "sku", "name", "category_id", "category_name", "price", "cost",
                 "stock_quantity", "is_active"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_total"],
}

# Closed domains: customer segments, order statuses and payment methods.
ACCEPTED = [
    ("customers", "segment", ["new", "occasional", "regular", "premium"]),
    ("order_headers", "status", ["processing", "shipped", "completed", "cancelled", "returned"]),
    ("order_headers", "payment_method", ["credit_card", "debit_card", "paypal", "apple_pay"]),
]

# Foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
]



class Checks(NamedTuple):
    """Declared checks: unique columns, required columns, closed domains and foreign keys."""

    unique: list[tuple[str, str]]
    not_null: dict[str, list[str]]
    accepted: list[tuple[str, str, list]]
    relationships: list[tuple[str, str, str, str]]


RAW_CHECKS = Checks(UNIQUE, NOT_NULL, ACCEPTED, RELATIONSHIPS)

# Freshness limits in hours (warn above, error above) for the tables that have a rule.
FRESHNESS = [("customers", 24, 48), ("products", 24, 48), ("order_headers", 12, 24)]

DEFAULT_RUN_TS = dt.datetime(2026, 7, 1)


def _tag(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), *df.columns)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unique_violations(raw: Raw) -> DataFrame:
    return _union([
        _tag(duplicates(raw.table(t), c).select(as_text(F.col("value")).alias("value"), "rows"), t, c)
        for t, c in UNIQUE])


def not_null_failures(raw: Raw) -> DataFrame:
    return _union([null_counts(raw.table(t), cols).select(F.lit(t).alias("table_name"), "column_name",
                                                          F.col("failures").cast("long").alias("failures"))
                   for t, cols in NOT_NULL.items()])


def accepted_value_violations(raw: Raw) -> DataFrame:
    return _union([_tag(unaccepted(raw.table(t), c, vals), t, c) for t, c, vals in ACCEPTED])


def relationship_violations(raw: Raw) -> DataFrame:
    return _union([_tag(orphans(raw.table(ct), cc, raw.table(pt), pc), ct, cc)
                   for ct, cc, pt, pc in RELATIONSHIPS])


def check_results(table: Callable[[str], DataFrame], checks: Checks) -> DataFrame:
    """One row per declared check with its failure count and pass flag; ``table`` gives a table by its name.

    Each table is read once for all its required columns and domains, once for
    all its foreign keys and once for each unique column.
    """
    parts = [duplicates(table(t), c).agg(F.count(F.lit(1)).alias("failures"))
             .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit("unique").alias("check_name"),
                     "failures") for t, c in checks.unique]
    domains = {t: {c: values for owner, c, values in checks.accepted if owner == t} for t, _, _ in checks.accepted}
    for t in dict.fromkeys([*checks.not_null, *domains]):
        parts.append(value_checks(table(t), checks.not_null.get(t, []), domains.get(t, {}))
                     .select(F.lit(t).alias("table_name"), "*"))
    for t in dict.fromkeys(child for child, _, _, _ in checks.relationships):
        parents = {c: (table(parent), key) for child, c, parent, key in checks.relationships if child == t}
        missing = missing_parents(table(t), parents).groupBy().pivot("column_name", list(parents)).sum("rows")
        parts.append(missing.select(F.inline(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit("relationships").alias("check_name"), F.coalesce(F.col(c), F.lit(0)).alias("failures"))
            for c in parents]))))
    return _union(parts).select("table_name", "column_name", "check_name",
                                F.col("failures").cast("long").alias("failures"),
                                (F.col("failures") == 0).alias("passed"))


def fact_relationship_violations(fact: DataFrame, customers_dim: DataFrame, products_dim: DataFrame,
                                 dates: DataFrame) -> DataFrame:
    """Fact values missing from their dimension: (column_name, value, rows)."""
    return missing_parents(fact, {"customer_id": (customers_dim, "customer_id"),
                                  "product_id": (products_dim, "product_id"), "date_key": (dates, "date_key")})


def freshness(raw: Raw, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Latest ``updated_at`` per ruled table, its age at ``run_ts`` and pass/warn/error."""
    parts = []
    run = F.lit(run_ts).cast("timestamp_ntz")
    for t, warn_h, error_h in FRESHNESS:
        latest = F.max("updated_at")
        # Whole seconds, truncated toward zero (negative when the latest row is later than run_ts).
        age_trunc = (F.timestamp_diff("MICROSECOND", latest, run) / F.lit(1_000_000)).cast("long")
        status = (F.when(latest.isNull(), "error")
                  .when(latest < run - F.expr(f"INTERVAL {error_h} HOURS"), "error")
                  .when(latest < run - F.expr(f"INTERVAL {warn_h} HOURS"), "warn")
                  .otherwise("pass"))
        parts.append(raw.table(t).agg(
            F.lit(t).alias("table_name"), latest.alias("max_loaded_at"),
            age_trunc.cast("long").alias("age_seconds"), status.alias("status")))
    return _union(parts)


def table_row_counts(raw: Raw, tables=("customers", "products", "categories", "order_headers", "order_items")):
    return _union([raw.table(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
                   for t in tables])


def line_total_mismatches(items: DataFrame) -> DataFrame:
    """Distinct lines whose line total differs from (unit price - discount) x quantity, or either is NULL."""
    lines = distinct_by_key(items, "order_item_id")
    expected = amount((F.col("unit_price") - F.col("discount")) * F.col("quantity"))
    return (lines.select("order_item_id", "unit_price", "discount", "quantity", "line_total",
                         expected.alias("expected_line_total"))
            .filter(~F.coalesce(F.col("line_total") == F.col("expected_line_total"), F.lit(False))))


def order_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders whose subtotal, tax or total disagree with their distinct lines."""
    # Repeats are dropped on (order, line), which spreads a huge order over tasks, and each
    # task sums its part of an order before the shuffle by order.
    lines = items.dropDuplicates(["order_id", "order_item_id"])
    per_order = lines.groupBy("order_id").agg(F.sum("line_total").alias("_sum"))
    cur = current_orders(orders).select("order_id", "subtotal", "tax", "shipping", "total")
    line_subtotal = F.coalesce(amount(F.col("_sum")), F.lit(0).cast("decimal(18,2)"))
    j = cur.join(per_order, "order_id", "left").withColumn("line_subtotal", line_subtotal)
    j = j.withColumn("expected_tax", amount(F.round(F.col("line_subtotal") * F.lit(Decimal("0.08")), 2)))
    j = j.withColumn("expected_total", amount(F.col("line_subtotal") + F.col("shipping") + F.col("expected_tax")))

    def differs(a, b):
        return ~F.coalesce(F.col(a) == F.col(b), F.lit(False))

    return (j.filter(differs("subtotal", "line_subtotal") | differs("tax", "expected_tax")
                     | differs("total", "expected_total"))
            .select("order_id", "subtotal", "line_subtotal", "tax", "expected_tax", "shipping", "total",
                    "expected_total"))


def shared_emails(customers: DataFrame) -> DataFrame:
    """Email keys (trimmed of Unicode white space, lower-cased) held by two or more customer ids."""
    key = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    pairs = customers.filter(F.col("email").isNotNull()).select(key.alias("email_key"), "customer_id").distinct()
    return (pairs.groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .filter(F.col("customers") >= 2))


def category_mismatches(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products whose category name differs from the category table's name for their id (NULLs differ)."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("expected_name"))
    j = distinct_by_key(products, "product_id").join(cats, "category_id", "left")
    return (j.filter(~F.coalesce(F.col("category_name") == F.col("expected_name"), F.lit(False)))
            .select("product_id", "category_id", "category_name", "expected_name"))


# Jobs over a folder of raw extracts.

def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values repeated in the declared unique columns: (table_name, column_name, value, rows)."""
    return unique_violations(Raw(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts for every declared required column, passing or not."""
    return not_null_failures(Raw(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the declared domains with their row counts."""
    return accepted_value_violations(Raw(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child foreign-key values matching no parent row, with their row counts."""
    return relationship_violations(Raw(spark, data_dir))


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check suite: one row per declared check with failures and passed."""
    return check_results(Raw(spark, data_dir).table, RAW_CHECKS)


def check_fact_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact customer, product and day values missing from their dimensions."""
    from retail_spark.plans.warehouse import customer_dimension, product_dimension
    raw = Raw(spark, data_dir)
    return fact_relationship_violations(fact_from_raw(raw), customer_dimension(raw.customers),
                                        product_dimension(raw.products), calendar(spark))


def source_freshness(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Freshness of customers, products and orders at ``run_ts``."""
    return freshness(Raw(spark, data_dir), run_ts)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each of the five raw tables."""
    return table_row_counts(Raw(spark, data_dir))


def line_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose stored total is not (unit price - discount) x quantity."""
    return line_total_mismatches(Raw(spark, data_dir).order_items)


def order_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored subtotal, tax or total disagree with their lines."""
    raw = Raw(spark, data_dir)
    return order_total_mismatches(raw.order_headers, raw.order_items)


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses shared by several customer accounts, ignoring case and surrounding blanks."""
    return shared_emails(Raw(spark, data_dir).customers)


def category_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose category name does not match the category table."""
    raw = Raw(spark, data_dir)
    return category_mismatches(raw.products, raw.categories)


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for t, c in UNIQUE)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures "
    f"FROM {t}" for t, cols in NOT_NULL.items() for c in cols)

CHECK_ACCEPTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {t} "
    f"WHERE {c} NOT IN ({', '.join(repr(v) for v in vals)}) GROUP BY {c}" for t, c, vals in ACCEPTED)

CHECK_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}' AS table_name, '{cc}' AS column_name, {cc} AS value, count(*) AS rows FROM {ct} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for ct, cc, pt, pc in RELATIONSHIPS)

def suite_sql(checks: Checks) -> str:
    """Reference SQL for a suite of checks over tables of the declared names."""
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM "
             f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS failures"
             for t, c in checks.unique]
    parts += [f"SELECT '{t}', '{c}', 'not_null', (SELECT count(*) FROM {t} WHERE {c} IS NULL)"
              for t, cols in checks.not_null.items() for c in cols]
    parts += [f"SELECT '{t}', '{c}', 'accepted_values', (SELECT count(DISTINCT {c}) FROM {t} "
              f"WHERE {c} NOT IN ({', '.join(repr(v) for v in vals)}))" for t, c, vals in checks.accepted]
    parts += [f"SELECT '{ct}', '{cc}', 'relationships', (SELECT count(*) FROM {ct} WHERE {cc} IS NOT NULL AND {cc} "
              f"NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL))" for ct, cc, pt, pc in checks.relationships]
    return "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


RUN_DATA_TESTS_SQL = suite_sql(RAW_CHECKS)

ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("customers", "products", "categories", "order_headers", "order_items"))

SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, max(updated_at) AS max_loaded_at,
       CAST(trunc(epoch_us(TIMESTAMP '2026-07-01 00:00:00' - max(updated_at)) / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN max(updated_at) IS NULL THEN 'error'
            WHEN TIMESTAMP '2026-07-01 00:00:00' - max(updated_at) > INTERVAL {e} HOURS THEN 'error'
            WHEN TIMESTAMP '2026-07-01 00:00:00' - max(updated_at) > INTERVAL {w} HOURS THEN 'warn'
            ELSE 'pass' END AS status FROM {t}""" for t, w, e in FRESHNESS)

LINE_TOTAL_CHECK_SQL = """
SELECT order_item_id, unit_price, discount, quantity, line_total,
       CAST((unit_price - discount) * quantity AS DECIMAL(18,2)) AS expected_line_total
FROM (SELECT DISTINCT * FROM order_items)
WHERE NOT coalesce(line_total = (unit_price - discount) * quantity, false)"""

ORDER_TOTALS_RECONCILIATION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
l AS (SELECT order_id, sum(line_total) AS s FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
j AS (
  SELECT o.order_id, o.subtotal, CAST(coalesce(l.s, 0) AS DECIMAL(18,2)) AS line_subtotal, o.tax, o.shipping, o.total
  FROM current_o o LEFT JOIN l ON o.order_id = l.order_id),
k AS (SELECT *, CAST(round(line_subtotal * 0.08, 2) AS DECIMAL(18,2)) AS expected_tax FROM j)
SELECT order_id, subtotal, line_subtotal, tax, expected_tax, shipping, total,
       CAST(line_subtotal + shipping + expected_tax AS DECIMAL(18,2)) AS expected_total
FROM k
WHERE NOT coalesce(subtotal = line_subtotal, false) OR NOT coalesce(tax = expected_tax, false)
   OR NOT coalesce(total = line_subtotal + shipping + expected_tax, false)"""

CATEGORY_NAME_MISMATCHES_SQL = """
SELECT p.product_id, p.category_id, p.category_name, c.name AS expected_name
FROM (SELECT DISTINCT * FROM products) p LEFT JOIN categories c ON p.category_id = c.id
WHERE NOT coalesce(p.category_name = c.name, false)"""

CHECK_FACT_RELATIONSHIPS_SQL = f"""
WITH {FACT_CTE}
SELECT 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS rows FROM fact
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'product_id', CAST(product_id AS VARCHAR), count(*) FROM fact
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'date_key', strftime(date_key, '%Y-%m-%d'), count(*) FROM fact
WHERE date_key IS NOT NULL AND (date_key < DATE '2023-01-01' OR date_key > DATE '2026-12-31')
GROUP BY date_key"""

DUPLICATE_EMAILS_SQL = r"""
WITH k AS (SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, customer_id
           FROM customers WHERE email IS NOT NULL)
SELECT email_key, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM k GROUP BY email_key HAVING count(*) >= 2"""
