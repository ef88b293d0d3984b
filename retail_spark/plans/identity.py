"""Customer identity resolution: accounts linked by a shared email or a shared phone and last name.

Accounts sharing a key are linked to the smallest account id holding that key
(a star, linear in the number of accounts, rather than every pair), and the
connected components of all links are the clusters.

``merge_accounts`` acts on the safe part of this: accounts with the same email
become one customer record, and their orders move to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.operators.components import connected_components
from retail_spark.operators.joins import broadcast_if_small
from retail_spark.operators.versions import distinct_by_key
from retail_spark.plans.sqltext import CURRENT_ORDERS_CTE
from retail_spark.plans.staging import current_orders
from retail_spark.session import fresh_warehouse_path
from retail_spark.sources import versioned
from retail_spark.sources.raw import CUSTOMERS, Raw

_WS = r"(?U)^\s+|\s+$"


def email_key(email: Column) -> Column:
    return F.lower(F.regexp_replace(email, _WS, ""))


def phone_key(phone: Column) -> Column:
    """Digits of the phone number, dropping the leading 1 of an 11-digit number."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)


def _star_edges(df: DataFrame, key: Column) -> DataFrame:
    keyed = df.select("customer_id", key.alias("_k")).filter(F.col("_k").isNotNull())
    hub = keyed.groupBy("_k").agg(F.min("customer_id").alias("dst"))
    return keyed.join(hub, "_k").select(F.col("customer_id").alias("src"), "dst")


def identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per customer: cluster_id (smallest id in its component) and cluster_size."""
    people = distinct_by_key(customers, "customer_id").filter(F.col("customer_id").isNotNull())
    by_email = _star_edges(people, email_key(F.col("email")))
    household = F.when(phone_key(F.col("phone")).isNotNull() & F.col("last_name").isNotNull(),
                       F.concat_ws("\u0001", phone_key(F.col("phone")), email_key(F.col("last_name"))))
    by_household = _star_edges(people, household)
    labels = connected_components(people.select(F.col("customer_id").alias("node")),
                                  by_email.unionByName(by_household))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"),
                                              F.col("cluster_size").cast("long"))


# Columns that a merged record takes from the latest account holding a value, and those that belong together.
LATEST_VALUE = ("email", "first_name", "last_name", "phone", "country", "segment", "is_active")
ADDRESS = ("address", "city", "state", "zip_code")


def merge_accounts(customers: DataFrame, order_headers: DataFrame, out_dir: str) -> DataFrame:
    """One customer record for all accounts with the same email, under the smallest of their ids.

    Accounts without an email, or with a blank one, stay as they are. Each value
    comes from the account updated last that has one; the address is taken whole
    from one account. Below ``out_dir`` this stores ``account_map`` (old id, merged
    id) and ``orders``, the current orders under the merged ids. Returns the
    records with the number of their accounts and orders.
    """
    spark = customers.sparkSession
    email = email_key(F.col("email"))
    person = F.when(email != "", F.concat(F.lit("email "), email)).otherwise(F.concat(F.lit("id "), "customer_id"))
    accounts = distinct_by_key(customers, "customer_id").withColumn("_person", person)

    ids = accounts.select("_person", "customer_id")
    merged = ids.groupBy("_person").agg(F.min("customer_id").alias("merged_customer_id"))
    path = versioned.write_version(ids.join(merged, "_person").drop("_person"), out_dir, "account_map")
    moves = spark.read.parquet(path).filter("customer_id != merged_customer_id")
    current = current_orders(order_headers)
    moved = (current.join(broadcast_if_small(moves, moves.count()), "customer_id", "left")
             .withColumn("customer_id", F.coalesce("merged_customer_id", "customer_id")).select(current.columns))
    orders = (spark.read.parquet(versioned.write_version(moved, out_dir, "orders"))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders")))

    latest = F.struct("updated_at", -F.col("customer_id"))
    records = accounts.groupBy("_person").agg(
        F.min("customer_id").alias("customer_id"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), latest)).alias(c) for c in LATEST_VALUE],
        F.max_by(F.struct(*ADDRESS), F.struct(F.col("address").isNotNull(), latest)).alias("_home"),
        F.min("registration_date").alias("registration_date"), F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"), F.count(F.lit(1)).alias("accounts"))
    return (records.select("*", "_home.*").join(orders, "customer_id", "left")
            .select(*CUSTOMERS.names, "accounts", F.coalesce("orders", F.lit(0)).alias("orders")))


def merge_customer_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the accounts of people who signed up more than once, and move their orders."""
    raw = Raw(spark, data_dir)
    return merge_accounts(raw.customers, raw.order_headers, out_dir or fresh_warehouse_path(spark, "merged"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer accounts grouped into people or households."""
    return identity_clusters(Raw(spark, data_dir).customers)


def _merge_sql() -> str:
    order = "updated_at DESC NULLS LAST, customer_id"
    picked = {c: f"first({c} ORDER BY {order}) FILTER (WHERE {c} IS NOT NULL)" for c in LATEST_VALUE}
    picked |= {c: f"first({{'v': {c}}} ORDER BY address IS NULL, {order}).v" for c in ADDRESS}
    picked |= {"customer_id": "min(customer_id)", "registration_date": "min(registration_date)",
               "created_at": "min(created_at)", "updated_at": "max(updated_at)"}
    return rf"""
WITH {CURRENT_ORDERS_CTE},
keyed AS (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k FROM (SELECT DISTINCT * FROM customers)),
people AS (SELECT *, CASE WHEN k <> '' THEN min(customer_id) OVER (PARTITION BY k) ELSE customer_id END AS person FROM keyed),
placed AS (SELECT person, count(*) AS n FROM current_o JOIN people USING (customer_id) GROUP BY person),
merged AS (SELECT person, {", ".join(f"{picked[c]} AS _{c}" for c in CUSTOMERS.names)}, count(*) AS accounts
           FROM people GROUP BY person)
SELECT {", ".join(f"_{c} AS {c}" for c in CUSTOMERS.names)}, accounts, coalesce(n, 0) AS orders
FROM merged LEFT JOIN placed USING (person)"""


MERGE_CUSTOMER_ACCOUNTS_SQL = _merge_sql()
