"""Checked rebuild of the whole warehouse in dependency order.

Order: source checks, staging, histories, dimensions, fact, marts. After each
table is written, its declared checks run on the stored rows; a failing check
on its key or on a derived label stops every table that depends on it, which is
then reported as skipped. Source checks only warn: repeated extract rows are
expected and the warehouse layers remove them. The fact goes to the store that
incremental runs continue. Each stored table is a new committed version, so
a failed or interrupted build leaves the previous tables readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.plans import incremental
from retail_spark.plans.history import customer_history, product_history
from retail_spark.plans.marts import customer_lifetime, daily_sales, product_performance
from retail_spark.plans.quality import RAW_CHECKS, Checks, check_results
from retail_spark.plans.staging import staged_columns
from retail_spark.plans.warehouse import (
    DEFAULT_AS_OF, calendar, customer_dimension, product_dimension, sales_fact,
)
from retail_spark.plans.warehouse_checks import KEYS, LABELS, checks_of
from retail_spark.sources import catalog, history_store, versioned
from retail_spark.sources.raw import SCHEMAS, Raw

# Tables each table is built from.
DEPENDS_ON = {
    "snap_customers": [], "snap_products": [], "dim_customers": [], "dim_products": [], "dim_date": [],
    "fact_sales": ["dim_products"],
    "mart_sales_daily": ["fact_sales", "dim_date"],
    "mart_customer_lifetime": ["fact_sales", "dim_customers"],
    "mart_product_performance": ["fact_sales", "dim_products"],
}

STAGING = {"stg_customers": "customers", "stg_products": "products", "stg_orders": "order_headers",
           "stg_order_items": "order_items"}
HISTORY_CHECKS = {name: Checks([(name, "scd_id")], {name: ["scd_id"]}, [], []) for name in ("snap_customers",
                                                                                           "snap_products")}


def failed_checks(table: str, stored: dict[str, DataFrame]) -> tuple[list[str], bool]:
    """The declared checks that a stored table fails, and whether one of them stops its dependants.

    Those on its key and on labels that the warehouse derives do; others show
    faults of the extracts, which the report names as warnings.
    """
    checks = HISTORY_CHECKS.get(table) or checks_of(table)
    failed = check_results(stored.__getitem__, checks).filter(~F.col("passed")).collect()
    severe = {(KEYS.get(table, "scd_id"), "unique"), (KEYS.get(table, "scd_id"), "not_null")}
    severe |= {(column, "accepted_values") for owner, column, _ in LABELS if owner == table}
    names = sorted(f"{r.check_name}:{r.column_name}" for r in failed)
    return names, any((r.column_name, r.check_name) in severe for r in failed)


def stage(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Publish the staged extracts as views in the ``staging`` schema."""
    catalog.create_schemas(spark)
    return {name: spark.table(catalog.publish_staging_view(
        spark, data_dir, table, name, staged_columns(table, SCHEMAS[table].fieldNames())))
        for name, table in STAGING.items()}


def build(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild every warehouse table from the extracts in ``data_dir`` into ``out_dir``; report each step."""
    raw = Raw(spark, data_dir)
    report: list[tuple] = []
    source = check_results(raw.table, RAW_CHECKS).filter(~F.col("passed")).collect()
    report.append(("source_checks", "raw", "warn" if source else "pass", None,
                   ",".join(sorted(f"{r.check_name}:{r.table_name}.{r.column_name}" for r in source))))
    stored: dict[str, DataFrame] = {}
    broken: set[str] = set()

    def step(name: str, make) -> None:
        blocked = [d for d in DEPENDS_ON[name] if d in broken]
        if blocked:
            broken.add(name)
            report.append(("build", name, "skipped", None, "upstream:" + ",".join(blocked)))
            return
        if name.startswith("snap_"):
            df = history_store.apply_run(spark, out_dir, name, make)
        elif name == incremental.FACT_TABLE:
            incremental.replace_store(spark, out_dir, make())
            df = incremental.read_store(spark, out_dir)
        else:
            df = spark.read.parquet(versioned.write_version(make(), out_dir, name))
        stored[name] = df
        failed, stops = failed_checks(name, stored)
        if stops:
            broken.add(name)
        report.append(("build", name, "failed" if stops else "built", df.count(), ",".join(failed)))

    for name, view in stage(spark, data_dir).items():
        report.append(("stage", name, "built", view.count(), ""))
    step("snap_customers", lambda prior: customer_history(raw.customer_feed, prior))
    step("snap_products", lambda prior: product_history(raw.product_feed, prior))
    step("dim_customers", lambda: customer_dimension(raw.customers, as_of))
    step("dim_products", lambda: product_dimension(raw.products))
    step("dim_date", lambda: calendar(spark))
    step("fact_sales", lambda: sales_fact(raw.order_items, raw.order_headers, raw.products))
    step("mart_sales_daily", lambda: daily_sales(stored["fact_sales"], stored["dim_date"]))
    step("mart_customer_lifetime", lambda: customer_lifetime(stored["dim_customers"], stored["fact_sales"], as_of))
    step("mart_product_performance", lambda: product_performance(stored["dim_products"], stored["fact_sales"]))
    return spark.createDataFrame(
        report, "step string, table_name string, status string, row_count long, failed_checks string")


def build_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked rebuild of staging, histories, dimensions, fact and marts; one report row per step."""
    from retail_spark.session import fresh_warehouse_path
    return build(spark, data_dir, out_dir or fresh_warehouse_path(spark, "warehouse"))


def publish_models(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Publish every model under its layer's name, staging as views and the rest as tables; one row per name.

    Marts read the published fact and dimensions, so the fact is built once.
    Publishing again replaces each model.
    """
    raw = Raw(spark, data_dir)
    names = [("staging", name, "view") for name in stage(spark, data_dir)]

    def table(schema: str, name: str, df: DataFrame) -> DataFrame:
        names.append((schema, name, "table"))
        return spark.table(catalog.publish(df, f"{schema}.{name}"))

    customers = table("warehouse", "dim_customers", customer_dimension(raw.customers, as_of))
    products = table("warehouse", "dim_products", product_dimension(raw.products))
    dates = table("warehouse", "dim_date", calendar(spark))
    fact = table("warehouse", "fact_sales", sales_fact(raw.order_items, raw.order_headers, raw.products))
    table("analytics", "mart_sales_daily", daily_sales(fact, dates))
    table("analytics", "mart_customer_lifetime", customer_lifetime(customers, fact, as_of))
    table("analytics", "mart_product_performance", product_performance(products, fact))
    table("snapshots", "snap_customers", customer_history(raw.customer_feed))
    table("snapshots", "snap_products", product_history(raw.product_feed))
    rows = [(schema, name, kind, spark.table(f"{schema}.{name}").count()) for schema, name, kind in names]
    return spark.createDataFrame(rows, "schema_name string, model_name string, kind string, row_count long")
