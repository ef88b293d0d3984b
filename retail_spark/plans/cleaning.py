"""Make the raw extracts loadable: clean tables, and the records set aside with the reasons.

Customers and products are cleaned first, then orders, then order lines, so that
a record whose parent is missing or set aside is set aside as well. The clean
tables pass every load rule and every declared check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.operators.joins import broadcast_if_small
from retail_spark.operators.versions import distinct_by_key
from retail_spark.plans.quality import ACCEPTED, NOT_NULL, RELATIONSHIPS
from retail_spark.plans.sqltext import CURRENT_ORDERS_CTE
from retail_spark.plans.staging import current_orders
from retail_spark.session import checkpoint_root, fresh_warehouse_path
from retail_spark.sources import versioned
from retail_spark.sources.raw import KEYS, LENGTH_LIMITS, Raw

TABLES = ("customers", "products", "order_headers", "order_items")  # parents before their children
SET_ASIDE = "set_aside"


def _fault(holds: Column, reason: str, column: str) -> Column:
    return F.when(holds, F.struct(F.lit(reason).alias("reason"), F.lit(column).alias("column_name")))


def own_faults(table: str) -> list[Column]:
    """The load rules and declared checks that a record can break by itself."""
    faults = [_fault(F.char_length(c) > limit, "too_long", c) for c, limit in LENGTH_LIMITS[table].items()]
    faults += [_fault(F.col(c).isNull(), "null", c) for c in NOT_NULL[table]]
    return faults + [_fault(~F.col(c).isin(values), "not_accepted", c) for t, c, values in ACCEPTED if t == table]


def clean(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Store the clean form of each table and the records set aside below ``out_dir``; returns the latter.

    Labels lose surrounding white space and turn lower-case first. One row for
    each record, reason and column.
    """
    spark = next(iter(tables.values())).sparkSession
    checkpoint_root(spark)
    clean_tables, aside = {}, []
    for table in TABLES:
        df, key, faults = tables[table], KEYS[table], own_faults(table)
        df = df.withColumns({c: F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")) for t, c, _ in ACCEPTED if t == table})
        if table == "products":
            shared = df.groupBy("sku").agg(F.count(F.lit(1)).alias("_n")).filter("sku IS NOT NULL AND _n > 1")
            df = df.join(shared, "sku", "left")
            faults.append(_fault(F.col("_n").isNotNull(), "duplicate", "sku"))
        for child, column, parent, parent_key in RELATIONSHIPS:
            if child == table:
                known = clean_tables[parent].select(F.col(parent_key).alias(column), F.lit(True).alias(f"_{column}"))
                df = df.join(broadcast_if_small(known, known.count()), column, "left")
                faults.append(_fault(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), "orphan", column))
        judged = df.select(*tables[table].columns, F.array_compact(F.array(*faults)).alias("_faults")).checkpoint()
        path = versioned.write_version(judged.filter(F.size("_faults") == 0).drop("_faults"), out_dir, table)
        clean_tables[table] = spark.read.schema(tables[table].schema).parquet(path)
        aside.append(judged.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), F.inline("_faults")))
    found = reduce(DataFrame.unionByName, aside)
    return spark.read.schema(found.schema).parquet(versioned.write_version(found, out_dir, SET_ASIDE))


def clean_extracts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw extracts of ``data_dir`` and return the records set aside, with reason and column."""
    raw = Raw(spark, data_dir)
    tables = {t: distinct_by_key(raw.table(t), KEYS[t]) for t in TABLES if t != "order_headers"}
    return clean(tables | {"order_headers": current_orders(raw.order_headers)},
                 out_dir or fresh_warehouse_path(spark, "clean"))


def _clean_sql() -> str:
    ctes = [CURRENT_ORDERS_CTE]
    for table in TABLES:
        labels = ", ".join(rf"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g')) AS {c}" for t, c, _ in ACCEPTED if t == table)
        source = "current_o" if table == "order_headers" else table
        ctes.append(f"n_{table} AS (SELECT DISTINCT * {f'REPLACE ({labels})' if labels else ''} FROM {source})")
        rules = [("too_long", c, f"length({c}) > {n}") for c, n in LENGTH_LIMITS[table].items()]
        rules += [("null", c, f"{c} IS NULL") for c in NOT_NULL[table]]
        rules += [("not_accepted", c, f"{c} NOT IN {tuple(values)}") for t, c, values in ACCEPTED if t == table]
        if table == "products":
            rules.append(("duplicate", "sku", "sku IN (SELECT sku FROM n_products GROUP BY sku HAVING count(*) > 1)"))
        rules += [("orphan", c, f"{c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM n_{parent} WHERE {k} NOT IN "
                                f"(SELECT key_value FROM f_{parent}))")
                  for child, c, parent, k in RELATIONSHIPS if child == table]
        ctes.append(f"f_{table} AS (" + " UNION ALL ".join(
            f"SELECT '{table}' AS table_name, {KEYS[table]} AS key_value, '{reason}' AS reason, '{c}' AS column_name "
            f"FROM n_{table} WHERE {rule}" for reason, c, rule in rules) + ")")
    return "WITH " + ",\n".join(ctes) + "\n" + " UNION ALL ".join(f"SELECT * FROM f_{t}" for t in TABLES)


CLEAN_EXTRACTS_SQL = _clean_sql()
