"""Checked load of the raw extracts: find rows that break load constraints, then replace valid tables whole.

A row breaks a table's constraints when its key (first column) is NULL, when its
key occurs on more than one row (every copy counts), or when a string is longer
than the column's declared limit. A table with any such row is not written and
keeps its previous version; a clean table becomes the table's next version.

Columns bind by name. A value that its column's declared type can't hold fails the
table as well, whatever type the extract gives it, and so does a column of a headed
CSV file that the table does not have. What was wrong is kept beside the table as
``<table>_violations``. The load then goes on with the next table.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from retail_spark.session import stored
from retail_spark.sources import csv_io, versioned
from retail_spark.sources.raw import KEYS, LENGTH_LIMITS, RAW_TABLES, SCHEMAS, Raw, conform

# Names under which extracts of a table may arrive.
FILE_NAMES = {"order_headers": ("order_headers", "orders")}


def _too_long_columns(table: str):
    """Array of the names of the columns of a row that exceed their length limit."""
    limits = LENGTH_LIMITS[table]
    if not limits:
        return F.array().cast("array<string>")
    flags = [F.when(F.char_length(c) > n, F.lit(c)) for c, n in limits.items()]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def violations(df: DataFrame, table: str) -> DataFrame:
    """Findings for one table: (table_name, rule, column_name, key_value, rows)."""
    key = KEYS[table]
    k = F.col(key)
    null_key = (df.filter(k.isNull()).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 0)
                .select(F.lit("null_key").alias("rule"), F.lit(key).alias("column_name"),
                        F.lit(None).cast("string").alias("key_value"), "rows"))
    dup = (df.filter(k.isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
           .select(F.lit("duplicate_key").alias("rule"), F.lit(key).alias("column_name"),
                   k.cast("string").alias("key_value"), "rows"))
    long_ = (df.select(k.cast("string").alias("key_value"), F.explode(_too_long_columns(table)).alias("column_name"))
             .groupBy("column_name", "key_value").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit("too_long").alias("rule"), "column_name", "key_value", "rows"))
    return (null_key.unionByName(dup).unionByName(long_)
            .select(F.lit(table).alias("table_name"), "rule", "column_name", "key_value",
                    F.col("rows").cast("long").alias("rows")))


def load_stats(df: DataFrame, table: str, unfit: Column | None = None) -> DataFrame:
    """One row: rows_read and violating_rows (rows breaking at least one rule, each counted once).

    ``unfit`` marks rows that are violations for a further reason.

    Aggregates per key first (map-side combined), so a repeated key is one row
    per task before the shuffle, however many copies it has.
    """
    key = KEYS[table]
    faulty = F.size(_too_long_columns(table)) > 0
    if unfit is not None:
        faulty = faulty | unfit
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(faulty).alias("tl"))
    bad = (F.when(F.col(key).isNull(), F.col("n")).when(F.col("n") > 1, F.col("n")).otherwise(F.col("tl")))
    return per_key.agg(F.sum("n").cast("long").alias("rows_read"),
                       F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violating_rows"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def find_extract(spark: SparkSession, folder: str, table: str, endings: tuple[str, ...]) -> str | None:
    """The file or folder in ``folder`` that holds the extract of ``table``, or None."""
    names = [f"{folder.rstrip('/')}/{name}{ending}" for name in FILE_NAMES.get(table, (table,)) for ending in endings]
    return next((path for path in names if _exists(spark, path)), None)


def typed_columns(df: DataFrame, table: str) -> DataFrame:
    """An extract in its declared types, with ``_unfit``: the columns whose value does not fit (and reads NULL).

    A value fits if the declared type holds it unchanged, so a decimal must not lose digits either.
    """
    def lost(name: str, kind: DataType) -> Column:
        value, typed = F.col(name), F.col(f"_typed_{name}")
        own = df.schema[name].dataType
        if own == kind:
            return F.lit(False)
        # Numbers are compared as they are; text such as 007 or 1.50 is only read.
        changed = F.lit(False) if isinstance(own, StringType) else ~value.eqNullSafe(typed.try_cast(own))
        return value.isNotNull() & (typed.isNull() | changed)

    fields = [f for f in SCHEMAS[table].fields if f.name in df.columns]
    # Casts stand in a step of their own, so that each value is cast once for both its result and its check.
    both = df.select("*", *[F.col(f.name).try_cast(f.dataType).alias(f"_typed_{f.name}") for f in fields])
    unfit = F.array_compact(F.array(*[F.when(lost(f.name, f.dataType), F.lit(f.name)) for f in fields]))
    typed = both.select(*[F.col(f"_typed_{f.name}").alias(f.name) for f in fields], unfit.alias("_unfit"))
    return conform(typed, StructType([*SCHEMAS[table].fields, typed.schema["_unfit"]]))


def _load_one(spark: SparkSession, df: DataFrame, table: str, warehouse_dir: str,
              unknown: list[str]) -> tuple[str, int, int]:
    """Replace a table by ``df`` if it is valid, else store what is wrong; status, rows read and violating rows.

    ``df`` comes from ``typed_columns``.
    """
    rows_read, violating = load_stats(df, table, F.size("_unfit") > 0).first()
    if not unknown and not violating:
        versioned.write_version(df.drop("_unfit"), warehouse_dir, table)
        return "loaded", rows_read or 0, violating
    unfit = (df.select(F.col(KEYS[table]).cast("string").alias("key_value"), F.explode("_unfit").alias("column_name"))
             .groupBy("column_name", "key_value").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(table).alias("table_name"), F.lit("wrong_type").alias("rule"), "column_name", "key_value",
                     "rows"))
    columns = spark.createDataFrame([(table, "unknown_column", c, None, rows_read) for c in unknown], unfit.schema)
    versioned.write_version(violations(df.drop("_unfit"), table).unionByName(unfit).unionByName(columns), warehouse_dir,
                            f"{table}_violations")
    return "failed", rows_read or 0, violating


def _stored_rows(spark: SparkSession, warehouse_dir: str, table: str) -> int:
    stored = versioned.read_current(spark, warehouse_dir, table)
    return stored.count() if stored is not None else 0


def load_tables(spark: SparkSession, data_dir: str, warehouse_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Load each Parquet extract into ``warehouse_dir`` if it is valid; report status and counts per table.

    Columns that the table lacks are left out. A missing extract leaves its table as it was.
    """
    report = []
    for table in tables:
        path = find_extract(spark, data_dir, table, (".parquet",))
        status, rows_read, violating = _load_one(
            spark, typed_columns(spark.read.parquet(path), table), table, warehouse_dir, []) if path else ("missing", 0, 0)
        report.append((table, status, rows_read, violating, _stored_rows(spark, warehouse_dir, table)))
    return spark.createDataFrame(
        report, "table_name string, status string, rows_read long, violating_rows long, row_count long")


def load_csv_folder(spark: SparkSession, folder: str, warehouse_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Load the headed CSV extracts in ``folder`` (``<table>.csv`` or ``<table>``, a file or a folder of files).

    Columns bind by header name in any order. Only valid tables are replaced;
    one report row per table.
    """
    report = []
    for table in tables:
        path = find_extract(spark, folder, table, (".csv", ""))
        status, rows_read, unknown, violating = "missing", 0, [], 0
        if path:
            text = csv_io.read_text(spark, path, table)
            unknown = sorted(set(text.columns) - set(SCHEMAS[table].fieldNames()))
            # Parsing text takes longer than the checks and the load, which all start from the typed rows.
            typed = stored(typed_columns(text, table), f"typed-{table}")
            status, rows_read, violating = _load_one(spark, typed, table, warehouse_dir, unknown)
        else:
            warnings.warn(f"no extract of {table} in {folder}; its table stays as it was", stacklevel=2)
        report.append((table, status, rows_read, len(unknown), violating, _stored_rows(spark, warehouse_dir, table)))
    return spark.createDataFrame(report, "table_name string, status string, rows_read long, unknown_columns long, "
                                         "violating_rows long, row_count long")


# Jobs over a folder of raw extracts.

def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that would make a raw table fail to load, grouped by table, rule, column and key."""
    raw = Raw(spark, data_dir)
    out = None
    for table in RAW_TABLES:
        v = violations(raw.table(table), table)
        out = v if out is None else out.unionByName(v)
    return out


def load_raw_tables(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the five raw extracts into a warehouse folder (a fresh one when not given) and report."""
    from retail_spark.session import fresh_warehouse_path
    return load_tables(spark, data_dir, warehouse_dir or fresh_warehouse_path(spark, "raw"))


def _length_sql(table: str) -> str:
    limits = LENGTH_LIMITS[table]
    key = KEYS[table]
    parts = [f"SELECT '{table}' AS table_name, 'null_key' AS rule, '{key}' AS column_name, "
             f"CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows FROM {table} WHERE {key} IS NULL HAVING count(*) > 0",
             f"SELECT '{table}', 'duplicate_key', '{key}', CAST({key} AS VARCHAR), count(*) FROM {table} "
             f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"]
    for c, n in limits.items():
        parts.append(f"SELECT '{table}', 'too_long', '{c}', CAST({key} AS VARCHAR), count(*) FROM {table} "
                     f"WHERE length({c}) > {n} GROUP BY {key}")
    return "\nUNION ALL\n".join(parts)


LOAD_VIOLATIONS_SQL = "\nUNION ALL\n".join(_length_sql(t) for t in RAW_TABLES)


def _load_report_sql(table: str) -> str:
    key = KEYS[table]
    bad = [f"{key} IS NULL", f"{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"]
    bad += [f"length({c}) > {n}" for c, n in LENGTH_LIMITS[table].items()]
    return (f"SELECT '{table}' AS table_name, CASE WHEN v = 0 THEN 'loaded' ELSE 'failed' END AS status, "
            f"n AS rows_read, v AS violating_rows, CASE WHEN v = 0 THEN n ELSE 0 END AS row_count FROM "
            f"(SELECT count(*) AS n, count(*) FILTER (WHERE {' OR '.join(bad)}) AS v FROM {table})")


LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(_load_report_sql(t) for t in RAW_TABLES)
