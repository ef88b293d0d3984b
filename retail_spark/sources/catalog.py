"""Catalog layout of the warehouse: layer databases, empty raw tables, and publishing models.

Layers are catalog databases (``staging``, ``warehouse``, ``analytics``,
``snapshots`` and ``raw``); raw tables are created empty with their declared
schemas. Everything is idempotent, so running it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_spark.sources.raw import RAW_TABLES, SCHEMAS, table_path

LAYERS = ("raw", "staging", "warehouse", "analytics", "snapshots")


def _ddl_type(dt) -> str:
    return dt.simpleString()


def create_schemas(spark: SparkSession, location: str | None = None) -> None:
    """Create the databases of the layers that do not exist."""
    for layer in LAYERS:
        where = f" LOCATION '{location.rstrip('/')}/{layer}.db'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}{where}")


def create_layers(spark: SparkSession, location: str | None = None) -> list[str]:
    """Create the layer databases and the five empty raw tables if they do not exist; returns the raw table names."""
    create_schemas(spark, location)
    names = []
    for table in RAW_TABLES:
        cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in SCHEMAS[table].fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS raw.{table} ({cols}) USING parquet")
        names.append(f"raw.{table}")
    return names


def publish_staging_view(spark: SparkSession, data_dir: str, table: str, name: str, columns: list[str]) -> str:
    """Name a view ``staging.<name>`` with the given column expressions over a raw extract in its declared types."""
    typed = ", ".join(f"CAST(`{f.name}` AS {_ddl_type(f.dataType)}) AS `{f.name}`" for f in SCHEMAS[table].fields)
    spark.sql(f"CREATE OR REPLACE VIEW staging.{name} AS SELECT {', '.join(columns)} "
              f"FROM (SELECT {typed} FROM parquet.`{table_path(data_dir, table)}`)")
    return f"staging.{name}"


def publish(df: DataFrame, name: str, kind: str = "table", location: str | None = None) -> str:
    """Publish a model: ``view`` registers a temporary view, ``table`` a catalog table over a new version.

    A table's rows go to a new committed version folder below ``location`` (by
    default below the warehouse folder) and the catalog entry is pointed at it,
    so republishing never deletes the rows an earlier run published.
    """
    if kind == "view":
        df.createOrReplaceTempView(name.replace(".", "_"))
        return name.replace(".", "_")
    if kind != "table":
        raise ValueError(f"unknown kind {kind!r}")
    from retail_spark.session import warehouse_path
    from retail_spark.sources import versioned
    spark = df.sparkSession
    path = versioned.write_version(df, location or warehouse_path(spark, "published"), name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return name
