"""Headed CSV export and import of the raw tables.

Writing quotes values holding commas, quotes or line breaks (quotes are
doubled), writes NULL as an empty field and keeps leading and trailing blanks.
Reading binds columns by header name in any order, reads every field as text
first and casts to the declared types, so text such as ZIP '00501' or 'NA' is
never reinterpreted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from retail_spark.sources.raw import RAW_TABLES, SCHEMAS, Raw, conform

_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "timestampNTZFormat": _TS, "timestampFormat": _TS,
    "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8",
}
# An empty string is written as a quoted empty field so that it reads back as text, not NULL.
_WRITE_OPTIONS = {**_OPTIONS, "emptyValue": '""'}
# On reading, an unquoted empty field is NULL and a quoted one is the empty string: the parser
# reports unquoted empty fields as the null marker, which then maps to NULL.
# Files whose headers differ within one folder are an error, not read by position.
_READ_OPTIONS = {**_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "enforceSchema": "false"}
# A file that may hold line breaks inside values is read by one task, so written files stay small.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed CSV files (no index column)."""
    df.write.mode("errorifexists").options(**_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_text(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Every column of a headed CSV file or folder as text; tables without text are split within files."""
    has_text = any(isinstance(f.dataType, StringType) for f in SCHEMAS[table].fields)
    return (spark.read.options(**_READ_OPTIONS).option("multiLine", str(has_text).lower())
            .option("inferSchema", "false").csv(path))


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed CSV folder written for ``table``, binding by header name and casting to its schema.

    A column that the table doesn't have is an error.
    """
    text = read_text(spark, path, table)
    if unknown := sorted(set(text.columns) - set(SCHEMAS[table].fieldNames())):
        raise ValueError(f"{path} has columns that {table} lacks: {', '.join(unknown)}")
    return conform(text, SCHEMAS[table])


def read_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder that ``write_csv`` wrote, with the columns and types of ``schema``."""
    return conform(spark.read.options(**_READ_OPTIONS).option("inferSchema", "false").csv(path), schema)


def export_tables(spark: SparkSession, data_dir: str, out_dir: str, tables=RAW_TABLES) -> dict[str, str]:
    """Write each raw table to ``out_dir/<table>`` as headed CSV; returns the folders."""
    raw = Raw(spark, data_dir)
    paths = {}
    for t in tables:
        paths[t] = f"{out_dir.rstrip('/')}/{t}"
        write_csv(raw.table(t), paths[t])
    return paths


def export_tables_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the five raw tables as CSV and return the customers table read back."""
    from retail_spark.session import fresh_warehouse_path
    paths = export_tables(spark, data_dir, out_dir or fresh_warehouse_path(spark, "csv_export"))
    return read_csv(spark, paths["customers"], "customers")


# The customers table read back from CSV must reproduce the stored table exactly.
EXPORT_TABLES_CSV_SQL = "SELECT * FROM customers"
