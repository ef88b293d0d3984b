"""Data checks as DataFrames of violations; an empty result means the check passes.

Each check pre-aggregates by the checked value before any join, so a value
held by a third of the rows still travels as one row per map task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(c: Column) -> Column:
    """Render a checked value as text (integers in decimal, dates as YYYY-MM-DD)."""
    return c.cast("string")


def duplicates(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` held by two or more rows (NULLs ignored): (value, rows)."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1).select(F.col(column).alias("value"), "rows"))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with NULL in each column, in one pass: (column_name, failures)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, failures)")


def unaccepted(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct values outside ``values`` (NULL passes): (value, rows)."""
    return (df.filter(~F.col(column).isin(*values)).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col(column).alias("value"), "rows"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child values that match no parent value: (value, rows)."""
    per_value = (child.filter(F.col(column).isNotNull()).groupBy(column)
                 .agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return per_value.join(keys, column, "left_anti").select(F.col(column).alias("value"), "rows")


def value_checks(df: DataFrame, required: Sequence[str], domains: Mapping[str, Sequence]) -> DataFrame:
    """NULL rows of each required column and distinct values outside each column's domain (NULL passes).

    One pass over the table for all of them: (column_name, check_name, failures).
    """
    found = [(c, "not_null", F.count_if(F.col(c).isNull())) for c in required]
    found += [(c, "accepted_values", F.count_distinct(F.when(~F.col(c).isin(*values), F.col(c))))
              for c, values in domains.items()]
    counts = df.agg(*[count.alias(f"n{i}") for i, (_, _, count) in enumerate(found)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(check).alias("check_name"), F.col(f"n{i}").alias("failures"))
        for i, (c, check, _) in enumerate(found)])))


def missing_parents(child: DataFrame, parents: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-NULL values of several child columns that match no parent value: (column_name, value as text, rows).

    ``parents`` maps each child column to its parent table and column. The child is read once.
    """
    keys = [F.struct(F.lit(c).alias("column_name"), as_text(F.col(c)).alias("value")) for c in parents]
    per_value = (child.select(F.inline(F.array(*keys))).filter(F.col("value").isNotNull())
                 .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    known = reduce(DataFrame.unionByName, [
        parent.select(F.lit(c).alias("column_name"), as_text(F.col(key)).alias("value"))
        for c, (parent, key) in parents.items()])
    return per_value.join(known.distinct(), ["column_name", "value"], "left_anti")
