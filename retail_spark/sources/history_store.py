"""Storage of a Type 2 history as an append-only closed part and a versioned open part.

Closed versions never change again, so each run appends the versions it closed
to ``<name>/closed/<version>`` and writes the versions still open to
``<name>/open/<version>``, both under the same version name. The open part is
the commit point: closed rows of a run count only once the open version of the
same name has committed, so a run that stops half-way adds nothing and a rerun
does not duplicate rows. A run writes the open versions and the newly closed
ones, never the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.session import checkpoint_root
from retail_spark.sources import versioned


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[1]


def read_open(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The open versions after the last committed run (None before the first run)."""
    return versioned.read_current(spark, base, f"{name}/open")


def _closed_parts(spark: SparkSession, base: str, name: str, done: set[str]) -> list[str]:
    """The newest committed compacted base of closed rows, then the closed folders of later runs."""
    bases = [p for p in versioned.committed_versions(spark, base, f"{name}/closed_base") if _name(p) in done]
    after = _name(bases[-1]) if bases else ""
    runs = [p for p in versioned.committed_versions(spark, base, f"{name}/closed")
            if _name(p) in done and _name(p) > after]
    return bases[-1:] + runs


def read_history(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """All versions: the closed rows of committed runs plus the current open versions."""
    opens = versioned.committed_versions(spark, base, f"{name}/open")
    if not opens:
        return None
    closed = _closed_parts(spark, base, name, {_name(p) for p in opens})
    current = spark.read.parquet(opens[-1])
    if not closed:
        return current
    return spark.read.schema(current.schema).parquet(*closed).unionByName(current)


def apply_run(spark: SparkSession, base: str, name: str,
              step: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """One run: ``step`` maps the current open versions to the run's versions (closed now, open, new).

    Returns the whole history after the run.
    """
    checkpoint_root(spark)
    state = step(read_open(spark, base, name)).checkpoint()  # written in two parts, computed once
    version = versioned.new_version_name()
    versioned.write_version(state.filter(F.col("valid_to").isNotNull()), base, f"{name}/closed", version=version)
    versioned.write_version(state.filter(F.col("valid_to").isNull()), base, f"{name}/open", version=version)
    return read_history(spark, base, name)


def replace(spark: SparkSession, base: str, name: str, history: DataFrame) -> DataFrame:
    """Store ``history`` as the whole history, with its closed versions in one base folder.

    The base and the open versions are written under one new version name, and the
    open part commits it, so readers switch at once (an interrupted write changes nothing).
    """
    version = versioned.new_version_name()
    versioned.write_version(history.filter(F.col("valid_to").isNotNull()), base, f"{name}/closed_base", version=version)
    versioned.write_version(history.filter(F.col("valid_to").isNull()), base, f"{name}/open", version=version)
    return read_history(spark, base, name)


def compact(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """Fold the closed rows of many runs into one base folder; the history's rows do not change."""
    history = read_history(spark, base, name)
    return None if history is None else replace(spark, base, name, history)
