"""Tables kept in slices, with one committed list that names the current parts of all of them.

A run writes new parts only for the slices that it changes. They count once the next list has
committed, which switches every table at the same moment. A run that stops before that
leaves all tables as they were, and the next one starts from there.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_spark.operators.joins import broadcast_if_small, fits_broadcast
from retail_spark.sources import versioned

LIST = "current_parts"
SLICE = "slice"


def slices_of(df: DataFrame, by: Column) -> list[str]:
    """The slices that the rows of ``df`` belong to."""
    return [r[0] for r in df.select(by).distinct().collect()]


def gathered(rows: DataFrame, by: Column) -> DataFrame:
    """``rows`` with their slice, brought together by it. A large slice is divided into several files."""
    return rows.withColumn(SLICE, by).hint("rebalance", SLICE)


class Part(NamedTuple):
    table: str
    slice: str | None
    path: str


class SlicedTables:
    """The tables below ``base`` as of the newest list. Changes are collected until ``commit``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        listed = versioned.read_current(spark, self.base, LIST)
        self.exists = listed is not None
        self.parts = [Part(*row) for row in listed.select(*Part._fields).collect()] if listed is not None else []

    def parts_of(self, table: str, slices: Iterable[str] | None = None) -> list[Part]:
        """The parts of a table, or only those of the given slices."""
        wanted = None if slices is None else set(slices)
        return [p for p in self.parts if p.table == table and (wanted is None or p.slice in wanted)]

    def read(self, table: str, schema: StructType | str, slices: Iterable[str] | None = None) -> DataFrame:
        """The rows of a table, or only those of the given slices."""
        return self.read_parts(self.parts_of(table, slices), schema)

    def read_parts(self, parts: Iterable[Part], schema: StructType | str) -> DataFrame:
        """The rows of the given parts."""
        paths = [p.path for p in parts]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame, by: Column) -> list[Part]:
        """Write ``rows`` as parts of the slices that ``by`` puts them in, which do not belong to the table yet."""
        return self._write(table, gathered(rows, by))

    def _write(self, table: str, rows: DataFrame) -> list[Part]:
        folder = versioned.write_version(rows, self.base, table, SLICE)
        return [Part(table, name, f"{folder}/{SLICE}={name}")
                for name in versioned.child_folders(self.spark, folder, f"{SLICE}=")]

    def add(self, table: str, rows: DataFrame, by: Column) -> None:
        """Write ``rows`` as new parts of the table."""
        self.parts += self.write(table, rows, by)

    def revise(self, table: str, schema: StructType | str, by: Column, touched: Iterable[str], gone: DataFrame, rows: int,
               key: str, added: DataFrame | None = None) -> None:
        """Take the rows with a ``key`` in ``gone`` out of the ``touched`` slices, which hold all of them, and add rows.

        Only slices that lose rows are written anew. Others get a further part. If the keys, of which there are
        ``rows``, are few, they are sent to the stored rows, which are then not shuffled.
        """
        old = self.parts_of(table, set(touched))
        if not old and added is None:
            return
        kept = self.read_parts(old, schema).join(broadcast_if_small(gone, rows), key, "left_anti")
        kept = kept.withColumn(SLICE, by) if fits_broadcast(gone, rows) else gathered(kept, by)
        new = self._write(table, kept if added is None else kept.unionByName(gathered(added, by)))
        self.parts = [p for p in self.parts if p not in old] + new

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the whole table, in one part; returns them as stored."""
        path = versioned.write_version(rows, self.base, table)
        self.parts = [p for p in self.parts if p.table != table] + [Part(table, None, path)]
        return self.spark.read.schema(rows.schema).parquet(path)

    def read_whole(self, table: str) -> DataFrame:
        """A table that ``replace`` wrote."""
        return self.spark.read.parquet(self.parts_of(table)[0].path)

    def commit(self) -> None:
        """Make the collected changes current, all at once."""
        listed = self.spark.createDataFrame(self.parts, "table string, slice string, path string")
        versioned.write_version(listed.coalesce(1), self.base, LIST)
