"""Pieces the text operators share: tables, stored intermediate results, array sums and files in shared storage."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_spark.session import stored as stored

ARROW_ROWS = 1000
# Hadoop's names for storage that pyarrow knows by another name.
SCHEMES = {"s3a": "s3", "s3n": "s3"}
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType, rows: int = ARROW_ROWS) -> DataFrame:
    """``mapInArrow`` in slices of at most ``rows`` rows, so that what a task makes of very long texts stays small.

    The batches that Spark sends are kept small for the same reason.
    """
    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield batch.slice(start, rows)

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(2 * ARROW_ROWS))
    return df.mapInArrow(lambda batches: fn(sliced(batches)), schema)


def text_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes."""
    return F.col(column).cast("binary")


def with_new_columns(df: DataFrame, text: str, fields: dict[str, str],
                     fn: Callable[[list[bytes | None]], list[pa.Array]]) -> DataFrame:
    """All columns of ``df`` plus ``fields`` (name to type), which ``fn`` works out from a batch of texts.

    ``fields`` must not repeat a name of ``df``; see ``free_name``.
    """
    names, width = list(fields), len(df.columns)
    extra = StructType.fromDDL(", ".join(f"`{k}` {v}" for k, v in fields.items()))
    schema = StructType([*df.schema.fields, *extra.fields])

    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(width).to_pylist()
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *fn(texts)], [*batch.schema.names[:width], *names])

    carried = df.select("*", text_bytes(text).alias(free_name(df, "text_bytes")))
    return map_batches(carried, annotate, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def summed_arrays(parts: DataFrame, key: str) -> DataFrame:
    """Element-wise sums of ``values`` (array<double>, equal lengths within a key) for each ``key``.

    Rows of one key stream through one task, which holds a single array; each key
    has at most one row for each task that made ``parts``.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total, seen = None, None, False
        for batch in batches:
            keys, lists = batch.column(0).to_pylist(), batch.column(1)
            for i, k in enumerate(keys):
                values = lists[i].values.to_numpy(zero_copy_only=False)
                if seen and k == current:
                    total = total + values
                    continue
                if seen:
                    yield pa.RecordBatch.from_pydict({key: [current], "values": [total]}, schema=batch.schema)
                current, total, seen = k, values, True
        if seen:
            yield pa.RecordBatch.from_pydict({key: [current], "values": [total]}, schema=batch.schema)

    ordered = parts.select(key, "values").repartition(F.col(key)).sortWithinPartitions(key)
    return map_batches(ordered, add, ordered.schema, rows=100)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The contents of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def file_uri(path: str) -> str:
    """A path as Spark names it, with the scheme that pyarrow has for the same storage."""
    scheme, mark, rest = path.partition("://")
    return f"{SCHEMES.get(scheme, scheme)}{mark}{rest}"


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    try:
        return fs.FileSystem.from_uri(file_uri(path))
    except pa.ArrowInvalid as error:
        raise ValueError(f"tasks can't open {path}: use a mounted path, file:, s3a://, s3://, gs:// or hdfs://") from error


def create_file(path: str) -> pa.NativeFile:
    """Open a new file in shared storage for writing; its folder is made if it is missing."""
    store, inner = _open_store(path)
    store.create_dir(posixpath.dirname(inner), recursive=True)
    return store.open_output_stream(inner, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """Open a file in shared storage for reading at any position."""
    store, inner = _open_store(path)
    return store.open_input_file(inner)


def list_array(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One Arrow list value for each numpy array, without a Python object per element."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
