"""Tables stored as immutable versions: each write goes to a new folder, readers take the newest.

Plain Parquet cannot replace rows in place, and a job must never delete a
folder it did not create. So a table ``name`` under ``base`` is a set of
version folders ``base/name/v=<sequence>``; a version counts once its write
has committed (Spark's ``_SUCCESS`` marker), and the newest committed version
is the table. A failed or interrupted write leaves the previous version
current, and rerunning the write simply adds a new version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from retail_spark.session import COMPRESSION


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, base: str, name: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, p, jvm = _fs(spark, f"{base.rstrip('/')}/{name}")
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("v=") and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            out.append(child.toString())
    return sorted(out, key=lambda s: s.rsplit("v=", 1)[1])


def current_version(spark: SparkSession, base: str, name: str) -> str | None:
    """The newest committed version of a table."""
    versions = committed_versions(spark, base, name)
    return versions[-1] if versions else None


def new_version_name() -> str:
    """A folder name that sorts after every earlier one."""
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def new_version_path(base: str, name: str, version: str | None = None) -> str:
    return f"{base.rstrip('/')}/{name}/{version or new_version_name()}"


def write_version(df: DataFrame, base: str, name: str, partition_by: str | None = None,
                  version: str | None = None) -> str:
    """Write ``df`` as the next version of ``name`` (optionally under a given version name); returns its folder."""
    path = new_version_path(base, name, version)
    writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    path = current_version(spark, base, name)
    return spark.read.parquet(path) if path else None


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names (after ``prefix``) of the sub-folders of ``path`` starting with ``prefix``, e.g. partition values."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName()[len(prefix):] for s in fs.listStatus(p)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)
            and s.getPath().getName() != f"{prefix}__HIVE_DEFAULT_PARTITION__"]
