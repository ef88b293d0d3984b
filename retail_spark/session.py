"""Session settings and shared storage locations.

Jobs run on whatever session the caller builds; ``configure`` applies the
settings the jobs rely on (UTC clock, adaptive execution with skew handling).
Intermediate tables and job outputs go below folders the cluster names:
``spark.checkpoint.dir`` for lineage cuts and ``spark.sql.warehouse.dir`` for
published tables. Neither is invented here when the cluster sets it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join partition even when that needs one more shuffle afterwards.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Keyed streaming state (one row per order or line id) lives off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Stored tables take about a third less space than with Parquet's default.
COMPRESSION = "zstd"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on and return the session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "retail_spark") -> SparkSession:
    """Create (or reuse) a session with the job settings; the master comes from spark-submit unless given."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster; sets it on the context if the session left it unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the cluster must name a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run's intermediate table."""
    return _join(checkpoint_root(spark), "retail_spark", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later readers start from the files, so a lost executor never recomputes the
    steps before, the planner knows the table's true size, and each reader takes only its columns.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    """A location below the session's warehouse folder for a published table."""
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "retail_spark", *parts)


def fresh_warehouse_path(spark: SparkSession, name: str) -> str:
    """A new, unused table location below the warehouse folder (one per run)."""
    return warehouse_path(spark, f"{name}-{uuid.uuid4().hex}")
