"""Where jobs write the tables they share between consumers.

Written tables live under the shared folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting must be present; only a
local session without it gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.conf.set(_CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_location(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/ledgerlens/{name}/{uuid.uuid4().hex}"


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    dynamic: bool = False,
    row_group_bytes: int | None = None,
) -> None:
    """Write ``df`` as zstd Parquet; with ``dynamic`` only the partitions present are replaced.

    Rows of a partition are brought together first, so that it gets a few files
    and not one from every task; adaptive execution splits large partitions.
    Readers decode up to 4,096 rows of a row group at once, so tables with very
    large rows set ``row_group_bytes`` to bound what a task holds.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes).option("parquet.page.size.row.check.min", 1)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialise(
    df: DataFrame, name: str, partition_by: tuple[str, ...] = (), row_group_bytes: int | None = None
) -> DataFrame:
    """Write ``df`` once to a fresh shared location and read it back.

    Used for tables that several consumers read, so the plan above them runs
    once and the lineage is cut.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    write_parquet(df, path, partition_by, row_group_bytes=row_group_bytes)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
