"""Tables that streams update partition by partition and that survive a stop at any point.

New content of a partition is written to files of its own. A small manifest,
written last, says which version of each partition counts, so readers see a
batch whole or not at all and a stopped batch leaves the table as it was.
Versions that were replaced stay on disk until a retention job removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def bucket_of(key: str, buckets: int):
    """A stable bucket number of ``key`` in ``[0, buckets)``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, path: str, partitions: tuple[str, ...]) -> DataFrame:
    """All committed versions: one row per batch and partition it replaced."""
    schema = ", ".join(f"{p} int" for p in partitions) + ", table_version string, batch long"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/manifest")
    return spark.read.schema(schema).parquet(f"{path}/manifest")


def read_current(
    spark: SparkSession, path: str, schema: StructType, partitions: tuple[str, ...], wanted: DataFrame | None = None
) -> DataFrame:
    """The table's committed rows, of the ``wanted`` partitions only if given; none if nothing was committed yet.

    Only folders that hold a current version are listed, and only the files of
    current partitions are read, however many batches came before.
    """
    current = _manifest(spark, path, partitions).groupBy(*partitions).agg(F.max_by("table_version", "batch").alias("table_version"))
    if wanted is not None:
        current = current.join(wanted, list(partitions), "left_semi")
    names = ("table_version", *partitions)
    versions = current.select(*names).collect()  # one row per partition: bounded by years times buckets
    if not versions:
        return spark.createDataFrame([], schema)
    folders = sorted({f"{path}/rows/table_version={row['table_version']}" for row in versions})
    stored = StructType([*schema.fields]).add("table_version", "string")
    rows = spark.read.schema(stored).option("basePath", f"{path}/rows").parquet(*folders)
    return rows.filter(F.concat_ws("/", *names).isin(["/".join(map(str, row)) for row in versions])).select(*schema.names)


def _add(rows: DataFrame, path: str, partitions: tuple[str, ...] = ()) -> None:
    """Adds files; rows of a partition are brought together first, so that it gets a few files and not one from every task."""
    if partitions:
        rows = rows.hint("rebalance", *partitions)
    rows.write.mode("append").option("compression", "zstd").partitionBy(*partitions).parquet(path)


def replace_partitions(rows: DataFrame, touched: DataFrame, path: str, partitions: tuple[str, ...]) -> DataFrame:
    """Makes ``rows`` the whole content of the ``touched`` partitions and returns them read back."""
    spark, version = rows.sparkSession, uuid.uuid4().hex
    own = f"{path}/rows/table_version={version}"
    _add(rows, own, partitions)
    last = _manifest(spark, path, partitions).agg(F.max("batch")).first()[0] or 0
    told = touched.select(*partitions).distinct().withColumns({"table_version": F.lit(version), "batch": F.lit(last + 1).cast("long")})
    _add(told.coalesce(1), f"{path}/manifest")
    return spark.read.schema(rows.schema).parquet(own).select(*rows.columns)


def merge_partitions(
    updates: DataFrame,
    path: str,
    partitions: tuple[str, ...],
    resolve: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``updates`` into the table at ``path``, one partition at a time.

    The partitions touched by ``updates`` are read, unioned with the updates and
    resolved to one row per key by ``resolve``; others keep their version.
    ``resolve`` must be idempotent for a replayed batch to leave the table as it
    was. Returns the merged rows of the touched partitions.
    """
    spark, updates = updates.sparkSession, updates.persist(StorageLevel.DISK_ONLY)
    try:
        # One row per touched (year, bucket): bounded by years times buckets.
        keys = updates.select(*partitions)
        touched = spark.createDataFrame(keys.distinct().collect(), keys.schema)
        kept = read_current(spark, path, updates.schema, partitions, touched).select(*updates.columns)
        return replace_partitions(resolve(kept.unionByName(updates)), touched, path, partitions)
    finally:
        updates.unpersist()
