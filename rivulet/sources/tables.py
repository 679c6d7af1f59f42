"""Writing and reading the library's own partitioned output tables.

Per-batch outputs are Parquet folders partitioned by a batch column.
:func:`write_partitions` uses dynamic partition overwrite, so a rerun of one
batch replaces that batch's folder and leaves every other batch alone.

:func:`read_partitions` always passes an explicit schema (a partition column
would otherwise read back as INT). Listing thousands of small batch folders
with a distributed listing job costs a task per folder, so the listing is run
on the driver for tables up to ``DRIVER_LISTING_PATHS`` folders; the setting
is changed only while the table is resolved and then restored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DRIVER_LISTING_PATHS = 200_000
_LISTING_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` under ``path`` as it is partitioned, replacing only the folders present in it."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` under ``path``, replacing only the partitions present in ``df``.

    Rows are first range-partitioned on the partition columns and a hash of
    the rest: each writer task gets a run of neighbouring batches (few files
    per folder), and a batch holding a large share of the rows is split
    across several writers.
    """
    writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rest = F.xxhash64(*[c for c in df.columns if c not in partition_by])
    overwrite_partitions(df.repartitionByRange(writers, *partition_by, rest), path, partition_by)


def read_partitions(spark: SparkSession, path: str, schema: str, base: str | None = None) -> DataFrame:
    """Read a partitioned table written by :func:`write_partitions`, with ``schema``."""
    previous = spark.conf.get(_LISTING_KEY, None)
    spark.conf.set(_LISTING_KEY, str(DRIVER_LISTING_PATHS))
    try:
        reader = spark.read.schema(schema)
        return (reader.option("basePath", base) if base else reader).parquet(path)
    finally:
        if previous is None:
            spark.conf.unset(_LISTING_KEY)
        else:
            spark.conf.set(_LISTING_KEY, previous)


def read_or_empty(spark: SparkSession, path: str, schema: str, base: str | None = None) -> DataFrame:
    """:func:`read_partitions`, or an empty table when nothing was written at ``path`` yet.

    ``path`` may be a pattern of folders; ``base`` then names the table they belong to.
    """
    try:
        return read_partitions(spark, path, schema, base)
    except Exception as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return spark.createDataFrame([], schema)
        raise
