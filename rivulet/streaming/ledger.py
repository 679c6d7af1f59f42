"""Exactly-once bookkeeping for streaming jobs that write through ``foreachBatch``.

``foreachBatch`` may run a micro-batch again after a failure or restart, so
every write a job makes is keyed by the micro-batch's epoch and replaces only
that epoch's (or that batch's) partition. A small ledger table, one partition
per epoch, is written last: an epoch counts as done only once its ledger row
exists, and running totals (the next index, the previous sample) are read from
ledger rows of *earlier* epochs only, so a repeated epoch sees the same inputs.

Lines can be delivered more than once and arbitrarily late. :func:`new_lines`
recognises a copy by the ids that earlier epochs recorded for its arrival
hour, so no line is ever given up for being late.

Parameters are part of a job's state: a checkpoint is valid for one set of
settings (sample size, seed, mode, start offset). :func:`guard_settings`
stores them next to the checkpoint and refuses to resume with others.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.batches import MICROS_PER_HOUR, interval_index
from rivulet.sources.tables import overwrite_partitions, read_or_empty

# Folder of the lines without an arrival time.
NO_ARRIVAL_HOUR = -1
# The states after so many last micro-batches are kept, so that a reader can finish while the job goes on.
KEPT_STATES = 4


class SettingsMismatch(ValueError):
    """A job was resumed from a checkpoint made with other settings."""


def stored_settings(spark: SparkSession, root: str) -> dict | None:
    """The settings recorded for the job at ``root``, or None before its first run."""
    stored = read_or_empty(spark, f"{root}/settings", "value STRING").collect()
    return json.loads(stored[0]["value"]) if stored else None


def guard_settings(spark: SparkSession, root: str, settings: dict) -> None:
    """Record ``settings`` for the job at ``root``, or check them against the recorded ones."""
    stored = stored_settings(spark, root)
    if stored is None:
        value = json.dumps(settings, sort_keys=True)
        spark.createDataFrame([(value,)], "value STRING").coalesce(1).write.mode("overwrite").parquet(f"{root}/settings")
    elif stored != settings:
        raise SettingsMismatch(f"checkpoint at {root} was made with settings {stored}, not {settings}")


def write_epoch(df: DataFrame, path: str, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``path``, replacing only what this epoch wrote before.

    Every task that holds rows writes its own file. With ``partition_by`` (a
    few further folders) rows are brought together per folder first; adaptive
    execution then joins small write tasks and splits large ones by their bytes.
    """
    rows = df.withColumn("epoch", F.lit(epoch).cast("bigint"))
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    overwrite_partitions(rows, path, [*partition_by, "epoch"])


def _arrival_hour() -> Column:
    return F.coalesce(interval_index("arrival_ts", MICROS_PER_HOUR), F.lit(NO_ARRIVAL_HOUR))


def new_lines(batch: DataFrame, root: str, epoch: int) -> DataFrame:
    """Each line of a micro-batch once, without those that earlier micro-batches delivered.

    Copies of a line share its id and arrival time, so only the ids recorded
    for the arrival hours in ``batch`` are read. The list of those hours, one
    number per hour of arrivals, is all that passes through the driver.
    """
    spark = batch.sparkSession
    hours = sorted(r["hour"] for r in batch.select(_arrival_hour().alias("hour")).distinct().collect())
    if not hours:
        return batch.limit(0)
    folders = ",".join(f"hour={h}" for h in hours)
    schema = "line_id BIGINT, arrival_ts TIMESTAMP, hour BIGINT, epoch BIGINT"
    seen = read_or_empty(spark, f"{root}/seen/{{{folders}}}", schema, base=f"{root}/seen")
    seen = seen.where(F.col("epoch") < epoch).select(F.col("line_id").alias("_id"), F.col("arrival_ts").alias("_ts"))
    same = F.col("line_id").eqNullSafe(F.col("_id")) & F.col("arrival_ts").eqNullSafe(F.col("_ts"))
    return batch.dropDuplicates(["line_id", "arrival_ts"]).join(seen, same, "left_anti")


def record_lines(lines: DataFrame, root: str, epoch: int) -> None:
    """Record the ids of ``lines``, which ``epoch`` delivers, for :func:`new_lines` of later epochs."""
    write_epoch(lines.select("line_id", "arrival_ts", _arrival_hour().alias("hour")), f"{root}/seen", epoch, ("hour",))


def commit_epoch(spark: SparkSession, ledger: str, epoch: int, entries: DataFrame | None = None, **stats: int) -> None:
    """Write the ledger row(s) of ``epoch``: the last write of a micro-batch.

    Either pass ``entries`` (a DataFrame of per-batch counts) or scalar
    ``stats``; both are stored with the epoch number.
    """
    if entries is None:
        names = sorted(stats)
        schema = ", ".join(f"{n} BIGINT" for n in names) or "n_rows BIGINT"
        values = tuple(int(stats[n]) for n in names) or (0,)
        entries = spark.createDataFrame([values], schema)
    write_epoch(entries, ledger, epoch)


def committed(spark: SparkSession, ledger: str, schema: str, before: int | None = None) -> DataFrame:
    """Ledger rows of committed epochs, optionally only those before epoch ``before``."""
    rows = read_or_empty(spark, ledger, f"{schema}, epoch BIGINT")
    return rows if before is None else rows.where(F.col("epoch") < before)


def is_committed(spark: SparkSession, ledger: str, epoch: int) -> bool:
    """Whether ``epoch`` has its ledger row; reads only that epoch's folder."""
    return bool(read_or_empty(spark, f"{ledger}/epoch={epoch}", "n BIGINT").limit(1).collect())


def committed_only(spark: SparkSession, path: str, schema: str, ledger: DataFrame) -> DataFrame:
    """Rows of the epoch-partitioned table at ``path`` whose epoch is in ``ledger`` (from :func:`committed`).

    Readers use this to never see a half-written micro-batch. The ledger is
    listed before the data: every epoch in that listing had all of its data
    folders in place before its ledger row was written, so the data listing
    that follows holds all of them. Rows of later epochs are dropped.
    """
    data = read_or_empty(spark, path, f"{schema}, epoch BIGINT")
    return data.join(ledger.select("epoch").distinct(), "epoch", "left_semi")


def write_state(state: DataFrame, path: str, epoch: int) -> None:
    """Write what a job knows after ``epoch``, whole. It takes the place of the state of ``KEPT_STATES`` epochs ago."""
    turn = F.lit(epoch % KEPT_STATES)
    overwrite_partitions(state.withColumn("epoch", F.lit(epoch).cast("bigint")).withColumn("turn", turn), path, ["turn"])


def read_state(spark: SparkSession, path: str, schema: str, epoch: int | None) -> DataFrame:
    """The state that :func:`write_state` left after ``epoch``; an empty one for None or before the first epoch."""
    turn = 0 if epoch is None else epoch % KEPT_STATES
    rows = read_or_empty(spark, f"{path}/turn={turn}", f"{schema}, epoch BIGINT")
    return rows.where(F.col("epoch") == F.lit(epoch).cast("bigint")).drop("epoch")


def last_epoch(spark: SparkSession, ledger: str) -> int | None:
    """The latest committed epoch."""
    return committed(spark, ledger, "n_rows BIGINT").agg(F.max("epoch").alias("e")).first()["e"]
