"""Sampling plans: a settings table saying which feed to sample, how, and how often to report.

Plans are configuration: a handful of rows that do not grow with the data.
Every valid plan runs in one job: the plans are broadcast (after checking
their number) and joined to the rows of their source feed, so each row is
evaluated once per plan on its own feed with that plan's size, seed and
mode, and one aggregate keeps every plan's reservoirs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.reservoir import MODES, decision_columns, hold_slots, printed_histories
from rivulet.plans.indexed_feed import ok_lines
from rivulet.plans.number_feed import indexed_numbers
from rivulet.sources.feeds import INDEXED_LINES, NUMBER_LINES, SAMPLE_PLANS, read_table

SAMPLED_TABLES = (NUMBER_LINES, INDEXED_LINES)


def _holds(condition: F.Column) -> F.Column:
    return F.coalesce(condition, F.lit(False))


def validate_plans(plans: DataFrame) -> DataFrame:
    """One row per distinct plan id: ``plan_id, valid, mode, reason`` plus the plan's settings.

    Identical repeated rows count once; a plan id with differing rows is
    invalid. ``mode`` is trimmed and lower-cased; ``reason`` names the first
    failed rule.
    """
    rows = plans.distinct()
    per_plan = rows.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.first("source_table").alias("source_table"),
        F.first("k").alias("k"),
        F.first("seed").alias("seed"),
        F.first("mode").alias("raw_mode"),
        F.first("batch_seconds").alias("batch_seconds"),
        F.first("pad").alias("pad"),
    )
    mode = F.lower(F.regexp_replace(F.col("raw_mode"), r"^\s+|\s+$", ""))
    reason = (
        F.when(F.col("n_versions") > 1, F.lit("plan_id has conflicting rows"))
        .when(~_holds(F.col("source_table").isin(*SAMPLED_TABLES)), F.lit("source_table cannot be sampled"))
        .when(~_holds(F.col("k") >= 1), F.lit("k is below 1 or missing"))
        .when(F.col("seed").isNull(), F.lit("seed is missing"))
        .when(~_holds(F.col("batch_seconds") >= 1), F.lit("batch_seconds is below 1 or missing"))
        .when(~_holds(mode.isin(*MODES)), F.lit("mode is not uniform, nofill or recency"))
    )
    valid = reason.isNull()
    return per_plan.select(
        "plan_id",
        valid.alias("valid"),
        F.when(valid, mode).alias("mode"),
        reason.alias("reason"),
        "source_table",
        "k",
        "seed",
        "batch_seconds",
        "pad",
    )


def sample_plan_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which plans can run, with their normalised mode, and why the others cannot."""
    return validate_plans(read_table(spark, tables_dir, SAMPLE_PLANS)).select("plan_id", "valid", "mode", "reason")


def runnable_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid plans."""
    return validate_plans(read_table(spark, tables_dir, SAMPLE_PLANS)).where(F.col("valid")).drop("valid", "reason")


def with_plans(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Each row with every plan of its ``source_table``.

    The plans are copied over salt keys, so that plans too many to broadcast don't send a whole feed to one task.
    """
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = plans.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("line_id"), F.lit(salts)).cast("int"))
    return salted.join(copies, ["source_table", "_salt"]).drop("_salt")


def plan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sampled feeds as one table of ``source_table, conn_id, line_id, arrival_ts, value, idx``.

    The number feed is indexed by arrival over the whole table (one
    reservoir, ``conn_id`` null); generator lines keep their own index per
    connection.
    """
    numbers = indexed_numbers(spark, tables_dir).select(
        F.lit(NUMBER_LINES).alias("source_table"),
        F.lit(None).cast("bigint").alias("conn_id"),
        "line_id",
        "arrival_ts",
        "value",
        "idx",
    )
    generated = ok_lines(spark, tables_dir, "arrival_ts").select(
        F.lit(INDEXED_LINES).alias("source_table"), "conn_id", "line_id", "arrival_ts", "value", "idx"
    )
    return reduce(DataFrame.unionByName, [numbers, generated])


def held_samples(rows: DataFrame, plans: DataFrame, payload: Sequence[str] = ("value",)) -> DataFrame:
    """The final reservoirs of all ``plans`` over :func:`plan_rows`: one row per (plan, connection, slot) held."""
    joined = with_plans(rows, plans)
    d = decision_columns(F.col("idx"), F.col("k"), F.col("seed"), F.col("mode"))
    admitted = joined.where(d["admitted"]).withColumn("slot", d["slot"])
    return hold_slots(admitted, ["plan_id", "conn_id", "slot"], payload=payload)


def plan_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final reservoir of every valid plan: one row per (plan, connection, slot) held."""
    held = held_samples(plan_rows(spark, tables_dir), runnable_plans(spark, tables_dir))
    return held.select("plan_id", "conn_id", "slot", "idx", "value", "line_id")


def plan_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid plan, the printed sample after every batch of the plan's own interval.

    Batches are numbered from the earliest arrival in the plan's source table.
    The number-feed reservoir reports every batch from 1 to the table's last;
    a generator connection reports every batch from its first to its last
    well-formed delivery. Slots not yet held print the plan's ``pad`` and are
    left out when ``pad`` is null.
    """
    origins = reduce(
        DataFrame.unionByName,
        [
            read_table(spark, tables_dir, t).select(
                F.lit(t).alias("source_table"),
                F.min(F.unix_micros("arrival_ts")).alias("first_us"),
                F.max(F.unix_micros("arrival_ts")).alias("last_us"),
            )
            for t in SAMPLED_TABLES
        ],
    )
    plans = runnable_plans(spark, tables_dir).join(F.broadcast(origins), "source_table")
    interval = F.col("batch_seconds") * F.lit(1_000_000)

    def batch_of(us: F.Column) -> F.Column:
        return (F.floor(us / interval) - F.floor(F.col("first_us") / interval) + 1).cast("bigint")

    feeds = plan_rows(spark, tables_dir)
    rows = with_plans(feeds, plans)
    rows = rows.withColumn("batch_no", batch_of(F.unix_micros("arrival_ts")))
    d = decision_columns(F.col("idx"), F.col("k"), F.col("seed"), F.col("mode"))
    admitted = rows.where(d["admitted"]).withColumn("slot", d["slot"])

    number_spans = plans.where(F.col("source_table") == NUMBER_LINES).select(
        "plan_id", F.lit(None).cast("bigint").alias("conn_id"), F.lit(1).cast("bigint").alias("lo"),
        batch_of(F.col("last_us")).alias("hi"), "k", "pad",
    )
    connections = feeds.where(F.col("source_table") == INDEXED_LINES).groupBy("source_table", "conn_id").agg(
        F.min(F.unix_micros("arrival_ts")).alias("from_us"), F.max(F.unix_micros("arrival_ts")).alias("to_us"))
    conn_spans = with_plans(connections.withColumn("line_id", F.col("conn_id")), plans).select(
        "plan_id", "conn_id", batch_of(F.col("from_us")).alias("lo"), batch_of(F.col("to_us")).alias("hi"), "k", "pad")
    return printed_histories(admitted, number_spans.unionByName(conn_spans), group_by=["plan_id", "conn_id"])
