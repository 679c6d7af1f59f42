"""Jobs that turn generator specs into feeds, reports and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.batches import MICROS_PER_SECOND
from rivulet.operators.intervals import group_spine, running_sum
from rivulet.operators.reservoir import UNIFORM, check_settings, reservoir_sample
from rivulet.sources.feeds import GENERATOR_SPECS, read_table
from rivulet.sources.generators import (
    KIND_SEQUENCE,
    feed_lines,
    indexed_feed,
    sequence_feed,
    validate_specs,
    valid_specs,
)
from rivulet.sources.tables import read_partitions, write_partitions
from rivulet.workspace import scratch_dir

TEN_SECONDS = 10 * MICROS_PER_SECOND


def generator_spec_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spec classed indexed, sequence or invalid, with its rate and event spacing."""
    return validate_specs(read_table(spark, tables_dir, GENERATOR_SPECS))


def indexed_generator_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Produce every valid indexed spec's feed as a table and as ``"<value> <idx>"`` text lines.

    Invalid specs are written to a report instead of failing the job.
    """
    out = out_dir or scratch_dir(spark, "indexed_generator_job")
    specs = read_table(spark, tables_dir, GENERATOR_SPECS)
    validate_specs(specs).where(~F.col("valid")).write.parquet(f"{out}/invalid_specs")
    feed = indexed_feed(specs)
    write_partitions(feed.select("idx", "value", "ts", "spec_id"), f"{out}/feed", ["spec_id"])
    written = read_partitions(spark, f"{out}/feed", "idx BIGINT, value BIGINT, ts TIMESTAMP, spec_id BIGINT")
    lines = feed_lines(written).repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "spec_id", "idx")
    lines.sortWithinPartitions("spec_id", "idx").select("spec_id", "line").write.partitionBy(
        "spec_id"
    ).text(f"{out}/lines")
    return written.select("spec_id", "idx", "value", "ts")


def sequence_generator_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Produce every valid sequence spec's counting feed 2, 3, 4, ... with emission times."""
    return sequence_feed(read_table(spark, tables_dir, GENERATOR_SPECS))


def sequence_interval_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sequence spec and 10-second batch from its start: events, sum and running count.

    Every batch from 1 to the spec's last is reported, empty ones with zeros.
    """
    specs = read_table(spark, tables_dir, GENERATOR_SPECS)
    feed = sequence_feed(specs).join(specs.select("spec_id", "start_ts"), "spec_id")
    batched = feed.withColumn(
        "batch_no",
        ((F.unix_micros("ts") - F.unix_micros("start_ts")) / F.lit(TEN_SECONDS)).cast("bigint") + 1,
    )
    per_batch = batched.groupBy("spec_id", "batch_no").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").cast("bigint").alias("batch_sum")
    )
    seq = valid_specs(specs, KIND_SEQUENCE).where(F.col("n_events") > 0)
    bounds = seq.select(
        "spec_id",
        F.lit(1).cast("bigint").alias("lo"),
        (((F.col("n_events") - 1) * F.col("step_us")) / F.lit(TEN_SECONDS)).cast("bigint") + 1,
    ).toDF("spec_id", "lo", "hi")
    spine = group_spine(bounds, ["spec_id"], "lo", "hi", "batch_no")
    filled = spine.join(per_batch, ["spec_id", "batch_no"], "left").select(
        "spec_id",
        "batch_no",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("batch_sum", F.lit(0)).cast("bigint").alias("batch_sum"),
    )
    return running_sum(filled, "batch_no", "n", "element_count", within=["spec_id"]).select(
        "spec_id", "batch_no", "n", "batch_sum", "element_count"
    )


def generated_sample(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """A uniform k-row reservoir sample of each valid indexed spec's generated feed."""
    check_settings(k, UNIFORM)
    feed = indexed_feed(read_table(spark, tables_dir, GENERATOR_SPECS))
    sample = reservoir_sample(feed, k, seed, UNIFORM, group_by=["spec_id"], tiebreak=(), payload=["value"])
    return sample.select("spec_id", "slot", "idx", "value")
