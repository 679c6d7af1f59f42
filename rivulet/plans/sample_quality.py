"""Reports that compare samples with the feeds they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.batches import MICROS_PER_HOUR, interval_index
from rivulet.operators.distributions import largest_gaps
from rivulet.operators.reservoir import admitted_rows, snapshots
from rivulet.operators.shuffles import tasks_for
from rivulet.plans.number_feed import channel_numbers
from rivulet.plans.sample_plans import SAMPLED_TABLES, held_samples, plan_rows, runnable_plans
from rivulet.sources.feeds import read_table


def sample_fit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each plan's final sample strays from its feed, in values and in arrival times.

    A gap is the largest difference between the two cumulative distributions: near 0 for a fair sample, near 1 for one
    that holds only recent lines, say. It is null for an empty sample.
    """
    plans = runnable_plans(spark, tables_dir)
    met = {t: plans.where(F.col("source_table") == t).count() for t in SAMPLED_TABLES}
    # Every row has two measures, and meets the plans of its feed.
    n_rows = sum(read_table(spark, tables_dir, t).count() * max(2, n) for t, n in met.items())
    with tasks_for(spark, n_rows):
        return _fit(plan_rows(spark, tables_dir), plans).checkpoint()


def _fit(rows: DataFrame, plans: DataFrame) -> DataFrame:
    held = held_samples(rows, plans, ["value", "arrival_ts"]).join(plans.select("plan_id", "source_table"), "plan_id")
    held = held.select("source_table", "plan_id", "value", "arrival_ts").checkpoint()
    measures = F.explode(F.create_map(
        F.lit("value"), F.col("value"), F.lit("arrival"), F.unix_micros("arrival_ts"))).alias("measure", "point")
    gaps = largest_gaps(rows.select("source_table", measures), held.select("source_table", "plan_id", measures), "point",
                        ["source_table", "measure"], ["plan_id"])
    gap = lambda measure: F.max(F.when(F.col("measure") == measure, F.col("gap"))).alias(f"{measure}_gap")
    n_feed = rows.groupBy("source_table").agg(F.count(F.lit(1)).alias("n_feed"))
    n_sample = held.groupBy("plan_id").agg(F.count(F.lit(1)).alias("n_sample"))
    report = plans.join(n_feed, "source_table", "left").join(n_sample, "plan_id", "left")
    report = report.join(gaps.groupBy("plan_id").agg(gap("value"), gap("arrival")), "plan_id", "left")
    return report.fillna(0, ["n_feed", "n_sample"]).select(
        "plan_id", "mode", "n_feed", "n_sample", "value_gap", "arrival_gap")


def value_drift_job(spark: SparkSession, tables_dir: str, k: int = 1000, seed: int = 42) -> DataFrame:
    """Each hour's values of every meter channel against a sample of the channel's earlier ones.

    The sample is the channel's uniform reservoir of ``k`` values as it stood when the hour began. ``value_gap`` is the
    largest difference between the two cumulative distributions, null for a channel's first hour.
    """
    rows = channel_numbers(spark, tables_dir).withColumn("hour", interval_index("arrival_ts", MICROS_PER_HOUR))
    hours = rows.groupBy("channel", "hour").agg(F.count(F.lit(1)).alias("n_values")).checkpoint()
    # What arrives in one hour is first compared with the channel's next hour that has values.
    following = F.lead("hour").over(Window.partitionBy("channel").orderBy("hour"))
    next_hours = hours.select("channel", "hour", following.alias("next_hour")).where("next_hour is not null")
    admitted = admitted_rows(rows, k, seed).join(next_hours, ["channel", "hour"]).drop("hour")
    admitted = admitted.withColumnRenamed("next_hour", "hour")
    held = snapshots(admitted, hours, k, group_by=["channel"], batch_col="hour", payload=["value"])
    held = held.select("channel", "hour", "value").checkpoint()
    n_sample = held.groupBy("channel", "hour").agg(F.count(F.lit(1)).alias("n_sample"))
    gaps = largest_gaps(rows.select("channel", "hour", "value"), held, "value", ["channel", "hour"])
    report = hours.join(n_sample, ["channel", "hour"], "left").join(gaps, ["channel", "hour"], "left")
    return report.fillna(0, ["n_sample"]).select(
        "channel", F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"), "n_values", "n_sample",
        F.col("gap").alias("value_gap"))
