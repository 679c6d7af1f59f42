"""Monitoring reports that span the three line feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.batches import MICROS_PER_HOUR, interval_start
from rivulet.functions.parsing import STATUS_BAD, STATUS_OK, indexed_line, number_line
from rivulet.sources.feeds import INDEXED_LINES, LINE_FEEDS, NUMBER_LINES, read_deliveries, read_table


def line_status(source: str, line_col: str = "line") -> F.Column:
    """Status of a raw line under its feed's rules: ok, bad or (generator lines only) rejected."""
    if source == NUMBER_LINES:
        valid, _ = number_line(line_col)
        return F.when(valid, F.lit(STATUS_OK)).otherwise(F.lit(STATUS_BAD))
    if source == INDEXED_LINES:
        status, _, _ = indexed_line(line_col)
        return status
    raise ValueError(f"no line rules for {source!r}")


def bad_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per feed, arrival hour and status, for the number and generator feeds."""
    parts = []
    for source in (NUMBER_LINES, INDEXED_LINES):
        rows = read_deliveries(spark, tables_dir, source, "arrival_ts", "line")
        parts.append(
            rows.select(
                F.lit(source).alias("source"),
                interval_start("arrival_ts", MICROS_PER_HOUR).alias("hour_start"),
                line_status(source).alias("status"),
            )
        )
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("source", "hour_start", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows received against distinct lines, per feed and arrival hour.

    Distinct lines are counted from a (source, hour, line_id) pre-aggregate,
    so repeats collapse in the partial step and no hour is one task.
    """
    parts = [
        read_table(spark, tables_dir, source).select(
            F.lit(source).alias("source"),
            interval_start("arrival_ts", MICROS_PER_HOUR).alias("hour_start"),
            "line_id",
        )
        for source in LINE_FEEDS
    ]
    per_line = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("source", "hour_start", "line_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    report = per_line.groupBy("source", "hour_start").agg(
        F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_lines")
    )
    return report.withColumn("n_repeated", F.col("n_rows") - F.col("n_lines"))
