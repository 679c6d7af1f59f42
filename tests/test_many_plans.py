"""Sampling plans in any number."""

from __future__ import annotations

from pyspark.sql import functions as F

from rivulet.plans.sample_plans import with_plans


def test_every_row_meets_every_plan_of_its_feed(spark):
    plans = spark.range(12_000).select(F.col("id").alias("plan_id"), F.lit("number_lines").alias("source_table"))
    rows = spark.range(5).select(F.col("id").alias("line_id"), F.when(F.col("id") < 3, "number_lines").otherwise(
        "indexed_lines").alias("source_table"))
    met = with_plans(rows, plans)
    assert met.count() == met.distinct().count() == 3 * 12_000
