"""The rows that a task gets from a shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from rivulet.operators.shuffles import ROWS_PER_TASK, tasks_for


def test_rows_of_a_task_do_not_grow_with_the_input(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with tasks_for(spark, 50 * ROWS_PER_TASK):
        counts = spark.range(5000).groupBy((F.col("id") % 1000).alias("key")).count().checkpoint()
        assert counts.rdd.getNumPartitions() == 50
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
