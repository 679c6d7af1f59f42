"""How many rows a task gets from a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: A task takes 100 to 200 bytes for each short row that it groups or sorts.
ROWS_PER_TASK = 1_000_000
_PARTITIONS = "spark.sql.shuffle.partitions"
_COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"


@contextmanager
def tasks_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Inside this block, queries that run over ``rows`` short rows give each task about ``ROWS_PER_TASK`` of them.

    Left alone, Spark joins shuffle partitions until they have a given number of compressed bytes. Short rows compress
    so well that one task then groups many millions, which takes gigabytes. Fewer rows than a task's share change
    nothing. The session's settings are restored afterwards.
    """
    before = {name: spark.conf.get(name) for name in (_PARTITIONS, _COALESCE)}
    try:
        if rows > ROWS_PER_TASK:
            spark.conf.set(_PARTITIONS, str(max(int(before[_PARTITIONS]), -(-rows // ROWS_PER_TASK))))
            spark.conf.set(_COALESCE, "false")
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
