"""Rows by their position in a feed's order, without sorting the feed.

A reservoir's decisions depend on positions alone, so the positions that it holds are known from the number of rows.
To find the rows there, count the rows of each short interval of the order (a tenth of a second, say): running totals
say which positions an interval covers. Only the rows of intervals that hold a wanted position are then ranked, each
interval by itself. Everything else is read once, to be counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.intervals import running_sum
from rivulet.operators.reservoir import decision_columns, hold_slots

# Positions are matched with intervals in so many equal blocks.
BLOCKS = 1 << 16


def admitted_positions(spark: SparkSession, n_rows: int, k: int, seed: int, mode: str) -> DataFrame:
    """``idx`` and ``slot`` of every admission into a k-slot reservoir over ``n_rows`` rows."""
    positions = spark.range(1, n_rows + 1).withColumnRenamed("id", "idx")
    decided = decision_columns(F.col("idx"), k, seed, mode)
    return positions.where(decided["admitted"]).select("idx", decided["slot"].alias("slot"))


def held_positions(spark: SparkSession, n_rows: int, k: int, seed: int, mode: str) -> DataFrame:
    """``idx`` and ``slot`` of the rows that a k-slot reservoir holds after ``n_rows`` rows."""
    return hold_slots(admitted_positions(spark, n_rows, k, seed, mode), ["slot"], tiebreak=()).select("idx", "slot")


def locate(positions: DataFrame, counts: DataFrame, n_rows: int) -> DataFrame:
    """Add to each position ``idx`` its ``interval`` and its ``rank`` there (from 1).

    ``counts`` has the ``n_rows`` of each non-empty ``interval``; the argument ``n_rows`` is their total.
    """
    width = F.lit(-(-n_rows // BLOCKS) or 1)
    block = lambda idx: F.floor((idx - 1) / width)
    ranges = running_sum(counts, "interval", "n_rows", "_last").withColumn("_first", F.col("_last") - F.col("n_rows") + 1)
    ranges = ranges.select("interval", "_first", "_last", F.explode(F.sequence(
        block(F.col("_first")), block(F.col("_last")))).alias("_block"))
    found = positions.withColumn("_block", block(F.col("idx"))).join(ranges, "_block")
    found = found.where(F.col("idx").between(F.col("_first"), F.col("_last")))
    return found.select(*positions.columns, "interval", (F.col("idx") - F.col("_first") + 1).alias("rank"))


def rows_at(rows: DataFrame, interval: Column, order_by: Sequence[str], located: DataFrame) -> DataFrame:
    """The rows at the positions that :func:`locate` found, with the columns of ``located`` but for its rank.

    ``interval`` gives each row the interval that ``counts`` has it in. Copies of a row count once.
    """
    located = located.checkpoint()  # read twice: to pick the rows, and to match them
    picked = rows.withColumn("interval", interval).join(located.select("interval").distinct(), "interval", "left_semi")
    inside = Window.partitionBy("interval").orderBy(*order_by)
    ranked = picked.distinct().withColumn("rank", F.row_number().over(inside))
    return ranked.join(located, ["interval", "rank"]).drop("rank")
