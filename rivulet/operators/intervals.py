"""Per-interval aggregates, spines of interval numbers and running totals.

A *spine* is the table of every interval number in a range, empty intervals
included; per-interval aggregates are left-joined onto it so that silent
intervals report zeros instead of disappearing. Spines are built with
``spark.range`` (or ``sequence`` per group), so their size depends on the
time span and interval length, never on the number of rows.

Running totals use a two-level prefix sum: a window inside fixed-size blocks
of consecutive intervals, plus the sum of all earlier blocks from a small
per-block table. No window ever sees all intervals in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Intervals per block of the two-level running total.
RUNNING_BLOCK = 4096


def number_spine(spark: SparkSession, first: int, last: int, name: str = "batch_no") -> DataFrame:
    """Every integer from ``first`` to ``last`` (inclusive) as BIGINT column ``name``."""
    if last < first:
        return spark.range(0).select(F.col("id").alias(name))
    return spark.range(first, last + 1).select(F.col("id").alias(name))


def group_spine(bounds: DataFrame, group_by: Sequence[str], lo: str, hi: str, name: str) -> DataFrame:
    """Per group row, every integer from column ``lo`` to column ``hi`` as column ``name``."""
    return bounds.select(*group_by, F.explode(F.sequence(F.col(lo), F.col(hi))).alias(name))


def running_sum(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    *,
    within: Sequence[str] = (),
    block: int = RUNNING_BLOCK,
) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over this and all earlier rows of the group.

    ``order_col`` must be an integer column that is unique within each group
    (an interval number). Rows are cut into blocks of ``block`` consecutive
    numbers; the window runs inside (group, block) and a small table of block
    totals supplies the sum of earlier blocks.
    """
    groups = list(within)
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("bigint")
    staged = df.withColumn("__blk", blk)
    inside = Window.partitionBy(*groups, "__blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("__in", F.sum(value_col).over(inside))
    totals = staged.groupBy(*groups, "__blk").agg(F.sum(value_col).alias("__t"))
    before = Window.partitionBy(*groups).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias(f"__o_g{i}") for i, g in enumerate(groups)],
        F.col("__blk").alias("__o_blk"),
        F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"),
    )
    cond = [staged["__blk"] == offsets["__o_blk"]] + [
        staged[g].eqNullSafe(offsets[f"__o_g{i}"]) for i, g in enumerate(groups)
    ]
    out = staged.join(offsets, cond, "inner")
    return out.select(
        *[staged[c] for c in df.columns if c != out_col],
        (F.col("__in") + F.col("__off")).cast("bigint").alias(out_col),
    )


def silent_runs(nonempty: DataFrame, batch_col: str, last_batch: int, *, block: int = RUNNING_BLOCK) -> DataFrame:
    """Maximal runs of consecutive batch numbers in ``1 .. last_batch`` absent from ``nonempty``.

    ``nonempty`` lists distinct batch numbers that had data. Each non-empty
    batch looks at the next non-empty one; a gap between them is a run. The
    next one is found inside blocks of ``block`` consecutive numbers, and for
    the last batch of a block it is the first batch of the next non-empty
    block, from a table with one row per block.
    """
    nums = nonempty.select(F.col(batch_col).cast("bigint").alias("b"))
    # Batch 0 stands for "before the first batch" so a leading run is found too.
    marks = nums.unionByName(nums.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("b"))).distinct()
    staged = marks.withColumn("__blk", F.floor(F.col("b") / F.lit(block)).cast("bigint"))
    inside = Window.partitionBy("__blk").orderBy("b")
    staged = staged.withColumn("__nb", F.lead("b").over(inside))
    firsts = staged.groupBy("__blk").agg(F.min("b").alias("__first"))
    following = Window.orderBy("__blk")
    nexts = firsts.select(F.col("__blk").alias("__o_blk"), F.lead("__first").over(following).alias("__next"))
    joined = staged.join(nexts, staged["__blk"] == nexts["__o_blk"], "inner")
    with_next = joined.select("b", F.coalesce(F.col("__nb"), F.col("__next")).alias("nb"))
    return with_next.where(
        (F.col("nb").isNotNull() & (F.col("nb") > F.col("b") + 1))
        | (F.col("nb").isNull() & (F.col("b") < F.lit(last_batch)))
    ).select(
        (F.col("b") + 1).alias("first_batch"),
        F.coalesce(F.col("nb") - 1, F.lit(last_batch).cast("bigint")).alias("last_batch"),
    )
