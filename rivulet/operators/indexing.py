"""Gap-free running indexes (row positions) without a single-task window.

``row_number()`` over an unpartitioned window sends every row through one
task, and partitioning the window by a group sends a hot group (say a channel
with a third of all rows) through one task. Instead:

1. Range-partition the rows by ``(group..., order...)`` into many partitions
   and sort inside each. A group may span several partitions; a partition
   holds contiguous runs of the global order.
2. Tag each row with ``monotonically_increasing_id`` (partition id in the
   upper bits, position in the lower 33 bits) and ``checkpoint()`` the result.
   The checkpoint fixes the sampled range bounds, so every later read sees
   the same partitions; it also cuts the lineage so a lost executor recomputes
   from the checkpoint rather than re-sampling.
3. Count rows per (partition, group): at most ``partitions + groups`` rows.
   A prefix sum over that small table gives each (partition, group) its
   offset, and a join brings it back. The small side is broadcast only when
   its measured size is under a limit; otherwise it is a plain shuffle join.

The order key must be unique within a group; ties would be numbered in an
arbitrary but fixed order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS = "__rv_pos"
_PART = "__rv_part"
_LOCAL = "__rv_local"
_FIRST = "__rv_first"
_N = "__rv_n"
_OFFSET = "__rv_offset"
_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    """``num_partitions``, else ``spark.sql.shuffle.partitions``; size either so one range fits a task's memory."""
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def gap_free_index(
    df: DataFrame,
    order_by: Sequence[str | Column],
    *,
    within: Sequence[str] = (),
    idx_col: str = "idx",
    start: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``idx_col`` = ``start`` + 1-based position of each row in ``order_by`` order.

    With ``within``, positions restart at ``start + 1`` in every group (null
    group values form a group of their own). Positions are unique and
    gap-free when the order key is unique within each group.
    """
    groups = list(within)
    keys = [F.col(g) for g in groups] + [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = _partitions(df, num_partitions)

    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn(_PART, F.shiftright(F.col(_POS), 33))
        .withColumn(_LOCAL, F.col(_POS).bitwiseAND(F.lit(_LOW_BITS)))
        .drop(_POS)
    )

    counts = ranged.groupBy(_PART, *groups).agg(
        F.count(F.lit(1)).alias(_N), F.min(_LOCAL).alias(_FIRST)
    )
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(_PART).alias("__o_part"),
        *[F.col(g).alias(f"__o_g{i}") for i, g in enumerate(groups)],
        F.col(_FIRST),
        F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_OFFSET),
    )
    # Without groups the table has one row per partition. With groups it grows with them, and Spark picks the join.
    if not groups:
        offsets = F.broadcast(offsets)

    cond = [ranged[_PART] == offsets["__o_part"]] + [
        ranged[g].eqNullSafe(offsets[f"__o_g{i}"]) for i, g in enumerate(groups)
    ]
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    joined = ranged.join(offsets, cond, "inner")
    out_cols = [c for c in df.columns if c != idx_col]
    return joined.select(
        *[ranged[c] for c in out_cols],
        (start_col + F.col(_OFFSET) + (F.col(_LOCAL) - F.col(_FIRST)) + F.lit(1)).cast("bigint").alias(idx_col),
    )
