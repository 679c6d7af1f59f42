"""Running sums, maxima and minima over rows in any order, however many rows a group has.

A window over a group puts the whole group into one task. Here the rows are range-partitioned by group and order, so a
large group spans many partitions. A window inside each partition gives the running value there, and a small table
with one row for each partition and group says what came before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How two partial results of an aggregate become one; either is null when it covers no value.
_MERGE = {"sum": lambda a, b: F.coalesce(a + b, a, b), "max": F.greatest, "min": F.least}


def running(
    df: DataFrame,
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
    *,
    within: Sequence[str] = (),
    current: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a column for each of ``aggregates`` (name: ``"sum"``, ``"max"`` or ``"min"``, and the column it reads).

    It covers all earlier rows of the group in ``order_by``, and the row itself if ``current``; it is null where that
    is nothing. ``order_by`` must be unique within a group. Null group values form a group of their own.
    """
    groups = list(within)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The range bounds come from a sample of the rows, so the partitions must be fixed before they are used twice.
    ranged = df.repartitionByRange(n, *groups, *order_by).withColumn("_part", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_part", *groups).orderBy(*order_by)
    inside = inside.rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    here = ranged.select("*", *[getattr(F, f)(c).over(inside).alias(f"_in_{name}") for name, (f, c) in aggregates.items()])
    parts = ranged.groupBy("_part", *groups).agg(*[getattr(F, f)(c).alias(name) for name, (f, c) in aggregates.items()])
    parts = parts.select(
        F.col("_part").alias("_p"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        *[getattr(F, f)(name).over(before).alias(f"_before_{name}") for name, (f, _) in aggregates.items()])
    same = [F.col("_part") == F.col("_p"), *[F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]]
    merged = [_MERGE[f](F.col(f"_in_{name}"), F.col(f"_before_{name}")).alias(name) for name, (f, _) in aggregates.items()]
    return here.join(parts, same).select(*[c for c in df.columns if c not in aggregates], *merged)
