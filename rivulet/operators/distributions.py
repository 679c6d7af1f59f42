"""How far samples stray from what they were drawn from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.running import running


def largest_gaps(population: DataFrame, samples: DataFrame, point: str, of: Sequence[str],
                 sample: Sequence[str] = ()) -> DataFrame:
    """For each sample, the largest difference between its cumulative distribution and its population's, as ``gap``.

    Columns ``of`` name a population, and ``sample`` tells its samples apart; neither may be null. The gap is the
    Kolmogorov-Smirnov distance: the largest difference, over all x, between the shares of rows with ``point`` <= x.
    Between two values of a sample its own share stands still while the population's grows, so the largest difference
    is at a sampled value or right below one. Equal values are counted first; then one pass over the sorted counts
    serves all samples. Samples whose population is empty are left out.
    """
    own = samples.groupBy(*of, *sample, point).agg(F.count(F.lit(1)).alias("n")).withColumn("sampled", F.lit(True))
    nowhere = [F.lit(None).cast(samples.schema[c].dataType).alias(c) for c in sample]
    all_points = population.select(*of, point, F.lit(1).alias("n")).unionByName(own.select(*of, point, F.lit(0).alias("n")))
    whole = all_points.groupBy(*of, point).agg(F.sum("n").alias("n")).select(
        *of, *nowhere, point, "n", F.lit(False).alias("sampled"))
    counted = running(own.unionByName(whole), [point], {"upto": ("sum", "n")}, within=[*of, "sampled", *sample])
    counted = counted.checkpoint()  # read four times

    def shares(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        total = rows.groupBy(*keys).agg(F.max("upto").alias("total")).where("total > 0")
        return rows.join(total, list(keys)).select(
            *keys, point, (F.col("upto") / F.col("total")).alias(f"{name}_upto"),
            ((F.col("upto") - F.col("n")) / F.col("total")).alias(f"{name}_below"))

    sampled = shares(counted.where("sampled"), [*of, *sample], "own")
    both = sampled.join(shares(counted.where("not sampled"), of, "all"), [*of, point])
    gap = F.greatest(F.abs(F.col("own_upto") - F.col("all_upto")), F.abs(F.col("own_below") - F.col("all_below")))
    return both.groupBy(*of, *sample).agg(F.max(gap).alias("gap"))
