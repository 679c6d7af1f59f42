"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.corpus import materialise


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours (the larger or the smaller ones) to the smallest of its neighbourhood."""
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = links.join(lowest, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes in ``links`` (columns ``a`` and ``b``, longs).

    Alternates large-star and small-star steps, which halve the distances to the smallest node, until nothing changes.
    Every step is written to the checkpoint folder, so plans stay short and lost executors cost one step at most.
    """
    links = materialise(links.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        links = materialise(_star(_star(links, large=True), large=False), "links")
