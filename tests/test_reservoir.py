"""Reservoir sampling against fixed small cases and against a plain sequential loop."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rivulet.operators.intervals import number_spine
from rivulet.operators.reservoir import (
    MODES,
    admitted_rows,
    merge_reservoirs,
    printed_samples,
    reservoir_sample,
    snapshots,
)


def h(seed: int, tag: str, i: int) -> int:
    return int(hashlib.md5(f"{seed}:{tag}:{i}".encode()).hexdigest()[:13], 16)


def sequential_reservoir(n: int, k: int, seed: int, mode: str) -> dict[int, int]:
    """Slot -> idx after feeding idx 1..n one at a time, as a single-threaded sampler would."""
    slots: dict[int, int] = {}
    for i in range(1, n + 1):
        u = h(seed, "admit", i) / 2**52
        drawn = h(seed, "slot", i) % k
        if mode == "nofill":
            if u < k / i:
                slots[drawn] = i
        elif i <= k:
            slots[i - 1] = i
        elif (mode == "uniform" and u < k / i) or (mode == "recency" and u > k / i):
            slots[drawn] = i
    return slots


def small_batches(spark):
    rows = [((i - 1) // 4 + 1, i, 10 * i, 1000 + i) for i in range(1, 13)]
    return spark.createDataFrame(rows, "batch_no BIGINT, idx BIGINT, value BIGINT, line_id BIGINT")


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("uniform", ["10 20 30 40", "70 50 30 40", "110 50 30 100"]),
        ("nofill", ["30 0 10 40", "70 50 10 40", "110 50 10 100"]),
        ("recency", ["10 20 30 40", "60 80 30 40", "60 120 30 40"]),
    ],
)
def test_snapshots_after_each_batch(spark, mode, expected):
    admitted = admitted_rows(small_batches(spark), 4, 42, mode)
    spine = number_spine(spark, 1, 3)
    held = snapshots(admitted, spine, 4, payload=["value"])
    printed = printed_samples(held, spine, 4, pad=0).orderBy("batch_no").collect()
    assert [r["sample_text"] for r in printed] == expected


def test_snapshots_do_not_depend_on_arrival_order(spark):
    rows = small_batches(spark)
    reversed_batches = rows.withColumn("batch_no", F.lit(4) - F.col("batch_no"))
    # Reversed delivery: the highest index still wins each slot.
    final = reservoir_sample(reversed_batches, 4, 42, "uniform", payload=["value"]).orderBy("slot").collect()
    assert [r["value"] for r in final] == [110, 50, 30, 100]


@pytest.mark.parametrize("mode", MODES)
@pytest.mark.parametrize("n, k, seed", [(0, 3, 1), (2, 5, 7), (1, 1, 3), (300, 1, 9), (500, 7, 42), (2000, 25, 5)])
def test_matches_sequential_loop(spark, mode, n, k, seed):
    df = spark.range(1, n + 1).select(F.col("id").alias("idx"), (F.col("id") * 3).alias("value"), F.col("id").alias("line_id"))
    got = {r["slot"]: r["idx"] for r in reservoir_sample(df, k, seed, mode, payload=["value"]).collect()}
    assert got == sequential_reservoir(n, k, seed, mode)


def test_uniform_sample_has_min_k_n_distinct_rows(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("idx"), F.lit(None).cast("bigint").alias("value"), F.col("id").alias("line_id"))
    rows = reservoir_sample(df, 10, 42, "uniform", payload=["value"]).collect()
    assert len(rows) == 10
    assert len({r["line_id"] for r in rows}) == 10


def test_merging_partials_of_disjoint_ranges_gives_whole_sample(spark):
    df = spark.range(1, 5001).select(F.col("id").alias("idx"), (F.col("id") % 97).alias("value"), F.col("id").alias("line_id"))
    whole = {tuple(r) for r in reservoir_sample(df, 10, 3, "uniform", payload=["value"]).collect()}
    parts = reservoir_sample(df.withColumn("part", F.col("idx") % 7), 10, 3, "uniform", group_by=["part"], payload=["value"])
    merged = {tuple(r) for r in merge_reservoirs(parts.drop("part"), payload=["value"]).select("slot", "idx", "line_id", "value").collect()}
    assert merged == whole


def test_rejects_undefined_settings(spark):
    df = spark.range(1, 3).select(F.col("id").alias("idx"), F.col("id").alias("line_id"))
    with pytest.raises(ValueError):
        reservoir_sample(df, 0, 1, "uniform")
    with pytest.raises(ValueError):
        reservoir_sample(df, 3, 1, "weighted")


def test_inclusion_frequencies_follow_the_formulas(spark):
    """Over many seeds, each position's chance of being kept matches the mode's formula."""
    n, k, seeds = 100, 10, 3000
    grid = spark.range(seeds).select(F.col("id").alias("seed"), F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(n).cast("bigint"))).alias("idx"))
    seed_text = F.col("seed").cast("string")
    u = F.conv(F.substring(F.md5(F.concat(seed_text, F.lit(":admit:"), F.col("idx").cast("string"))), 1, 13), 16, 10).cast("double") / 2**52
    drawn = F.conv(F.substring(F.md5(F.concat(seed_text, F.lit(":slot:"), F.col("idx").cast("string"))), 1, 13), 16, 10).cast("bigint") % k
    admitted = grid.where((F.col("idx") <= k) | (u < F.lit(float(k)) / F.col("idx"))).withColumn(
        "slot", F.when(F.col("idx") <= k, F.col("idx") - 1).otherwise(drawn)
    )
    held = admitted.groupBy("seed", "slot").agg(F.max("idx").alias("idx"))
    freq = {r["idx"]: r["c"] / seeds for r in held.groupBy("idx").agg(F.count("*").alias("c")).collect()}
    se = (0.1 * 0.9 / seeds) ** 0.5
    for i in (1, 10, 50, 90, 100):
        assert abs(freq.get(i, 0.0) - 0.1) < 5 * se
