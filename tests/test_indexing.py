"""Gap-free indexes against a brute-force numbering, with a hot group and null groups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.operators.indexing import gap_free_index
from rivulet.operators.intervals import running_sum, silent_runs


def test_global_index_is_gap_free_in_order(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("ts"), F.col("id").alias("line_id")
    )
    got = {r["line_id"]: r["idx"] for r in gap_free_index(df, ["ts", "line_id"], start=100, num_partitions=13).collect()}
    ordered = sorted(((i * 7919 % 5000, i) for i in range(5000)))
    assert got == {line: 101 + pos for pos, (_, line) in enumerate(ordered)}


def test_group_index_with_hot_and_null_groups(spark):
    # A third of the rows in group "hot", some rows with a null group.
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else (None if i % 10 == 1 else f"g{i % 5}")
        rows.append((group, (i * 37) % 1000, i))
    df = spark.createDataFrame(rows, "grp STRING, ts BIGINT, line_id BIGINT")
    got = {r["line_id"]: r["idx"] for r in gap_free_index(df, ["ts", "line_id"], within=["grp"], num_partitions=7).collect()}
    expected = {}
    for group in {r[0] for r in rows}:
        members = sorted((ts, line) for g, ts, line in rows if g == group)
        for pos, (_, line) in enumerate(members):
            expected[line] = pos + 1
    assert got == expected


def test_empty_input_gives_empty_index(spark):
    df = spark.createDataFrame([], "ts BIGINT, line_id BIGINT")
    assert gap_free_index(df, ["ts", "line_id"]).count() == 0


def test_running_sum_crosses_blocks(spark):
    df = spark.range(1, 2001).select(F.col("id").alias("b"), (F.col("id") % 3).alias("v"), (F.col("id") % 2).alias("g"))
    got = {(r["g"], r["b"]): r["t"] for r in running_sum(df, "b", "v", "t", within=["g"], block=64).collect()}
    totals = {0: 0, 1: 0}
    for b in range(1, 2001):
        totals[b % 2] += b % 3
        assert got[(b % 2, b)] == totals[b % 2]


def test_silent_runs(spark):
    nonempty = spark.createDataFrame([(3,), (4,), (8,), (9,), (12,)], "batch_no BIGINT")
    runs = sorted(tuple(r) for r in silent_runs(nonempty, "batch_no", 12).collect())
    assert runs == [(1, 2), (5, 7), (10, 11)]


def _brute_runs(present: set[int], last: int) -> list[tuple[int, int]]:
    runs, start = [], None
    for b in range(1, last + 1):
        if b not in present and start is None:
            start = b
        if b in present and start is not None:
            runs.append((start, b - 1))
            start = None
    if start is not None:
        runs.append((start, last))
    return runs


@pytest.mark.parametrize("block", [1, 3, 4, 64])
def test_silent_runs_across_blocks_match_a_scan(spark, block):
    # Gaps that start, end and span several blocks, a silent tail and a silent head.
    present = {5, 6, 7, 8, 13, 14, 30, 31, 32, 33, 34, 35, 36, 50}
    nonempty = spark.createDataFrame([(b,) for b in sorted(present)], "batch_no BIGINT")
    got = sorted(tuple(r) for r in silent_runs(nonempty, "batch_no", 60, block=block).collect())
    assert got == _brute_runs(present, 60)
