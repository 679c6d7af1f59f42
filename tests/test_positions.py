"""Rows found by their position against a plain sort, on small feeds made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rivulet.functions.batches import interval_index
from rivulet.operators import positions
from rivulet.operators.reservoir import MODES
from rivulet.plans import number_feed
from support import at, write_tables


@pytest.mark.parametrize("blocks", [1, 7, positions.BLOCKS])
def test_rows_at_any_positions(spark, blocks, monkeypatch):
    monkeypatch.setattr(positions, "BLOCKS", blocks)
    rng = random.Random(blocks)
    rows = [(i, at(rng.choice([1, 2, 2.05, 900]) + rng.randrange(3) / 10)) for i in range(200)]
    feed = spark.createDataFrame(rows + rows[:50], "line_id long, arrival_ts timestamp")  # some lines come twice
    interval = interval_index("arrival_ts", 100_000)
    counts = feed.distinct().groupBy(interval.alias("interval")).agg(F.count("*").alias("n_rows"))
    wanted = [1, 2, 17, 100, 199, 200]
    located = positions.locate(spark.createDataFrame([(i,) for i in wanted], "idx long"), counts, len(rows))
    found = positions.rows_at(feed, interval, ["arrival_ts", "line_id"], located).collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    assert sorted((r["idx"], r["line_id"]) for r in found) == [(i, ordered[i - 1][0]) for i in wanted]


def test_held_positions_are_the_last_admitted_ones(spark):
    for mode in MODES:
        last = {r["slot"]: r["idx"] for r in positions.admitted_positions(spark, 500, 7, 3, mode).orderBy("idx").collect()}
        assert {r["slot"]: r["idx"] for r in positions.held_positions(spark, 500, 7, 3, mode).collect()} == last


def test_samples_of_an_empty_feed_and_of_one_instant(spark, workdir):
    write_tables(spark, workdir, number_lines=[(1, "meter-001", at(0), "x")])
    assert number_feed.reservoir_uniform(spark, workdir).count() == 0
    write_tables(spark, workdir, number_lines=[(i, "meter-001", at(5), str(i)) for i in range(9)])
    sample = number_feed.reservoir_uniform(spark, workdir, k=20).collect()
    assert sorted((r["slot"], r["idx"], r["line_id"]) for r in sample) == [(i, i + 1, i) for i in range(9)]
