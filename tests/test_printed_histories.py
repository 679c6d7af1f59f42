"""Printed samples that are put together only where they change."""

from __future__ import annotations

import pytest

from rivulet.operators.intervals import group_spine
from rivulet.operators.reservoir import admitted_rows, printed_histories, printed_samples, snapshots


@pytest.mark.parametrize("mode", ["uniform", "nofill", "recency"])
@pytest.mark.parametrize("pad", [None, -1])
def test_same_samples_as_after_every_batch(spark, mode, pad):
    # Late lines: the order of positions is not that of batches. One group has no key.
    rows = [(g, i, i * 7 % 40 // 3 * 2 + 3, i * 10, i) for g in (None, 1) for i in range(1, 60)]
    lines = spark.createDataFrame(rows, "conn long, idx long, batch_no long, value long, line_id long")
    admitted = admitted_rows(lines, 5, 42, mode)
    spans = spark.createDataFrame([(None, 1, 33, 5, pad), (1, 1, 40, 5, pad)], "conn long, lo long, hi long, k long, pad long")
    spine = group_spine(spans, ["conn", "k", "pad"], "lo", "hi", "batch_no")
    held = snapshots(admitted, spine.select("conn", "batch_no", "k"), "k", group_by=["conn"], payload=["value"])
    expected = printed_samples(held, spine, "k", group_by=["conn"], pad="pad")
    found = printed_histories(admitted, spans, group_by=["conn"])
    assert found.columns == expected.columns and found.count() == 73
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_empty_slots_are_not_laid_out(spark):
    # A grid of two billion slots would not end.
    admitted = spark.createDataFrame([(1, 1, 1, 7, 1, 0)], "conn long, idx long, batch_no long, value long, line_id long, slot long")
    spans = spark.createDataFrame([(1, 1, 3, 2_000_000_000, None)], "conn long, lo long, hi long, k long, pad long")
    rows = printed_histories(admitted, spans, group_by=["conn"]).collect()
    assert sorted((r["batch_no"], r["sample_text"]) for r in rows) == [(1, "7"), (2, "7"), (3, "7")]
