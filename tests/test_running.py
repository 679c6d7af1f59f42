"""Running aggregates and distances between distributions against plain versions."""

from __future__ import annotations

import random

import pytest

from rivulet.operators.distributions import largest_gaps
from rivulet.operators.running import running
from rivulet.plans import indexed_feed, sample_quality
from support import at, write_tables


@pytest.mark.parametrize("current", [True, False])
@pytest.mark.parametrize("parts", [1, 5, 40])
def test_running_aggregates(spark, current, parts):
    rng = random.Random(parts)
    rows = [(rng.choice([None, "a", "a", "a", "b"]), i, rng.choice([None, *range(-9, 9)])) for i in range(150)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "g string, i long, v long")
    found = running(df, ["i"], {"total": ("sum", "v"), "high": ("max", "v"), "low": ("min", "v")}, within=["g"],
                    current=current, num_partitions=parts)
    for row in found.collect():
        seen = [v for g, i, v in rows if g == row["g"] and i < row["i"] + current and v is not None]
        assert (row["total"], row["high"], row["low"]) == ((sum(seen), max(seen), min(seen)) if seen else (None,) * 3)
    assert found.count() == len(rows)


def test_largest_gaps(spark):
    rng = random.Random(4)
    population = [(p, rng.randrange(20)) for p in "ab" for _ in range(60)]
    samples = [(p, s, rng.randrange(-2, 23)) for p in "ab" for s in range(3) for _ in range(5)]
    samples += [("a", 9, v) for p, v in population if p == "a"] + [("none", 1, 5)]
    found = largest_gaps(spark.createDataFrame(population, "p string, x long"),
                         spark.createDataFrame(samples, "p string, s long, x long"), "x", ["p"], ["s"]).collect()

    def gap(whole, own):
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        return max(abs(share(whole, x) - share(own, x)) for x in range(-3, 24))

    expected = {(p, s): gap([v for q, v in population if q == p], [v for q, t, v in samples if (q, t) == (p, s)])
                for p, s, _ in samples if p != "none"}
    assert {(r["p"], r["s"]): r["gap"] for r in found} == pytest.approx(expected)
    assert expected["a", 9] == 0


def test_lines_out_of_order_in_one_instant(spark, workdir):
    order = [3, 1, 4, 4, 2, 9, 5]
    lines = [(i, 1, "host", at(0), f"7 {idx}") for i, idx in enumerate(order)] + [(99, 2, "host", at(0), "7 1")]
    tables = write_tables(spark, workdir, indexed_lines=lines + lines[:2])
    found = {tuple(r) for r in indexed_feed.out_of_order_report(spark, tables).collect()}
    assert found == {(1, 7, 3, 4), (2, 1, 0, 0)}


def test_drift_against_the_last_hour_with_values(spark, workdir):
    hours = {0: [1, 2], 3: [1, 2], 4: [8, 9, 1, 2]}
    lines = [(h * 10 + i, "meter-001", at(h * 3600 + i), str(v)) for h, own in hours.items() for i, v in enumerate(own)]
    tables = write_tables(spark, workdir, number_lines=lines)
    found = sorted(tuple(r)[1:] for r in sample_quality.value_drift_job(spark, tables).collect())
    assert found == [(at(0), 2, 0, None), (at(3 * 3600), 2, 2, 0.0), (at(4 * 3600), 4, 4, 0.5)]


def test_fit_of_samples_over_empty_feeds(spark, workdir):
    plans = [(1, "number_lines", 5, 42, "uniform", 10, None), (2, "indexed_lines", 5, 42, "nofill", 10, 0)]
    tables = write_tables(spark, workdir, sample_plans=plans, number_lines=[(1, "meter-001", at(0), "4")], indexed_lines=[])
    found = sorted(tuple(r) for r in sample_quality.sample_fit_report(spark, tables).collect())
    assert found == [(1, "uniform", 1, 1, 0.0, 0.0), (2, "nofill", 0, 0, None, None)]
