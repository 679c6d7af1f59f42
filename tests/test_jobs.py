"""Batch jobs over small tables written by the test, including awkward rows."""

from __future__ import annotations

import datetime as dt

import pytest

from rivulet.plans import generator_jobs, number_feed, sample_plans
from support import at, write_tables


def number_rows(lines):
    """number_lines rows from (seconds, line) pairs, one channel, ids in order."""
    return [(i + 1, "meter-001", at(s), line) for i, (s, line) in enumerate(lines)]


def test_interval_report_keeps_empty_batches_and_does_not_wrap(spark, workdir):
    lines = [(0, "1"), (4, "2"), (9, "3"), (10, "10"), (15, "-4"), (30, "2147483647"), (31, "1"), (32, " 7")]
    rows = number_rows(lines) + number_rows(lines)[:2]  # the first two lines delivered twice
    write_tables(spark, workdir, number_lines=rows)
    report = number_feed.interval_report_job(spark, workdir, out_dir=f"{workdir}/out").orderBy("batch_no").collect()
    assert [(r["batch_no"], r["batch_sum"], r["element_count"], r["n_bad"]) for r in report] == [
        (1, 6, 3, 0),
        (2, 6, 5, 0),
        (3, 0, 5, 0),
        (4, 2147483648, 7, 1),
    ]
    assert report[0]["batch_start"] == dt.datetime(2024, 1, 1, 0, 0, 0)


def test_line_index_resumes_from_its_ledger(spark, workdir):
    lines = [(0, "2"), (5, "3"), (12, "x"), (15, "3"), (25, "5"), (40, "8")]
    write_tables(spark, workdir, number_lines=number_rows(lines))
    out = f"{workdir}/out"
    number_feed.line_index_job(spark, workdir, start=100, out_dir=out, until_batch=2)
    resumed = number_feed.line_index_job(spark, workdir, start=100, out_dir=out)
    again = number_feed.line_index_job(spark, workdir, start=100, out_dir=out)
    got = sorted((r["line_id"], r["idx"], r["batch_no"]) for r in resumed.collect())
    assert got == [(1, 101, 1), (2, 102, 1), (4, 103, 2), (5, 104, 3), (6, 105, 5)]
    assert sorted((r["line_id"], r["idx"]) for r in again.collect()) == [(a, b) for a, b, _ in got]


def test_line_index_takes_lines_that_arrive_in_finished_batches(spark, workdir):
    feed = number_rows([(10, "1"), (12, "x"), (21, "2"), (23, "3"), (24, "y"), (35, "4"), (3, "5")])
    for rows in (feed[:3], feed[:6], feed, feed):
        write_tables(spark, workdir, number_lines=rows)
        index = number_feed.line_index_job(spark, workdir, out_dir=f"{workdir}/index")
    assert sorted((r["line_id"], r["idx"], r["batch_no"]) for r in index.collect()) == [
        (1, 1, 1), (3, 2, 2), (4, 3, 2), (6, 4, 3), (7, 5, 0)]
    bad = spark.read.parquet(f"{workdir}/index/quarantine").collect()
    assert sorted((r["line_id"], r["batch_no"]) for r in bad) == [(2, 1), (5, 2)]
    ledger = spark.read.parquet(f"{workdir}/index/ledger").collect()
    assert sorted((r["batch_no"], r["n_rows"], r["last_idx"]) for r in ledger) == [(0, 1, 5), (1, 1, 1), (2, 2, 3), (3, 1, 4)]


def test_line_index_quarantines_a_bad_last_batch_once(spark, workdir):
    write_tables(spark, workdir, number_lines=number_rows([(0, "1"), (12, "x"), (25, "y")]))
    for _ in range(3):
        index = number_feed.line_index_job(spark, workdir, out_dir=f"{workdir}/index")
    assert [(r["line_id"], r["idx"]) for r in index.collect()] == [(1, 1)]
    bad = spark.read.parquet(f"{workdir}/index/quarantine").collect()
    assert sorted((r["line_id"], r["batch_no"]) for r in bad) == [(2, 2), (3, 3)]


def test_empty_intervals_are_runs(spark, workdir):
    lines = [(0, "1"), (35, "2"), (41, "x"), (95, "3")]
    write_tables(spark, workdir, number_lines=number_rows(lines))
    runs = sorted(tuple(r)[:3] for r in number_feed.empty_intervals(spark, workdir).collect())
    assert runs == [(2, 3, 2), (6, 9, 4)]


def test_generated_values_follow_the_seeded_hash(spark, workdir):
    specs = [
        (1, "y", 100, 0, 5, 42, at(0)),
        (2, " N ", None, 0, 5, None, at(0)),
        (3, "maybe", 100, 10, 5, 42, at(0)),
        (4, "y", 0, 10, 5, 42, at(0)),
        (5, "n", 10, -1, 5, 1, at(0)),
        (6, "yes", 10, 10, 0, 1, at(0)),
    ]
    write_tables(spark, workdir, generator_specs=specs)
    feed = generator_jobs.indexed_generator_job(spark, workdir, out_dir=f"{workdir}/out")
    got = sorted((r["spec_id"], r["idx"], r["value"], r["ts"]) for r in feed.collect())
    assert [(s, i, v) for s, i, v, _ in got] == [(1, 1, 15), (1, 2, 0), (1, 3, 55), (1, 4, 39), (1, 5, 20)]
    assert got[1][3] - got[0][3] == dt.timedelta(milliseconds=100)
    seq = sorted((r["spec_id"], r["value"]) for r in generator_jobs.sequence_generator_job(spark, workdir).collect())
    assert seq == [(2, 2), (2, 3), (2, 4), (2, 5), (2, 6)]
    checked = {r["spec_id"]: (r["valid"], r["kind"]) for r in generator_jobs.generator_spec_validation(spark, workdir).collect()}
    assert checked == {
        1: (True, "indexed"), 2: (True, "sequence"), 3: (False, None),
        4: (False, None), 5: (False, None), 6: (True, "indexed"),
    }


def test_plan_validation_normalises_mode(spark, workdir):
    plans = [
        (1, "number_lines", 10, 42, "Uniform", 10, None),
        (2, "number_lines", 10, 42, " recency ", 10, 0),
        (2, "number_lines", 10, 42, " recency ", 10, 0),
        (3, "number_lines", 10, 42, "weighted", 10, None),
        (4, "word_lines", 10, 42, "uniform", 10, None),
        (5, "indexed_lines", 0, 42, "nofill", 10, None),
        (6, "indexed_lines", 5, None, "nofill", 10, None),
        (7, "indexed_lines", 5, 1, "nofill", 0, None),
        (8, "number_lines", 5, 1, "uniform", 10, None),
        (8, "number_lines", 6, 1, "uniform", 10, None),
    ]
    write_tables(spark, workdir, sample_plans=plans)
    got = {r["plan_id"]: (r["valid"], r["mode"]) for r in sample_plans.sample_plan_validation(spark, workdir).collect()}
    assert got == {
        1: (True, "uniform"), 2: (True, "recency"), 3: (False, None), 4: (False, None),
        5: (False, None), 6: (False, None), 7: (False, None), 8: (False, None),
    }


def test_hourly_estimate_is_exact_for_small_hours(spark, workdir):
    lines = [(s, str(s % 13)) for s in range(0, 3600 * 2, 7)]
    write_tables(spark, workdir, number_lines=number_rows(lines))
    est = {r["hour_start"]: (r["n_valid"], r["est_sum"]) for r in number_feed.hourly_sum_estimate(spark, workdir).collect()}
    for hour in (0, 1):
        vals = [s % 13 for s, _ in lines if s // 3600 == hour]
        assert est[at(hour * 3600)] == (len(vals), pytest.approx(float(sum(vals))))
