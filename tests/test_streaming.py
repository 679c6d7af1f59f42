"""Streaming jobs over small files written by the test: restarts, repeated micro-batches, settings."""

from __future__ import annotations

import glob
import os

import pytest

from rivulet.plans import indexed_feed, number_feed, word_feed
from rivulet.sources.feeds import SCHEMAS
from rivulet.streaming import jobs
from rivulet.streaming.ledger import SettingsMismatch, write_epoch
from support import at, write_tables


def add_file(spark, source: str, table: str, rows, n: int) -> None:
    """Write ``rows`` as the ``n``-th file of a stream source, with a later modification time."""
    staging = f"{source}-staging-{n}"
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(staging)
    part = glob.glob(f"{staging}/part-*.parquet")[0]
    os.makedirs(source, exist_ok=True)
    target = f"{source}/part-{n:05d}.parquet"
    os.replace(part, target)
    os.utime(target, (1_700_000_000 + n, 1_700_000_000 + n))


def run(query) -> None:
    query.awaitTermination()


WORD_ROWS = [
    (1, "feed-001", at(0.1), "a b a"),
    (2, "feed-001", at(0.5), "a  b"),
    (3, "feed-002", at(1.2), " a"),
    (4, "feed-002", at(1.7), "a  "),
    (5, "feed-001", at(1.9), ""),
    (6, "feed-003", at(2.2), "   "),
    (7, "feed-001", at(2.4), None),
    (8, "feed-001", at(2.6), "A a,"),
]


def test_word_count_stream_equals_batch_job_across_restart(spark, workdir):
    source, root = f"{workdir}/source", f"{workdir}/job"
    # Line 4 is delivered twice, the copy in the next file; second 1 spans two files.
    add_file(spark, source, "word_lines", WORD_ROWS[:4], 0)
    run(jobs.word_count_stream(spark, source, root))
    add_file(spark, source, "word_lines", [WORD_ROWS[3]] + WORD_ROWS[4:], 1)
    run(jobs.word_count_stream(spark, source, root))
    write_tables(spark, workdir, word_lines=WORD_ROWS + [WORD_ROWS[3]])
    expected = sorted(tuple(r) for r in word_feed.batch_word_counts(spark, workdir).select("batch_no", "word", "n").collect())
    assert sorted(tuple(r) for r in jobs.read_word_counts(spark, root).collect()) == expected
    top = sorted(tuple(r) for r in jobs.read_top_words(spark, root).collect())
    assert sorted(tuple(r) for r in word_feed.batch_top_words(spark, workdir).collect()) == top


def number_rows():
    lines = ["5", "x", "7", "+3", "9", " 1", "4", "2147483647", "6", "8", "1", "2"]
    return [(i + 1, f"meter-00{i % 3 + 1}", at(3 * i), line) for i, line in enumerate(lines)]


def test_index_stream_resumes_and_survives_a_repeated_micro_batch(spark, workdir):
    source, root = f"{workdir}/source", f"{workdir}/job"
    rows = number_rows()
    add_file(spark, source, "number_lines", rows[:5], 0)
    run(jobs.index_sample_stream(spark, source, root, k=3, seed=7))
    add_file(spark, source, "number_lines", rows[5:9], 1)
    run(jobs.index_sample_stream(spark, source, root, k=3, seed=7))
    # Forget that the last micro-batch was committed, so the restart processes it again.
    commits = sorted(glob.glob(f"{root}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    add_file(spark, source, "number_lines", rows[9:], 2)
    run(jobs.index_sample_stream(spark, source, root, k=3, seed=7))

    write_tables(spark, workdir, number_lines=rows)
    expected = sorted((r["line_id"], r["idx"]) for r in number_feed.indexed_numbers(spark, workdir).collect())
    assert sorted((r["line_id"], r["idx"]) for r in jobs.read_index(spark, root).collect()) == expected
    sample = sorted(tuple(r) for r in jobs.read_sample(spark, root).collect())
    batch = sorted(tuple(r) for r in number_feed.reservoir_uniform(spark, workdir, k=3, seed=7).select("slot", "idx", "value", "line_id").collect())
    assert sample == batch


def test_index_stream_refuses_other_settings(spark, workdir):
    source, root = f"{workdir}/source", f"{workdir}/job"
    add_file(spark, source, "number_lines", number_rows()[:3], 0)
    run(jobs.index_sample_stream(spark, source, root, k=3, seed=7))
    with pytest.raises(SettingsMismatch):
        jobs.index_sample_stream(spark, source, root, k=4, seed=7)
    with pytest.raises(SettingsMismatch):
        jobs.index_sample_stream(spark, source, root, k=3, seed=7, start=10)


def test_connection_reservoir_stream_equals_batch_job(spark, workdir):
    source, root = f"{workdir}/source", f"{workdir}/job"
    rows = [
        (i + 1, 1 + i % 2, "gen-hub.lab.test" if i % 3 else None, at(i), f"{i * 7} {i // 2 + 1}")
        for i in range(40)
    ] + [(41, 1, None, at(41), "bad line"), (42, 2, None, at(42), "5 0")]
    # Out of index order: the later file carries earlier indexes.
    add_file(spark, source, "indexed_lines", rows[20:], 0)
    run(jobs.connection_reservoir_stream(spark, source, root, k=4, seed=3))
    add_file(spark, source, "indexed_lines", rows[:20], 1)
    run(jobs.connection_reservoir_stream(spark, source, root, k=4, seed=3))
    write_tables(spark, workdir, indexed_lines=rows)
    expected = sorted(tuple(r) for r in indexed_feed.connection_samples(indexed_feed.ok_lines(spark, workdir), 4, 3).collect())
    assert sorted(tuple(r) for r in jobs.read_connection_samples(spark, root).collect()) == expected


def late_rows(lines, key=()):
    """Four deliveries: two ordinary ones, one three hours late, one older than everything, with a copy in each."""
    times = [10_800, 10_803, 10_871, 25_200, 25_201, 14_400, 7_195]
    rows = [(i + 1, *key, at(t), line) for i, (t, line) in enumerate(zip(times, lines))]
    return [rows[:3], rows[3:5] + rows[:1], [rows[5], rows[3]], [rows[6], rows[0], rows[5]]]


def replay_late(spark, workdir, table, deliveries, start) -> str:
    """Run the job after each delivery, then write all of them as the batch job's table; return the job's folder."""
    source, root = f"{workdir}/source", f"{workdir}/job"
    for n, rows in enumerate(deliveries):
        add_file(spark, source, table, rows, n)
        run(start(spark, source, root))
    write_tables(spark, workdir, **{table: [r for rows in deliveries for r in rows]})
    return root


def same_rows(left, right) -> None:
    columns = right.columns
    assert sorted(map(repr, left.select(*columns).collect())) == sorted(map(repr, right.collect()))


def test_late_numbers_count_in_their_own_batches(spark, workdir):
    deliveries = late_rows(["5", "x", "7", "+3", "9", "4", "6"], ("meter-001",))
    root = replay_late(spark, workdir, "number_lines", deliveries, jobs.batch_export_stream)
    exported = jobs.read_batch_export(spark, root)
    batches = {r["line_id"]: r["batch_no"] for r in exported.collect()}
    assert batches == {7: 1, 1: 3, 2: 3, 3: 3, 6: 4, 4: 7, 5: 7}
    same_rows(exported, number_feed.batch_export(spark, workdir))
    report = f"{workdir}/report"
    run(jobs.interval_report_stream(spark, f"{workdir}/source", report, max_files_per_trigger=1))
    same_rows(jobs.read_interval_report(spark, report), number_feed.interval_report_job(spark, workdir))


def test_late_numbers_take_the_next_free_index(spark, workdir):
    deliveries = late_rows(["5", "x", "7", "+3", "9", "4", "6"], ("meter-001",))
    root = replay_late(spark, workdir, "number_lines", deliveries, jobs.index_sample_stream)
    assert {r["line_id"]: r["idx"] for r in jobs.read_index(spark, root).collect()} == {1: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6}
    assert sorted(r["line_id"] for r in jobs.read_sample(spark, root).collect()) == [1, 3, 4, 5, 6, 7]
    bad = jobs.read_quarantine(spark, [root]).collect()
    assert [(r["line_id"], r["status"]) for r in bad] == [(2, "bad")]


def test_late_words_count_in_their_own_batches(spark, workdir):
    deliveries = late_rows(["a b", "b", "c  c", None, "a", "d", "a a"], ("feed-001",))
    root = replay_late(spark, workdir, "word_lines", deliveries, jobs.word_count_stream)
    same_rows(jobs.read_word_counts(spark, root), word_feed.batch_word_counts(spark, workdir).select("batch_no", "word", "n"))
    totals, channels, landed = f"{workdir}/totals", f"{workdir}/channels", f"{workdir}/landed"
    source = f"{workdir}/source"
    run(jobs.cumulative_word_count_stream(spark, source, totals, max_files_per_trigger=1))
    got = {r["word"]: r["n"] for r in jobs.read_cumulative_word_count(spark, totals).collect()}
    assert got == {"a": 4, "b": 2, "c": 2, "": 1, "d": 1}
    run(jobs.channel_count_stream(spark, source, channels, max_files_per_trigger=1))
    rows = jobs.read_channel_counts(spark, channels).collect()
    assert sorted((r["minute_start"], r["n_lines"], r["n_null"]) for r in rows) == [
        (at(7_140), 1, 0), (at(10_800), 2, 0), (at(10_860), 1, 0), (at(14_400), 1, 0), (at(25_200), 2, 1),
    ]
    run(jobs.line_replay(spark, source, "word_lines", landed, max_files_per_trigger=1))
    assert sorted(r["line_id"] for r in jobs.read_landed(spark, [landed]).collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_late_generator_lines_are_logged_or_quarantined_once(spark, workdir):
    deliveries = late_rows(["5 1", "bad line", "7 3", "1 0", "9 2", "4 5", "6 4"], (1, None))
    root = replay_late(spark, workdir, "indexed_lines", deliveries, jobs.admission_log_stream)
    same_rows(jobs.read_admission_log(spark, root), indexed_feed.admission_log(spark, workdir))
    samples = f"{workdir}/samples"
    run(jobs.connection_reservoir_stream(spark, f"{workdir}/source", samples, max_files_per_trigger=1))
    assert {r["slot"]: r["line_id"] for r in jobs.read_connection_samples(spark, samples).collect()} == {
        0: 1, 1: 5, 2: 3, 3: 7, 4: 6,
    }
    bad = jobs.read_quarantine(spark, [samples]).collect()
    assert sorted((r["line_id"], r["status"]) for r in bad) == [(2, "bad"), (4, "rejected")]


def test_each_trigger_counts_what_it_received(spark, workdir):
    source, root = f"{workdir}/source", f"{workdir}/job"
    add_file(spark, source, "word_lines", WORD_ROWS[:2], 0)
    add_file(spark, source, "word_lines", WORD_ROWS[1:3], 1)
    run(jobs.trigger_word_count_stream(spark, source, root, max_files_per_trigger=1))
    got = sorted(tuple(r) for r in jobs.read_trigger_word_counts(spark, root).collect())
    assert got == [(1, "", 1), (1, "a", 3), (1, "b", 2), (2, "", 2), (2, "a", 2), (2, "b", 1)]


def test_a_large_hour_of_a_micro_batch_is_written_by_several_tasks(spark, workdir):
    rows = spark.range(0, 200_000, 1, 8).selectExpr("id AS line_id", "uuid() AS line", "7L AS interval")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1MB")
    try:
        write_epoch(rows, f"{workdir}/hours", 0, ("interval",))
        write_epoch(rows, f"{workdir}/whole", 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(glob.glob(f"{workdir}/hours/interval=7/epoch=0/*.parquet")) > 3
    assert len(glob.glob(f"{workdir}/whole/epoch=0/*.parquet")) == 8
