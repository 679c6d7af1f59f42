"""Streams that carry a state from one micro-batch to the next, over small files made up for the tests."""

from __future__ import annotations

import glob
import os
import shutil
from collections import Counter

import pytest

from rivulet.plans import number_feed
from rivulet.streaming import jobs
from rivulet.streaming.ledger import SettingsMismatch
from support import at
from test_streaming import add_file, late_rows, replay_late, run, same_rows

LATE = late_rows(["5", "x", "7", "+3", "9", "4", "6"], ("meter-001",))


def forget_last_commit(root: str) -> None:
    """Let the restarted stream process its last micro-batch again."""
    last = max(glob.glob(f"{root}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    for path in (last, os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")):
        if os.path.exists(path):
            os.remove(path)


def test_sample_is_exact_with_late_lines_after_every_micro_batch(spark, workdir):
    source, root = f"{workdir}/source", f"{workdir}/job"
    for n, rows in enumerate(LATE):
        add_file(spark, source, "number_lines", rows, n)
        run(jobs.sample_stream(spark, source, root, k=3, seed=5))
        replay = f"{workdir}/after-{n}"
        shutil.copytree(source, f"{replay}/number_lines.parquet")
        expected = number_feed.reservoir_uniform(spark, replay, k=3, seed=5)
        same_rows(jobs.read_feed_sample(spark, root), expected.select("slot", "idx", "value", "line_id"))
    with pytest.raises(SettingsMismatch):
        jobs.sample_stream(spark, source, root, k=4, seed=5)


def test_channel_index_goes_on_after_restarts(spark, workdir):
    rows = [(i, f"meter-{i % 3 if i < 20 else 7}", at(i), "x" if i % 6 == 5 else str(i)) for i in range(30)]
    deliveries = [rows[:9], rows[8:20], [], rows[20:]]
    source, root = f"{workdir}/source", f"{workdir}/job"
    for n, part in enumerate(deliveries):
        add_file(spark, source, "number_lines", part, n)
        run(jobs.channel_index_stream(spark, source, root))
        if n == 1:
            forget_last_commit(root)
    spark.createDataFrame(rows, "line_id long, channel string, arrival_ts timestamp, line string").write.parquet(
        f"{workdir}/number_lines.parquet")
    same_rows(jobs.read_channel_index(spark, root), number_feed.channel_line_index(spark, workdir))


def test_late_lines_take_their_channels_next_index(spark, workdir):
    root = replay_late(spark, workdir, "number_lines", LATE, jobs.channel_index_stream)
    found = {r["line_id"]: r["idx"] for r in jobs.read_channel_index(spark, root).collect()}
    assert found == {1: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6}


def test_text_lines_are_landed_as_they_are(spark, workdir):
    source, root = f"{workdir}/source", f"{workdir}/job"
    os.makedirs(source)
    files = ["a b\n\n A b\r\ntwo\rlines\n", "a b\né\té \nlast without an end"]
    for n, text in enumerate(files):
        with open(f"{source}/{n}.txt", "w", encoding="utf-8", newline="") as file:
            file.write(text)
        run(jobs.text_landing_stream(spark, source, root))
        forget_last_commit(root)
    run(jobs.text_landing_stream(spark, source, root))
    assert {r["line"]: r["n"] for r in jobs.read_text_lines(spark, root).collect()} == Counter(
        ["a b", "", " A b", "two", "lines", "a b", "é\té ", "last without an end"])


def test_published_report_beside_its_correction(spark, workdir):
    source, root = f"{workdir}/source", f"{workdir}/job"
    first = [(1, "a", at(10), "5"), (2, "a", at(31), "7")]
    late = [(3, "b", at(2), "1"), (4, "b", at(33), "0"), (5, "b", at(45), "x"), (6, "b", at(55), "2")]
    for n, rows in enumerate((first, late)):
        add_file(spark, source, "number_lines", rows, n)
        run(jobs.interval_report_stream(spark, source, root))
    rows = jobs.read_report_correction(spark, root, published=0).orderBy("batch_no").collect()
    assert [tuple(r)[:1] + tuple(r)[2:] for r in rows] == [
        (1, 0, 0, 1, 1, True), (2, 5, 1, 5, 2, True), (3, 0, 1, 0, 2, True),
        (4, 7, 2, 7, 4, True), (5, 0, 2, 0, 4, True), (6, 0, 2, 2, 5, True)]
