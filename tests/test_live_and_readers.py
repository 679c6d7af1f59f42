"""The live generator stream, and readers of streaming outputs while a job is still writing."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from rivulet.operators.reservoir import admitted_rows
from rivulet.sources.feeds import SCHEMAS
from rivulet.sources.generators import indexed_feed, live_feed, live_spec, sequence_feed
from rivulet.streaming import jobs
from support import at
from test_streaming import add_file

SPECS = [
    (1, "yes", 50, 40, 1000, 7, at(0.25)),
    (2, " N ", None, 0, 30, None, at(5)),
    (3, "maybe", 10, 10, 10, 1, at(0)),
]


def _run_live(spark, frame, name: str, seconds: float):
    query = frame.writeStream.format("memory").queryName(name).trigger(processingTime="500 milliseconds").start()
    try:
        deadline = time.time() + seconds
        while time.time() < deadline and query.isActive:
            time.sleep(0.25)
    finally:
        query.stop()
    return spark.table(name)


def test_live_indexed_feed_equals_the_batch_generator(spark):
    specs = spark.createDataFrame(SPECS, SCHEMAS["generator_specs"])
    spec = live_spec(specs, 1)
    got = _run_live(spark, live_feed(spark, spec), "live_indexed", 4).collect()
    assert got, "the live stream emitted nothing"
    idx = sorted(r["idx"] for r in got)
    assert idx == list(range(1, len(idx) + 1))
    batch = indexed_feed(specs).where(F.col("idx") <= len(idx))
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in batch.collect())


def test_live_sequence_feed_stops_at_its_count(spark):
    specs = spark.createDataFrame(SPECS, SCHEMAS["generator_specs"])
    spec = live_spec(specs, 2)
    assert spec["kind"] == "sequence" and spec["rate"] == 10
    live = live_feed(spark, spec).where(F.col("idx") <= 30).drop("idx")
    got = _run_live(spark, live, "live_sequence", 4).collect()
    expected = {tuple(r) for r in sequence_feed(specs).collect()}
    assert got and {tuple(r) for r in got} <= expected
    values = sorted(r["value"] for r in got)
    assert values == list(range(2, 2 + len(values)))


def test_live_feed_drives_a_streaming_admission_filter(spark):
    specs = spark.createDataFrame(SPECS, SCHEMAS["generator_specs"])
    admitted = admitted_rows(live_feed(spark, live_spec(specs, 1)), 5, 11)
    got = _run_live(spark, admitted.select("idx", "value", "slot"), "live_admitted", 4).collect()
    assert got
    top = max(r["idx"] for r in got)
    expected = admitted_rows(indexed_feed(specs), 5, 11).where(F.col("idx") <= top).select("idx", "value", "slot")
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in expected.collect())


def test_readers_never_see_part_of_a_micro_batch(spark, workdir):
    source, root = f"{workdir}/source", f"{workdir}/job"
    files = []
    for n in range(10):
        # Each file spans two hourly batches, so one micro-batch writes two batch folders.
        rows = [(n * 100 + i, f"meter-00{i % 3}", at(n * 3600 + 1800 + i * 200), str(i)) for i in range(18)]
        add_file(spark, source, "number_lines", rows, n)
        files.append({r[0] for r in rows})
    query = jobs.batch_export_stream(spark, source, root, max_files_per_trigger=1)
    views = []
    try:
        while query.isActive:
            views.append({r["line_id"] for r in jobs.read_batch_export(spark, root).select("line_id").collect()})
    finally:
        query.awaitTermination()
    views.append({r["line_id"] for r in jobs.read_batch_export(spark, root).select("line_id").collect()})
    assert len(views) > 2, "no read happened while the job was writing"
    for seen in views:
        for ids in files:
            assert not (seen & ids) or ids <= seen, "a reader saw part of one micro-batch"
    assert views[-1] == set().union(*files)
