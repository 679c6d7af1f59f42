"""Partitioned output tables: replacing only the batches written, sharing large ones out over writers."""

from __future__ import annotations

import glob

from rivulet.sources import tables

SCHEMA = "word STRING, n BIGINT, batch_no BIGINT"


def _write(spark, path, rows):
    tables.write_partitions(spark.createDataFrame(rows, SCHEMA), path, ["batch_no"])


def test_rewriting_a_batch_leaves_the_others(spark, workdir):
    path = f"{workdir}/t"
    _write(spark, path, [("a", 1, 1), ("b", 2, 2), ("c", 3, 3)])
    _write(spark, path, [("z", 9, 2)])
    got = sorted(tuple(r) for r in tables.read_partitions(spark, path, SCHEMA).collect())
    assert got == [("a", 1, 1), ("c", 3, 3), ("z", 9, 2)]


def test_a_large_batch_is_written_by_several_tasks(spark, workdir):
    rows = spark.range(0, 200_000, 1, 8).selectExpr("uuid() AS word", "id AS n", "if(id < 1000, 1L, 2L) AS batch_no")
    tables.write_partitions(rows, f"{workdir}/t", ["batch_no"])
    assert len(glob.glob(f"{workdir}/t/batch_no=1/*.parquet")) <= 2
    assert len(glob.glob(f"{workdir}/t/batch_no=2/*.parquet")) > 3
    assert tables.read_partitions(spark, f"{workdir}/t", SCHEMA).count() == 200_000
