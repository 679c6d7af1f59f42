"""The whole corpus pipeline over tables with odd rows, and over empty ones."""

from __future__ import annotations

import os

import corpus_pipeline


def test_pipeline_over_odd_and_empty_tables(spark, workdir):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = corpus_pipeline.run(spark, odd).collect()
    used = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == used.get(row["sequence_id"], 0)
        used[row["sequence_id"]] = row["offset"] + row["length"]
    assert rows and max(used.values()) <= 1024
    for name in ("documents", "labels"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{workdir}/{name}.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
