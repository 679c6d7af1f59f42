"""The hourly rollup of written word counts."""

from __future__ import annotations

from rivulet.plans import word_feed
from support import data_dir


def test_rollup_lists_the_written_batches_once(spark, monkeypatch):
    listed, read = [], word_feed.read_partitions
    monkeypatch.setattr(word_feed, "read_partitions", lambda s, path, *a: listed.append(path) or read(s, path, *a))
    assert word_feed.hourly_word_rollup(spark, data_dir("sf0.001")).count()
    assert len(listed) == 1
