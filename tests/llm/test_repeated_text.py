"""Removal of repeated passages over a whole table with repeated rows, against counting every string."""

from __future__ import annotations

import os
from collections import Counter

from rivulet.llm import repeated_text


def removed_bytes(data: bytes, seen: Counter) -> int:
    end = removed = 0
    for i in range(len(data) - 199):
        if seen[hash(data[i: i + 200])] > 1:
            removed += i + 200 - max(i, end)
            end = i + 200
    return removed


def test_removed_bytes_of_a_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = [(r["text"] or "").encode() for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").collect()]
    seen = Counter(hash(text[i: i + 200]) for text in texts for i in range(len(text) - 199))
    found = repeated_text.without_repeated_text(spark, tables).select("n_bytes", "n_removed").collect()
    assert Counter(map(tuple, found)) == Counter((len(text), removed_bytes(text, seen)) for text in texts)
