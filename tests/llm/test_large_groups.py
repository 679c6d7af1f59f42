"""Near copies in groups too large for one task, on texts made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from rivulet.llm import ngram_join


@pytest.fixture(scope="module")
def chains() -> list[tuple[int, str]]:
    """Texts of which each differs a little from the one before, at its beginning or further on."""
    rng = random.Random(4)
    texts, words = [], []
    for i in range(400):
        if i % 100 == 0:
            words = [f"w{rng.randrange(10 ** 6)}" for _ in range(60)]
        start, n = rng.choice([0, 0, 0, 20]), rng.choice([1, 1, 2, 3, 3, 6])
        words[start: start + n] = [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
        texts.append((i, " ".join(words)))
    return texts + [(1000 + i, text) for i, text in texts[::50]]


@pytest.mark.parametrize("block", [400, 3000])
def test_large_groups_are_joined_in_blocks(spark, chains, monkeypatch, block):
    most = []
    links = ngram_join._links_by_group

    def measured(df, key, find):
        if "grams" in df.columns:
            most.append(df.groupBy(key).agg(F.sum(F.length("grams")).alias("n")).agg(F.max("n")).first()[0] or 0)
        return links(df, key, find)

    monkeypatch.setattr(ngram_join, "_links_by_group", measured)
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", block, raising=False)
    docs = spark.createDataFrame(chains, "doc_id long, text string")
    found = {r["doc_id"]: r["component"] for r in ngram_join.similar_groups(docs, 4, 85).collect()}

    sets, group = {}, {}
    for i, text in chains:
        words = text.split()
        sets[i], group[i] = {tuple(words[j: j + 4]) for j in range(len(words) - 3)}, i
        for j in list(group):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {x: low if g == high else g for x, g in group.items()}
    assert found == group
    assert max(most) <= 8 * 4 * block  # two blocks, of uneven sizes


@pytest.mark.parametrize("limit", [0, 30])
def test_texts_stay_in_place_when_few_are_dropped(spark, chains, monkeypatch, limit):
    monkeypatch.setattr(corpus_pipeline, "MAX_BROADCAST_CLASSES", limit)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(i, f"text {i} alone with words of its own {i * i}") for i in range(100)] + [(None, None)]
        docs = spark.createDataFrame(rows + rows[:5] + [(200, rows[7][1]), (None, None)], "doc_id long, text string")
        kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
        plan = kept._jdf.queryExecution().toString()
        assert ("SortMergeJoin" in plan) == (limit == 0)
        texts = [r["text"] for r in kept.collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(texts, key=str) == sorted([text for _, text in rows], key=str)
