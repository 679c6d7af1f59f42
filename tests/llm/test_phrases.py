"""Phrases against a plain count, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from rivulet.llm import phrases


def plain_collocations(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i: i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = set()
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i: i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                continue
            cuts = [(2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, own[()], -score))
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(12)
    common = ["the", "of", "New", "York", "new", "é", "漢字", "a", "a", "b c", "$"]
    breaks = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", " \x0b", "!"]
    texts = ["".join(rng.choice(common) + rng.choice(breaks) for _ in range(rng.randint(0, 80))) for _ in range(150)]
    texts += ["as soon as possible the end"] * 12 + ["a " * 3000, None, "", " ,. ", "one", "x\x1cy x\x1cy"]
    return [(rng.choice(["en", "en", "de", None, "und"]), text) for text in texts]


@pytest.mark.parametrize("shards", [1, 3])
def test_phrases_equal_a_plain_count(spark, rows, shards):
    docs = spark.createDataFrame([(*row, 1, "own") for row in rows], "lang string, text string, n int, phrase string")
    counts = phrases.count_phrases(docs.repartition(4), least=5, shards=shards)
    assert {tuple(r) for r in phrases.find_collocations(counts, top=40).collect()} == plain_collocations(rows, 5, 40)


def test_phrases_of_two_occurrences(spark, rows):
    docs = spark.createDataFrame(rows[:60], "lang string, text string")
    often = phrases.count_phrases(docs, least=2)  # nearly all phrases count here
    assert {tuple(r) for r in phrases.find_collocations(often).collect()} == plain_collocations(rows[:60], 2, 2000)


def test_phrases_that_share_places_are_counted_whole(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [("en", " ".join(rng.choices(words, range(1, 61), k=3)) + " tail end") for _ in range(3000)]  # made up
    docs = spark.createDataFrame(texts, "lang string, text string").repartition(4)
    counts = phrases.count_phrases(docs, least=5, buckets=1 << 9)
    assert {tuple(r) for r in phrases.find_collocations(counts).collect()} == plain_collocations(texts, 5, 2000)


def test_no_documents_have_no_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.find_collocations(phrases.count_phrases(empty)).count() == 0
