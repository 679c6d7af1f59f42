"""Toxicity learned from more confirmed documents than the classifiers take, on texts made up for the test."""

from __future__ import annotations

import random

from rivulet.llm import toxicity


def test_confirmed_documents_that_are_not_drawn_are_not_learned_as_clean(spark, monkeypatch):
    rng = random.Random(3)
    words = ["river", "stone", "cloud", "paper", "green", "quiet", "seven", "letter", "window", "garden"]
    rows = []
    for i in range(2400):
        text = [rng.choice(words) + rng.choice("abcdefgh") for _ in range(30)]
        if i % 2:
            text[5:7] = ["blockhead", "nitwit"]
        rows.append((i, " ".join(text), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    monkeypatch.setattr(toxicity, "MAX_POSITIVE", 100)
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs)
    scored = toxicity.score_toxicity(docs, model).toPandas()
    assert scored.toxicity[scored.toxic == 1].mean() > 0.95
    assert scored.toxicity[scored.toxic == 0].mean() < 0.05
