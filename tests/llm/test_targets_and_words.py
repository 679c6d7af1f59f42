"""Mixing against exact solutions, and disclosing words beside unusual spaces, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from rivulet.llm import mixing, personal_data


@pytest.mark.parametrize("least", [0.0, 1.0])
@pytest.mark.parametrize("softness", [0.3, 3.0])
def test_soft_posteriors_reach_their_targets(spark, least, softness):
    rng = np.random.default_rng(int(softness * 10 + least))
    weights = np.array([0.5, 0.18, 0.18, 0.14])
    posterior = rng.dirichlet(softness * np.array([0.7, 0.1, 0.15, 0.05]), 3000)
    tokens = rng.integers(1, 2000, 3000)
    rows = spark.createDataFrame([(int(t), p.tolist()) for t, p in zip(tokens, posterior)],
                                 "n_tokens long, posterior array<double>")
    rate = np.maximum(least, 1 - posterior @ mixing.fit_rates(rows, weights.tolist(), least))
    total = posterior.T @ (tokens * rate)
    assert total / total.sum() == pytest.approx(weights, abs=mixing.TOLERANCE)
    assert rate.min() >= least
    if least == 0:  # no domain loses tokens, and one keeps just what it has
        kept = total / (posterior.T @ tokens)
        assert kept.min() > 0.99

    # No other rates with the same totals are closer to one: alternating projections find the closest ones.
    other, missing = np.ones(3000), np.zeros(3000)
    moment = np.linalg.inv((posterior * tokens[:, None]).T @ posterior)
    for _ in range(3000):
        flat = other - posterior @ (moment @ (posterior.T @ (tokens * other) - total))
        other = np.maximum(least, flat + missing)
        missing = flat + missing - other
    assert tokens @ (rate - 1) ** 2 == pytest.approx(tokens @ (other - 1) ** 2, rel=0.02)


def test_targets_out_of_reach_are_logged(spark, caplog):
    rows = spark.createDataFrame([(10, [0.9, 0.1])] * 5, "n_tokens long, posterior array<double>")
    pull = mixing.fit_rates(rows, [0.5, 0.5], 1.0)
    assert np.isfinite(pull).all() and "miss their targets" in caplog.text
    assert not mixing.fit_rates(rows.limit(0), [0.5, 0.5]).any()


@pytest.mark.parametrize("space", [" ", "\u00a0"])
def test_disclosing_words_beside_any_space(spark, space, monkeypatch):
    monkeypatch.setattr(personal_data, "WORDS_AT_ONCE", 3)  # spans of several turns must still be in order
    rows = [(i, f"note{i} from{space}x Zuzanna{i % 2} ann{i % 2}@example.org Quillfeather{i % 2} item{i}") for i in range(10)]
    rows += [(i, f"nothing to see in text{i}") for i in range(10, 400)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row in found:
        terms = [row["text"][s["start"]: s["end"]] for s in row["spans"] if s["kind"] == personal_data.TERM]
        i = row["doc_id"]
        assert [t for t in terms if t[0] in "ZQ"] == ([f"Zuzanna{i % 2}", f"Quillfeather{i % 2}"] if i < 10 else [])
        assert [s["start"] for s in row["spans"] if s["kind"] == personal_data.TERM] == sorted(
            s["start"] for s in row["spans"] if s["kind"] == personal_data.TERM)


def test_texts_are_cleaned_in_one_pass(spark):
    # Invented words and addresses.
    rows = [(i, f"near {i} told nobody a{i}@example.org of it") for i in range(5)]
    plan = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string"))._jdf.queryExecution()
    assert plan.executedPlan().toString().count("MapInArrow") == 1
