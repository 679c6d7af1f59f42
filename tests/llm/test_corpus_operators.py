"""Corpus operators against plain versions, on small texts made up for the tests, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import (
    fingerprints, mixing, ngram_join, packing, personal_data, quality_classifier, quality_rules, repeated_text, sharding,
    toxicity,
)
from rivulet.llm.suffix_array import common_prefixes, permuted_common_prefixes, suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    write = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    rows = [write(rng.randint(1, 120)) for _ in range(40)]
    passage = write(60)
    rows += [f"{write(20)}\n{passage}\n{write(15)}", f"{passage} {write(30)}"]
    near = rows[0].split() + write(60).split()
    rows += [" ".join(near), " ".join(near[:-1] + ["changed"]), " ".join(near)]
    rows += [None, "", "   \n\t ", "one", "one", "ONE two", write(4000), "=" * 900, "a b " * 150]
    return list(enumerate(rows, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a further column whose name an operator may use itself."""
    return spark.createDataFrame([(i, t, "own") for i, t in texts], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_rule_measurements(docs, texts):
    for row in quality_rules.rule_ledger(docs).collect():
        text = dict(texts)[row["doc_id"]] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i: i + 3]) for i in range(len(words) - 2))
        covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i: i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_ablation_counts_rows_that_one_rule_alone_rejects(docs):
    ledger = quality_rules.rule_ledger(docs)
    rows = {r["rule"]: r for r in quality_rules.ablation(ledger, quality_rules.STANDARD_POLICY).collect()}
    failed = [r["failed"] for r in ledger.collect()]
    for bit, (name, _) in enumerate(quality_rules.RULES):
        assert rows[name]["n_failed"] == sum(f >> bit & 1 for f in failed)
        assert rows[name]["n_only_this"] == sum(f == 1 << bit for f in failed)


def test_shards_hold_every_row_once_without_gaps(docs, texts, empty):
    repeated = docs.unionByName(docs.where("doc_id = 3"))
    rows = sharding.shard_records(repeated, n_shards=7, bucket_bytes=2000).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter([i for i, _ in texts] + [3])
    sizes = Counter(r["shard"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert sharding.shard_records(empty).count() == 0


def test_suffix_array_is_sorted():
    rng = random.Random(2)
    for alphabet in (b"ab", b"abc\xff", bytes(range(256))):
        text = bytes(rng.choice(alphabet) for _ in range(300)) * 2
        order = suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        common = common_prefixes(np.frombuffer(text, np.uint8), order[:-1], order[1:], 20)
        assert common.tolist() == [len(os.path.commonprefix([text[i: i + 20], text[j: j + 20]]))
                                   for i, j in zip(order, order[1:])]
        before, common = permuted_common_prefixes(np.frombuffer(text, np.uint8), order)
        assert before[order].tolist() == [-1, *order[:-1].tolist()]
        assert common[order].tolist() == [0, *(len(os.path.commonprefix([text[i:], text[j:]])) for i, j in zip(order, order[1:]))]


def test_repeated_passages(docs, texts, empty):
    seen = Counter()
    data = {i: (t or "").encode() for i, t in texts}
    for text in data.values():
        seen.update(text[i: i + 200] for i in range(len(text) - 199))
    for row in repeated_text.removal_report(repeated_text.find_repeated(docs)).collect():
        text = data[row["doc_id"]]
        gone = {j for i in range(len(text) - 199) if seen[text[i: i + 200]] > 1 for j in range(i, i + 200)}
        assert row["n_removed"] == len(gone)
        assert row["n_spans"] == sum(i - 1 not in gone for i in gone)
    assert repeated_text.find_repeated(empty).count() == 0


@pytest.mark.parametrize(("k", "percent"), [(4, 85), (5, 80)])
def test_similar_groups(docs, texts, empty, k, percent):
    sets = {}
    for i, text in texts:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[j: j + k]) for j in range(len(words) - k + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                low, high = sorted((group[i], group[j]))
                group = {x: low if g == high else g for x, g in group.items()}
    found = {r["doc_id"]: (r["n"], r["component"]) for r in ngram_join.similar_groups(docs, k, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert ngram_join.similar_groups(empty, k, percent).count() == 0


def test_identifiers_match_the_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(3)
    for _ in range(3000):  # strings made up to look like addresses
        text = "".join(rng.choice("a@b.c_-+ é") for _ in range(30))
        assert [s[1:] for s in personal_data.find_identifiers(text) if s[0] == "email"] == [
            m.span() for m in email.finditer(text)]
    address = "0" * 5000 + ".1.2.3"  # made up
    assert personal_data.find_identifiers(f"{address} 256.1.1.1") == [("ip", 0, len(address))]


def test_text_without_personal_data(spark):
    rows = [(1, "write to some.one@mail.example or +1 (555) 010-9999 é"), (2, None), (3, "4111 1111 1111 1111, 10.0.0.300")]
    cleaned = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string"))  # invented data
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {
        1: "write to [EMAIL] or [PHONE] é", 2: None, 3: "[CARD], 10.0.0.300"}


def test_words_that_disclose_an_identifier_in_copied_texts(spark):
    rng = random.Random(8)
    write = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    rows = [f"{write(9)} Quillon q.b@mail.example {write(9)}" for _ in range(5)]  # an invented person
    rows += rows[:1] * 60 + [f"{write(9)} {rows[1]} {write(9)}" for _ in range(60)]  # copied whole, and quoted
    rows += [f"{write(9)} common {write(9)}" for _ in range(300)]
    rows += [f"common r.c@mail.example {write(9)}" for _ in range(5)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    for row in found.collect():
        terms = {row["text"][s["start"]: s["end"]] for s in row["spans"] if s["kind"] == personal_data.TERM}
        assert terms == ({"Quillon"} if "Quillon" in row["text"] else set())


def test_packing_places_every_token_once(docs, texts, empty):
    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.pack_documents(docs, folder, capacity=64).collect()
    encoder = packing.load_tokenizer(folder)
    tokens = {i: len(encoder.encode(t or "")) + 1 for i, t in texts}
    assert Counter({i: sum(r["length"] for r in rows if r["doc_id"] == i) for i in tokens}) == Counter(tokens)
    end = Counter()
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == end[row["sequence_id"]]
        end[row["sequence_id"]] += row["length"]
    assert max(end.values()) <= 64
    assert packing.pack_documents(empty, folder).count() == 0


def test_plan_uses_all_pieces_in_few_sequences():
    counts = np.bincount([6] * 10 + [4] * 10 + [5] * 4 + [3] * 2, minlength=11)
    plan = packing.plan_sequences(counts, 10)
    used = sum((n * np.bincount(kind, minlength=11) for kind, n in plan), np.zeros(11, int))
    assert used.tolist() == counts.tolist() and sum(n for _, n in plan) == 13


def test_equal_texts_have_equal_fingerprints(docs, texts):
    lexicon = fingerprints.choose_lexicon(docs, rarest=0.02, commonest=0.5)
    marks = {r[0]: r[1] for r in docs.select("doc_id", fingerprints.fingerprint(
        fingerprints.subset_hashes(F.col("text"), lexicon))).collect()}
    assert marks[43] == marks[45] and marks[49] == marks[50] and marks[46] == marks[47]
    assert marks[1] != marks[2]


def test_next_row_by_key(docs, texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_BYTES", 3000)
    following = {r["doc_id"]: r["next_doc_id"] for r in fingerprints.with_next(docs, "doc_id", ["doc_id"]).collect()}
    assert following == {i: i - 1 or len(texts) for i, _ in texts}


def test_mixing_meets_the_weights(spark):
    rows = [(i, "der die das " * 9 if i % 4 == 0 else "the of and " * 9, "de" if i % 4 == 0 else "en") for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, None)], "doc_id long, text string, lang string")
    mixed = mixing.mix_to_weights(docs, docs, {"en": 0.5, "de": 0.5}, "lang", least=1.0).toPandas()
    tokens = mixed.n_tokens * mixed.rate
    assert tokens[mixed.lang == "de"].sum() == pytest.approx(tokens[mixed.lang == "en"].sum(), rel=0.02)
    assert mixed.copies.min() >= 1


def test_mixing_weighs_the_tokens_that_packing_counts(spark):
    rows = [(i, "Zweckverband Straßenbahn " * 9, "de") if i % 4 == 0 else (i, "the of and " * 9, "en") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    folder = os.environ["TOKENIZER_DIR"]
    mixed = mixing.mix_to_weights(docs, docs, {"en": 0.5, "de": 0.5}, "lang", least=1.0, keep_text=True,
                                  tokenizer_dir=folder).toPandas()
    tokens = mixed.text.map(lambda t: len(packing.load_tokenizer(folder).encode(t))) * mixed.rate
    assert tokens[mixed.lang == "de"].sum() == pytest.approx(tokens[mixed.lang == "en"].sum(), rel=0.02)


def test_classifiers_tell_made_up_junk_and_insults_apart(spark):
    rng = random.Random(7)
    words = ["river", "stone", "cloud", "paper", "green", "quiet", "seven", "letter", "window", "garden"]
    rows = []
    for i in range(600):
        text = [rng.choice(words) + rng.choice("abcdefgh") for _ in range(60)]
        toxic, junk = i % 5 == 0, i % 4 == 1
        if toxic:
            text[10:13] = ["blockhead", "nitwit", "blockhead"]
        rows.append((i, "$$ ".join(text) if junk else " ".join(text), int(toxic), int(not junk)))
    docs = spark.createDataFrame([*rows, (600, None, None, None)], "doc_id long, text string, toxic int, label int")
    model = toxicity.fit_toxicity(docs.where("doc_id % 3 > 0"), docs.where("doc_id % 3 > 0"))
    scored = toxicity.score_toxicity(docs, model).where("doc_id % 3 = 0").toPandas()
    assert ((scored.toxicity >= 0.5) == (scored.toxic == 1)).mean() > 0.98
    stats = quality_classifier.document_statistics(docs)
    scored = quality_classifier.score_quality(stats, quality_classifier.fit_quality(stats.where("doc_id % 3 > 0"))).toPandas()
    held = scored[scored.doc_id % 3 == 0]
    assert ((held.score >= 0.7) == (held.label == 1)).mean() > 0.98
    assert scored.score.between(0, 1).all()
