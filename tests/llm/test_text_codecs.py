"""Token ids and rearranged texts against plain versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm import bpe, fill_in_middle

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    rows = ["".join(rng.choice("etaoin shrdlu") for _ in range(rng.randint(1, 60))) for _ in range(300)]
    rows += ["".join(rng.choice("ab é漢\t\n\r.,'s<P>1٣  ") for _ in range(rng.randint(1, 40))) for _ in range(300)]
    rows += [None, "", " ", "\n \n", "don't", "<|endoftext|>", "a <|endoftext|> b<|endoftext", "x" * 70_000, "=" * 129]
    rows += ["has <P> in it", "<S>", "é" * 70_000, "word " * 30_000, "same", "same"]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, text, "own", "own", "own") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, frames string, form string")


def test_ids_are_those_of_the_tokenizers_library(docs, texts):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encoded = bpe.encode_texts(docs, FOLDER)
    found = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in bpe.decode_ids(encoded, FOLDER).collect()} == {
        i: t or "" for i, t in enumerate(texts)}
    assert bpe.encode_texts(docs.limit(0), FOLDER).count() == 0


def test_any_ids_decode_as_in_the_tokenizers_library(spark):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    rng = random.Random(6)
    rows = [(i, [rng.randrange(50_257) if i % 2 else rng.randrange(256) for _ in range(i % 9)]) for i in range(400)]
    found = bpe.decode_ids(spark.createDataFrame([*rows, (400, None)], "key int, ids array<int>"), FOLDER)
    assert {r["key"]: r["text"] for r in found.collect()} == {
        **{i: library.decode(ids, skip_special_tokens=False) for i, ids in rows}, 400: ""}


def test_every_neighbouring_pair_is_judged_as_merging_would(texts):
    vocabulary = bpe.load_vocabulary(FOLDER)
    rng = random.Random(9)
    common = [i for i in range(2000) if vocabulary.texts[i].isalpha()]
    for _ in range(3000):
        a, b = rng.choice(common), rng.choice(common)
        merged = vocabulary.merge_long(vocabulary.texts[a] + vocabulary.texts[b])
        apart = vocabulary.first_merge(*(bpe.np.array([x]) for x in (a, b)))[0] == bpe.NEVER
        assert apart == (merged == [a, b])


def plain_rearrangement(i: int, text: str) -> tuple:
    """The units, form, part lengths and new text of document ``i``, in plain steps."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
    h = [int(digest[k: k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    first, last = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:last], units[last:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_documents(spark, docs, texts, workdir):
    docs.select("doc_id", "text").write.parquet(f"{workdir}/documents.parquet")
    hashed = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = set()
    for i, text in enumerate(texts):
        *columns, output = plain_rearrangement(i, text or "")
        expected.add((i, *columns, hashed(output), hashed(text or "")))
    assert {tuple(r) for r in fill_in_middle.rearranged_documents(spark, workdir).collect()} == expected


def test_cuts_in_texts_of_many_frames(docs, texts):
    rows = docs.where("length(text) < 1000 or text is null")
    found = fill_in_middle.read_frames(fill_in_middle.rearrange_by_key(rows, frame_bytes=7)).collect()
    for row in found:
        expected = plain_rearrangement(row["doc_id"], texts[row["doc_id"]] or "")
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == expected
        assert row["restored"] == (texts[row["doc_id"]] or "")


def test_rearranged_texts_and_odd_cuts(docs, texts):
    framed = fill_in_middle.frame_texts(docs)
    units = F.element_at("units", -1)
    cuts = F.when(F.col("doc_id") % 5 > 0, units), units  # without a cut a text stays plain
    rows = fill_in_middle.read_frames(fill_in_middle.fill_in_middle(framed, F.lit("psm"), *cuts)).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["output"] == (f"<P>{text}<S><M>" if row["doc_id"] % 5 else text)
        if not re.search("<[PSM]>", text):
            assert row["restored"] == text
    assert fill_in_middle.read_frames(fill_in_middle.fill_in_middle(framed.limit(0), F.lit("psm"), *cuts)).count() == 0
