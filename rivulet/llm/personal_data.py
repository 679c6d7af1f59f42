"""Finding and removing personal data, and words that give it away.

Direct identifiers (mail and IP addresses, card and phone numbers) follow fixed patterns. What stands around them can
disclose them too: a word that occurs almost only next to one identifier tells a reader which one was removed. Such
words are found from the whole corpus. A word's disclosure of an identifier is the pointwise mutual information of the
two, relative to the identifier's own information content: 1 when the word always means the identifier, 0 when it says
nothing. Words beyond a threshold are generalised like the identifiers themselves.

Copies of one passage are one piece of evidence: words and identifiers, together or apart, are counted once for each
different surrounding text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from rivulet.llm.corpus import ROWS_AT_ONCE, few_rows, materialise, read_table
from rivulet.llm.text_arrays import BASE, distinct, hash_strings, mix, slices, span_hash

KINDS = ("email", "ip", "card", "phone")
#: Kind of a span that the corpus statistics add.
TERM = "term"
Span = tuple[str, int, int]

_LOCAL = "A-Za-z0-9._%+-"
_DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_HERE = re.compile(f"[{_LOCAL}]++{_DOMAIN}")
_EMAIL = re.compile(f"(?<![{_LOCAL}])[{_LOCAL}]++{_DOMAIN}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_LONG_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9]){15}")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words looked at on each side of an identifier, and the characters within which they must stand.
CONTEXT_WORDS, CONTEXT_CHARS = 5, 120
#: Different surroundings in which a word and an identifier must meet before they count as related.
MIN_TOGETHER = 3
#: Share of an identifier's information that a word may disclose.
MAX_DISCLOSURE = 0.9
#: Words handed to a task at once (8 bytes each); more are applied in several turns.
WORDS_AT_ONCE = 500_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches from the left. A name is only tried from its first character or right after the match before, which
    finds the same matches as trying every place, in linear time."""
    at = text.find("@")
    end = 0
    while at >= 0:
        match = (end and _EMAIL_HERE.match(text, end)) or _EMAIL.search(text, end)
        if not match:
            return
        end = match.end()
        yield match.span()
        at = text.find("@", end)


def _is_byte(number: str) -> bool:
    digits = number.lstrip("0")  # int() refuses very long runs of digits, zeros included
    return len(digits) <= 3 and int(digits or 0) <= 255


def _is_card(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()]
    doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + doubled) % 10 == 0


def find_identifiers(text: str) -> list[Span]:
    """Kind, start and end (in characters) of each direct identifier, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    if _LONG_NUMBER.search(text):
        found += [("card", *m.span()) for m in _CARD.finditer(text) if len(m[0]) < 40 and _is_card(m[0])]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _contexts(text: str, spans: list[Span]) -> Iterator[tuple[str, str, list[str]]]:
    """Identifier, surroundings and the words in them, for each span."""
    for kind, start, end in spans:
        before = _WORD.findall(text, max(0, start - CONTEXT_CHARS), start)[-CONTEXT_WORDS:]
        after = _WORD.findall(text, end, end + CONTEXT_CHARS)[:CONTEXT_WORDS]
        yield f"{kind}:{text[start:end]}", " ".join([*before, "_", *after]), sorted({*before, *after})


def _with_arrays(docs: DataFrame, body: Callable, schema: StructType | str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            yield body(batch)

    return docs.mapInArrow(run, schema)


def _without_contexts(text: str) -> str:
    """``text`` without its identifiers and the words in their surroundings."""
    parts, end = [], 0
    for _, start, stop in sorted(find_identifiers(text), key=lambda s: s[1:]):
        first, last = max(0, start - CONTEXT_CHARS), min(len(text), stop + CONTEXT_CHARS)
        before = [m.start() for m in _WORD.finditer(text, first, start)]
        after = [m.start() for m in _WORD.finditer(text, stop, last)]
        parts.append(text[end: before[-CONTEXT_WORDS] if len(before) > CONTEXT_WORDS else first])
        end = max(end, after[CONTEXT_WORDS] if len(after) > CONTEXT_WORDS else last)
    return " ".join([*parts, text[end:]]) if parts else text


def _other_places(docs: DataFrame, text_col: str, words: np.ndarray, room: np.ndarray) -> DataFrame:
    """Different surroundings of ``words`` (ascending hashes) away from identifiers, as rows of word and context.

    A task stops listing a word once it has found more than the word's ``room``.
    """

    steps = [*range(-CONTEXT_WORDS, 0), *range(1, CONTEXT_WORDS + 1)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.ones(len(words), bool)
        at, context = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def listed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": words[at].view(np.int64), "context": context.view(np.int64)})

        for batch in few_rows(batches):
            others = [_without_contexts(t.as_py() or "") for t in batch.column(text_col)]
            for texts in slices(pa.array(others, pa.string())):
                rows, starts, ends = texts.words()
                values = span_hash(texts.prefix_hash(), starts, ends)
                place = np.minimum(np.searchsorted(words, values), len(words) - 1)
                hit = np.flatnonzero((words[place] == values) & wanted[place])
                if len(hit) == 0:
                    continue
                around = np.zeros(len(hit), np.uint64)
                for step, sign in zip(steps, np.arange(len(steps), dtype=np.uint64) * BASE):
                    near = np.clip(hit + step, 0, len(rows) - 1)
                    inside = (near == hit + step) & (rows[near] == rows[hit])
                    around += np.where(inside, mix(values[near] + sign), np.uint64(0))
                at, context = distinct(np.append(at, place[hit]), np.append(context, around))
                wanted &= np.bincount(at, minlength=len(words)) <= room
                if len(at) > WORDS_AT_ONCE:
                    yield listed()
                    at, context = at[:0], context[:0]
        yield listed()

    return docs.select(text_col).mapInArrow(find, "word long, context long")


def _in_turns(words: DataFrame) -> Iterator[tuple[np.ndarray, ...]]:
    """The distinct hashes in column ``word`` as ascending arrays of about ``WORDS_AT_ONCE``, then the other columns."""
    n = words.count()
    turns = -(-n // WORDS_AT_ONCE)
    for turn in range(turns):
        part = words.where(F.pmod("word", F.lit(turns)) == turn).toPandas()
        found = part.pop("word").to_numpy(np.int64).view(np.uint64)
        order = np.argsort(found)
        if len(found):
            yield found[order], *(part[c].to_numpy()[order] for c in part)


def disclosing_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Words (as ``word``, a 64-bit hash) that disclose an identifier, from co-occurrence in all of ``docs``."""

    def meetings(batch: pa.RecordBatch) -> pa.RecordBatch:
        who, where, words = [], [], []
        for text in batch.column(text_col):
            value = text.as_py() or ""
            for identifier, context, near in _contexts(value, find_identifiers(value)):
                who += [identifier] * len(near)
                where += [context] * len(near)
                words += near
        columns = [pa.array(hash_strings(x).view(np.int64)) for x in (who, where, words)]
        return pa.RecordBatch.from_arrays(columns, names=["identifier", "context", "word"])

    met = _with_arrays(docs.select(text_col), meetings, "identifier long, context long, word long").distinct()
    pairs = materialise(met.groupBy("identifier", "word").agg(F.count(F.lit(1)).alias("together")), "disclosure", ROWS_AT_ONCE)
    n_texts = docs.select(F.xxhash64(text_col)).distinct().count()
    # A word discloses when log(together / n_word) / -log(n_identifier / n_texts) > MAX_DISCLOSURE - 1: its surroundings
    # must number fewer than this most.
    often = pairs.where(F.col("together") >= MIN_TOGETHER)
    known = often.groupBy("identifier").agg(F.max("together").alias("n_identifier"))
    most = F.col("together") * F.pow(F.lit(float(n_texts)) / F.col("n_identifier"), F.lit(1 - MAX_DISCLOSURE))
    most = often.join(known, "identifier").groupBy("word").agg(F.max(most).alias("most"))
    near = pairs.groupBy("word").agg(F.sum("together").alias("n_near"))
    rare = materialise(most.join(near, "word").where("n_near < most").select(
        "word", (F.col("most") - F.col("n_near")).alias("room")), "rare-words")
    elsewhere = None
    for words, room in _in_turns(rare):
        part = _other_places(docs, text_col, words, room)
        elsewhere = part if elsewhere is None else elsewhere.unionByName(part)
    if elsewhere is None:
        return rare.select("word")
    elsewhere = elsewhere.distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return rare.join(elsewhere, "word", "left").where("coalesce(n, 0) < room").select("word")


def _add_words(spans: list[list[dict]], column: pa.Array, words: np.ndarray) -> None:
    """Add the places of ``words`` (ascending hashes) in the texts of ``column`` to the texts' ``spans``."""
    order = (*KINDS, TERM)
    for texts in slices(column):
        rows, starts, ends = texts.words()
        values = span_hash(texts.prefix_hash(), starts, ends)
        hit = np.flatnonzero(words[np.minimum(np.searchsorted(words, values), len(words) - 1)] == values)
        if len(hit):
            characters = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))  # continuation bytes don't count
            for row, start, end in zip(rows[hit], starts[hit], ends[hit]):
                first = characters[texts.offsets[row]]
                spans[texts.first_row + row].append(
                    {"kind": TERM, "start": int(characters[start] - first), "end": int(characters[end] - first)})
            for row in np.unique(rows[hit]):  # other words may have been found before
                spans[texts.first_row + row].sort(key=lambda s: (order.index(s["kind"]), s["start"]))


def _with_spans(docs: DataFrame, text_col: str, body: Callable, schema: StructType) -> DataFrame:
    """What ``body`` makes of some rows and the spans in their texts.

    All steps share one pass: each further one would move the texts again and keep another Python process per task.
    """
    turns = [words for words, in _in_turns(materialise(disclosing_words(docs, text_col), "disclosing-words", ROWS_AT_ONCE))]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column(text_col)
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_identifiers(t.as_py() or "")] for t in column]
        for words in turns:
            _add_words(spans, column, words)
        return body(batch, spans)

    return _with_arrays(docs, run, schema)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (in characters, end exclusive) of everything to be removed.

    Identifiers come first, by kind and start, then disclosing words. A null text has no spans.
    """
    schema = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                                   StructField("end", IntegerType())]))
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    docs = docs.drop("spans")
    out = StructType([*docs.schema.fields, StructField("spans", schema)])

    def add(batch: pa.RecordBatch, spans: list[list[dict]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, arrow)], names=out.names)

    return _with_spans(docs, text_col, add, out)


def generalise(text: str | None, spans: list[dict]) -> str | None:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    if text is None or not spans:
        return text
    parts, end = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= end:
            parts += [text[end: span["start"]], f"[{span['kind'].upper()}]"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing words generalised in the text; all rows and columns stay."""

    columns = docs.columns

    def clean(batch: pa.RecordBatch, spans: list[list[dict]]) -> pa.RecordBatch:
        texts = batch.column(text_col).to_pylist()
        cleaned = pa.array([generalise(t, s) for t, s in zip(texts, spans)], pa.string())
        return pa.RecordBatch.from_arrays(
            [cleaned if c == text_col else batch.column(c) for c in columns], names=columns)

    return _with_spans(docs, text_col, clean, docs.schema)


def _as_text(spans: list[dict]) -> str:
    return ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans)


def personal_data_report(spans: DataFrame) -> DataFrame:
    """Counts of each kind of identifier, a digest of the identifiers' places, and all places as text."""
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.column("spans").to_pylist()
        base = [[s for s in row if s["kind"] != TERM] for row in rows]
        counts = [pa.array([sum(s["kind"] == k for s in row) for row in base], pa.int64()) for k in KINDS]
        digests = [sha256(_as_text(row).encode()).hexdigest() for row in base]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *counts, pa.array(digests, pa.string()), pa.array(map(_as_text, rows), pa.string())],
            names=names)

    schema = f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string"
    return _with_arrays(spans.select("doc_id", "spans"), digest, schema)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return personal_data_report(find_personal_data(docs))
