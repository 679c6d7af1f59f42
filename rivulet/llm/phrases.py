"""Fixed phrases of a corpus, found by dynamic itemset counting.

The texts are dealt into shards, which are scanned in turn, over and over. All lengths are counted in the same scans:
single words from the start, and a longer phrase from the moment on at which both phrases that it has one word less of
(without its last and without its first word) have occurred often enough. It is then counted for one full cycle, so in
every shard once. So most phrases, those with a rare part, are never counted, and it takes fewer scans than counting one
length after the other.

Workers know what has occurred often enough from a table of fixed size: each phrase has one of ``BUCKETS`` places, which
holds the step since when it counts. Phrases that share a place are counted sooner than needed, never later or less, so
the size of the table affects the work and not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.corpus import materialise, read_table
from rivulet.llm.text_arrays import BASE, Texts, hash_strings, mix, slices, span_hash
from rivulet.workspace import scratch_dir

LONGEST = 4
#: Occurrences that make a phrase a candidate.
LEAST = 30
SHARDS = 3
BUCKETS = 1 << 24
NEVER = 255
NO_LANGUAGE = "und"
#: A phrase inside a longer one with at least this share of its occurrences is dropped.
CONTAINED_PERCENT = 80
PHRASES_PER_LANGUAGE = 2000
SLICE_BYTES = 1 << 21

#: Small letters; a line feed for all that ends a piece of text; a space for what else parts words.
PLAIN_BYTES = np.arange(256, dtype=np.uint8)
PLAIN_BYTES[65:91] += 32
PLAIN_BYTES[[*b".,;:!?\x0a\x0b\x0c\x0d"]] = 10
PLAIN_BYTES[9] = 32
FACTORS = mix(np.arange(31, 31 + LONGEST, dtype=np.uint64) * BASE) | np.uint64(1)


def _bucket(words: np.ndarray, language: np.ndarray, buckets: int) -> np.ndarray:
    """Place of phrases in the table, from the sum of their words' hashes times ``FACTORS`` and their language's hash."""
    return (mix(words + language) & np.uint64(buckets - 1)).astype(np.int64)


def _numbered(columns: list[np.ndarray], size: int) -> np.ndarray:
    """One number for each different row of ``columns``, whose values are below ``size``."""
    numbers, most = columns[0], size
    for column in columns[1:]:
        if most * size >= 1 << 63:
            numbers = np.unique(numbers, return_inverse=True)[1]
            most = len(numbers)
        numbers, most = numbers * size + column, most * size
    return numbers


def _count_slice(texts: Texts, languages: pa.Array, step: int, shards: int, since: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that are to be counted at ``step``, and of all words, in some texts."""
    data = PLAIN_BYTES[texts.data]
    rows, starts, ends = Texts(data, texts.offsets, 0).words()
    if len(rows) == 0:
        return
    # Words and the gaps between them, as one array over the same bytes.
    borders = np.column_stack([starts, ends]).ravel().astype(np.int32)
    parts = pa.Array.from_buffers(pa.string(), len(borders) - 1, [None, pa.py_buffer(borders), pa.py_buffer(data)])
    coded = parts.dictionary_encode()
    word, names = coded.indices.to_numpy()[::2].astype(np.int64), coded.dictionary
    coded = languages.dictionary_encode()
    language = coded.indices.to_numpy()[rows].astype(np.int64)
    word_hash, language_hash = hash_strings(names.to_pylist())[word], hash_strings(coded.dictionary.to_pylist())[language]
    piece = np.concatenate([[0], np.cumsum(data == 10)])[starts] + rows  # grows from piece to piece

    def batch(at: np.ndarray, size: int, began: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        words = [names.take(pa.array(word[at + i])) for i in range(size)]
        phrase = pc.binary_join_element_wise(*words, " ") if size else pa.array([""] * len(at))
        return pa.RecordBatch.from_arrays(
            [coded.dictionary.take(pa.array(language[at])), phrase, pa.array(began, pa.int32()), pa.array(counts, pa.int64())],
            names=["lang", "phrase", "since", "n"])

    if step < shards:
        _, first, counts = np.unique(language, return_index=True, return_counts=True)
        yield batch(first, 0, np.zeros(len(first)), counts)
    total, frequent = np.zeros(len(word), np.uint64), np.zeros(len(word) + 1, np.int64)
    for size in range(1, LONGEST + 1):
        n = len(word) - size + 1
        if n <= 0:
            return
        whole = piece[:n] == piece[size - 1:]
        began = np.where(whole, np.maximum(frequent[:n], frequent[1: n + 1]), NEVER)
        at = np.flatnonzero((began <= step) & (step < began + shards))
        if len(at):
            numbers = _numbered([language[at], *(word[at + i] for i in range(size))], max(len(names), len(coded.dictionary)))
            _, first, counts = np.unique(numbers, return_index=True, return_counts=True)
            yield batch(at[first], size, began[at[first]], counts)
        total = total[:n] + word_hash[size - 1:] * FACTORS[size - 1]
        # A shared place may count since before this phrase began; a longer one can't begin earlier than its parts.
        frequent = np.where(whole, np.maximum(began, since[_bucket(total, language_hash[:n], len(since))]), NEVER)


def _places(phrases: DataFrame, buckets: int) -> DataFrame:
    """``place``: where each phrase stands in the table of what occurs often enough, counted from 1."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = hash_strings(batch.column("lang").to_pylist())
            for texts in slices(batch.column("phrase")):
                rows, starts, ends = texts.words()
                first = np.flatnonzero(np.diff(rows, prepend=-1))
                nth = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
                total = np.add.reduceat(span_hash(texts.prefix_hash(), starts, ends) * FACTORS[nth], first)
                places = _bucket(total, language[texts.first_row + rows[first]], buckets) + 1
                yield pa.RecordBatch.from_arrays([pa.array(places)], names=["place"])

    return phrases.select("lang", "phrase").mapInArrow(find, "place long")


def count_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST,
                  shards: int = SHARDS, buckets: int = BUCKETS) -> DataFrame:
    """``lang``, ``phrase`` (words joined by spaces) and ``n`` of all phrases that occur ``least`` times in a language.

    A phrase has up to ``LONGEST`` words of one piece of text, and overlapping occurrences count. The empty phrase
    counts all words. Rows without a language share the language ``und``; a null text has no words; repeated rows count
    as often as they occur. ``buckets`` is the size of the table of what occurs often enough, a power of two.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "phrase-shards")
    dealt = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"),
                        F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"))
    dealt.write.partitionBy("shard").parquet(path)
    dealt = spark.read.schema("lang string, text string, shard int").parquet(path)

    since, found = np.full(buckets, NEVER, np.uint8), None
    step = last_began = 0
    while step < last_began + shards:
        packed = zstandard.compress(since.tobytes(), 1)

        def count(batches: Iterator[pa.RecordBatch], step: int = step, packed: bytes = packed) -> Iterator[pa.RecordBatch]:
            known = np.frombuffer(zstandard.decompress(packed), np.uint8)
            for batch in batches:
                for texts in slices(batch.column("text"), SLICE_BYTES):
                    languages = batch.column("lang").slice(texts.first_row, len(texts))
                    yield from _count_slice(texts, languages, step, shards, known)

        counted = dealt.where(F.col("shard") == step % shards).select("lang", "text").mapInArrow(
            count, "lang string, phrase string, since int, n long")
        counted = counted if found is None else counted.unionByName(found)
        total = counted.groupBy("lang", "phrase", "since").agg(F.sum("n").alias("n"))
        complete = F.col("since") + shards - 1 <= step
        found = materialise(total.where((F.col("n") >= least) | ~complete | (F.col("phrase") == "")), "phrases")

        # The table has one bit for each place here: at most buckets / 8 bytes.
        words = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) + 1
        places = _places(found.where((F.col("n") >= least) & (F.col("phrase") != "") & (words < LONGEST)), buckets)
        bits = places.groupBy(F.bitmap_bucket_number("place").alias("block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        step += 1
        before = since.copy()
        for row in bits.collect():
            block = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little").astype(bool)
            own = since[(row["block"] - 1) * len(block): row["block"] * len(block)]
            own[block[: len(own)] & (own == NEVER)] = step
        if (since != before).any():
            last_began = step
    return found.select("lang", "phrase", "n")


def find_collocations(counts: DataFrame, top: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most, from the result of :func:`count_phrases`.

    A phrase of ``a`` occurrences is cut where its two parts, of ``l`` and ``r`` occurrences, hold together least; its
    ``score`` is 2,000,000 a / (l + r), rounded down. Phrases that mostly occur inside one longer phrase are dropped.
    """
    words = F.split("phrase", " ")
    candidates = counts.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    size = F.size("words")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
                       F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("rest"))
    for part, n in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    score = F.expr("(2000000BD * a) div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("at"))
    inner = inner.groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("phrase")).agg(
        F.max("a").alias("longer"))
    own = weakest.join(inner, ["lang", "phrase"], "left").where(
        F.coalesce(F.expr(f"100BD * longer < {CONTAINED_PERCENT}BD * a"), F.lit(True)))
    scored = own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Ranked in parts first, so that no task gets all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return best.where(F.col("rank") <= top).join(counts.where("phrase = ''").select("lang", "n"), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return find_collocations(count_phrases(read_table(spark, tables_dir, "documents")))
