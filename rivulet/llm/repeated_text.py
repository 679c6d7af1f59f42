"""Removing long passages that occur more than once anywhere in a corpus, byte for byte.

A byte goes when a string of ``length`` bytes that covers it also starts somewhere else. The work in steps:

1. Within each text, repeated strings are found directly.
2. Across texts, every string of ``length`` bytes names one of its own positions as its anchor: the 64-byte window with
   the lowest hash. Equal strings name equal anchors, so only texts around anchors that occur in several places matter.
3. All strings with one anchor in a text overlap, so they are sent as one piece. The pieces of equal anchors meet in one
   shard. A suffix array of the shard brings equal strings together, and their common prefixes, permuted into text
   order, tell which are ``length`` bytes long.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.corpus import few_rows, materialise, read_table, released
from rivulet.llm.suffix_array import permuted_common_prefixes, suffix_array
from rivulet.llm.text_arrays import BASE, Texts, mix, slices, span_hash

LENGTH = 200
ANCHOR = 64
#: Surroundings sorted in one suffix array, in bytes; a single anchor's are never split.
SHARD_BYTES = 1 << 20
#: Bytes of positions or spans that are broadcast to the texts; beyond that, Spark joins by shuffling.
MAX_BROADCAST_BYTES = 64 << 20


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the lowest value (the last of equal ones) in each window of ``width`` values."""
    low, at, size = values, np.arange(len(values), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        left = low[: len(low) - step] < low[step:]
        at = np.where(left, at[: len(at) - step], at[step:])
        low = np.where(left, low[: len(low) - step], low[step:])
        size += step
    return at


def _windows(texts: Texts, hashes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The strings of ``length`` bytes: text, start, anchor, whether each repeats in its text, and a mark on one of each.

    ``hashes`` are those of the windows of ``ANCHOR`` bytes. Only strings whose anchor repeats in the text can repeat.
    """
    starts = np.arange(max(0, len(texts.data) - length + 1))
    rows = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[: len(starts)]
    inside = starts + length <= texts.offsets[rows + 1]
    rows, starts = rows[inside], starts[inside]
    again, one = np.zeros(len(starts), bool), np.ones(len(starts), bool)
    if len(starts) == 0:
        return rows, starts, starts, again, one
    anchors = _lowest(hashes, length - ANCHOR + 1)[starts]
    places = _marked(anchors, len(hashes))
    at = np.searchsorted(texts.offsets, places, side="right") - 1
    twice = np.zeros(len(hashes), bool)
    twice[places[_equal_ones(mix(hashes[places] + at.astype(np.uint64) * BASE))[0]]] = True
    tried = np.flatnonzero(twice[anchors])
    values = span_hash(texts.prefix_hash(), starts[tried], starts[tried] + length)
    again[tried], one[tried] = _equal_ones(mix(values + rows[tried].astype(np.uint64) * BASE))
    return rows, starts, anchors, again, one


def _marked(positions: np.ndarray, n: int) -> np.ndarray:
    """The distinct ``positions`` below ``n`` in order."""
    marks = np.zeros(n, bool)
    marks[positions] = True
    return np.flatnonzero(marks)


def _equal_ones(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks on values that occur twice or more, and on one of each value."""
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    again, one = np.zeros(len(order), bool), np.ones(len(order), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    one[order[1:][same]] = False
    return again, one


def _runs(rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last start of each run of neighbouring starts; input in order."""
    if len(rows) == 0:
        return rows, starts, starts
    new = np.flatnonzero((np.diff(rows) != 0) | (np.diff(starts) != 1)) + 1
    first, last = np.append(0, new), np.append(new, len(rows)) - 1
    return rows[first], starts[first], starts[last]


def _find_anchors(docs: DataFrame, text_col: str, length: int) -> DataFrame:
    """Anchors of each text with the first and last start of their strings.

    Rows without an anchor are runs of strings that repeat in the text itself.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            keys = batch.column("text_key").to_numpy()
            for texts in slices(batch.column(text_col)):
                grams = np.arange(max(0, len(texts.data) - ANCHOR + 1))
                hashes = span_hash(texts.prefix_hash(), grams, grams + ANCHOR)
                rows, starts, anchors, again, one = _windows(texts, hashes, length)
                if len(rows) == 0:
                    continue
                chosen = _marked(anchors[one], len(hashes))
                at = np.searchsorted(texts.offsets, chosen, side="right") - 1
                begin = texts.offsets[at]
                low_start = starts[np.searchsorted(anchors, chosen)] - begin  # anchors rise with the starts
                high_start = starts[np.searchsorted(anchors, chosen, side="right") - 1] - begin
                own, low, high = _runs(rows[again], starts[again])
                yield pa.RecordBatch.from_pydict({
                    "text_key": np.concatenate([keys[at + texts.first_row], keys[own + texts.first_row]]),
                    "anchor": pa.array(np.append(hashes[chosen].view(np.int64), np.zeros(len(own), np.int64)),
                                       mask=np.arange(len(at) + len(own)) >= len(at)),
                    "first": np.concatenate([low_start, low - texts.offsets[own]]).astype(np.int32),
                    "last": np.concatenate([high_start, high - texts.offsets[own]]).astype(np.int32)})

    return docs.select("text_key", text_col).mapInArrow(find, "text_key long, anchor long, first int, last int")


def _surroundings(docs: DataFrame, text_col: str, length: int) -> DataFrame:
    """The bytes that the strings of each anchor in a text's ``places`` cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            out: dict[str, list] = {"anchor": [], "text_key": [], "start": [], "bytes": []}
            for key, text, places in zip(*(batch.column(c) for c in ("text_key", text_col, "places"))):
                data = text.as_py().encode()
                for place in places.as_py():
                    piece = data[place["first"]: place["last"] + length]
                    for name, value in zip(out, (place["anchor"], key.as_py(), place["first"], piece)):
                        out[name].append(value)
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], names=list(out))

    return docs.select("text_key", text_col, "places").mapInArrow(
        cut, "anchor long, text_key long, start int, bytes binary")


def _repeated_in_shard(shard: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of strings that the shard holds at two places or more.

    Equal surroundings repeat as a whole. One of each kind is compared further, where an anchor has several kinds.
    """
    anchors, keys, starts = (shard.column(c).to_numpy() for c in ("anchor", "text_key", "start"))
    pieces = shard.column("bytes").to_pylist()
    alike: dict[tuple[int, bytes], list[int]] = {}
    for i, kind in enumerate(zip(anchors.tolist(), pieces)):
        alike.setdefault(kind, []).append(i)
    whole = np.array([i for rows in alike.values() if len(rows) > 1 for i in rows], np.int64)
    sizes = np.array([len(piece) for piece in pieces])
    found = [(keys[whole], starts[whole].astype(np.int64), starts[whole] + sizes[whole] - length)]

    one_each = np.array([rows[0] for rows in alike.values()])
    _, kinds, times = np.unique(anchors[one_each], return_inverse=True, return_counts=True)
    compared = one_each[times[kinds] > 1]
    if len(compared):
        data = np.frombuffer(b"\xff".join([*(pieces[i] for i in compared), b""]), np.uint8)  # no byte of UTF-8
        ends = np.cumsum(sizes[compared] + 1) - 1
        before, common = permuted_common_prefixes(data, suffix_array(data))
        later = np.flatnonzero(common >= length)
        repeated = _marked(np.append(later, before[later]), len(data))
        piece = np.searchsorted(ends, repeated)
        fits = ends[piece] - repeated >= length
        piece, first, last = _runs(piece[fits], repeated[fits])
        shift = starts[compared][piece] - (ends - sizes[compared])[piece]
        found.append((keys[compared][piece], first + shift, last + shift))
    own, low, high = (np.concatenate(x) for x in zip(*found))
    return pa.RecordBatch.from_pydict({"text_key": own, "first": low.astype(np.int32), "last": high.astype(np.int32)})


def _repeated_across(surroundings: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            if waiting and len(batch) and waiting[-1].column("anchor")[-1].as_py() != anchors[0]:
                cuts = np.append(0, cuts)
            done = 0
            for at in cuts:
                if size + (at - done) * 2 * length >= SHARD_BYTES:
                    waiting.append(batch.slice(done, at - done))
                    yield _repeated_in_shard(pa.Table.from_batches(waiting).combine_chunks(), length)
                    waiting, size, done = [], 0, at
            if len(batch) > done:
                waiting.append(batch.slice(done))
                size += (len(batch) - done) * 2 * length
        if waiting:
            yield _repeated_in_shard(pa.Table.from_batches(waiting).combine_chunks(), length)

    return surroundings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, "text_key long, first int, last int")


def _if_small(df: DataFrame, column: str, row_bytes: int) -> DataFrame:
    """``df``, to be broadcast if its lists in ``column`` are small altogether."""
    total = df.agg(F.sum(F.size(column) * row_bytes + 16)).first()[0] or 0
    return F.broadcast(df) if total <= MAX_BROADCAST_BYTES else df


def find_repeated(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """``docs`` with ``repeated``: runs of starts (first, last) of strings of ``length`` bytes that occur elsewhere too.

    Null where there are none. A null text is an empty one.
    """
    docs = docs.drop("repeated").withColumn(text_col, F.coalesce(F.col(text_col), F.lit("")))
    docs = docs.withColumn("text_key", F.xxhash64(text_col))
    found = materialise(_find_anchors(docs, text_col, length), "anchors")
    anchors = found.where("anchor is not null").select("anchor", "text_key", "first", "last").distinct()
    shared = anchors.groupBy("anchor").agg(F.collect_list(F.struct("text_key", "first", "last")).alias("places")).where(
        F.size("places") > 1)
    shared = shared.select("anchor", F.explode("places").alias("p")).groupBy("p.text_key").agg(
        F.collect_list(F.struct("anchor", "p.first", "p.last")).alias("places"))
    shared = materialise(shared, "shared-anchors")
    one_each = docs.join(_if_small(shared, "places", 24), "text_key")
    surroundings = _surroundings(one_each, text_col, length).dropDuplicates(["anchor", "text_key", "start"])
    copies = docs.select("text_key", F.octet_length(text_col).alias("n")).groupBy("text_key").agg(
        F.count(F.lit(1)).alias("times"), F.first("n").alias("n")).where(f"times > 1 and n >= {length}")
    runs = _repeated_across(surroundings, length).unionByName(
        found.where("anchor is null").drop("anchor").distinct()).unionByName(
        copies.select("text_key", F.lit(0).alias("first"), (F.col("n") - length).cast("int").alias("last")))
    runs = materialise(runs.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("repeated")), "repeated")
    return docs.join(_if_small(runs, "repeated", 8), "text_key", "left").drop("text_key")


def _keep(data: bytes, runs: list[dict] | None, length: int) -> tuple[bytes, int]:
    """``data`` without the bytes that the strings starting in ``runs`` cover, and the number of gaps."""
    parts, end, gaps = [], 0, 0
    for run in sorted(runs or [], key=lambda r: r["first"]):
        if run["first"] > end or not gaps:
            parts.append(data[end: run["first"]])
            gaps += 1
        end = max(end, run["last"] + length)
    return b"".join([*parts, data[end:]]), gaps


def removal_report(found: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """Size, removed bytes, gaps and a digest of the rest, for rows of :func:`find_repeated`."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows = []
            for text, runs in zip(batch.column(text_col), batch.column("repeated")):
                data = text.as_py().encode()
                rest, gaps = _keep(data, runs.as_py(), length)
                rows.append((len(data), len(data) - len(rest), gaps, sha256(rest).hexdigest()))
            n, removed, gaps, digest = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n, removed, gaps)), pa.array(digest, pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return found.select("doc_id", text_col, "repeated").mapInArrow(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    return removal_report(find_repeated(read_table(spark, tables_dir, "documents").select("doc_id", "text")))
