"""Packing tokenised documents into sequences of a fixed length, with as few sequences as possible.

Only a document longer than a sequence is cut; its remainder is its first piece, so that all later pieces fill a
sequence. What packing needs to know is how many pieces have each length: a table with at most one row a token of the
sequence. Bin completion solves it: it fills the sequence around the largest piece left, looks only at fillings that no
other dominates, and searches on from the best-fit solution while a waste bound leaves room for a better one. The plan
lists each kind of sequence once with its number of repeats, so its size doesn't grow with the corpus. Pieces then find
their places by their rank among the pieces of equal length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from rivulet.llm.corpus import few_rows, materialise, read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Alternatives that the search for a plan with less waste may try.
SEARCH_STEPS = 40

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def load_tokenizer(folder: str):
    """Encoder of the vocabulary ``byte_bpe_50k`` in ``folder``; the end-of-text marker is one token wherever it stands."""
    import base64

    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: one if it fits, else the remainder first and then full sequences."""
    if n_tokens <= capacity:
        return [(0, n_tokens)]
    first = n_tokens % capacity
    starts = ([0] if first else []) + list(range(first, n_tokens, capacity))
    return [(s, first if first and s == 0 else capacity) for s in starts]


def tokenised_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS,
                     end: int = END_OF_DOCUMENT, text_col: str = "text") -> DataFrame:
    """One row a piece: the other columns of ``docs``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    ``task`` and ``rank`` number the pieces of each length within the writing task. A null text is an empty one, which
    still has its end token.
    """
    added = {"piece": IntegerType(), "start": LongType(), "length": LongType(), "ids_crc32": LongType(),
             "task": IntegerType(), "rank": LongType()}
    kept = [c for c in docs.columns if c != text_col and c not in added]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = load_tokenizer(tokenizer_dir), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in few_rows(batches):
            source, found = [], []
            for i, text in enumerate(batch.column(text_col)):
                ids = np.array([*encoder.encode(text.as_py() or "", allowed_special="all"), end], "<u4")
                for number, (start, length) in enumerate(cut(len(ids), capacity)):
                    source.append(i)
                    found.append((number, start, length, crc32(ids[start: start + length].tobytes()), task, seen[length]))
                    seen[length] += 1
            rows = batch.select(kept).take(pa.array(source, pa.int32()))
            columns = np.array(found, np.int64).reshape(-1, len(added))
            numbers = [pa.array(columns[:, i], pa.int64() if kind == LongType() else pa.int32())
                       for i, kind in enumerate(added.values())]
            yield pa.RecordBatch.from_arrays([*rows.columns, *numbers], names=[*kept, *added])

    schema = StructType([docs.schema[c] for c in kept] + [StructField(c, kind) for c, kind in added.items()])
    return docs.select(*kept, text_col).mapInArrow(pieces, schema)


def _fillings(space: int, counts: np.ndarray, most: int = 3) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``space`` with available lengths, the least waste first.

    A filling is dominated when one with fewer, longer pieces leaves no more waste; so fillings are built from the
    longest pieces down, and a larger number of pieces is tried only while there is waste to save.
    """
    lengths = np.flatnonzero(counts[: space + 1])
    if len(lengths) == 0:
        return [()]
    fit = np.zeros(space + 1, np.int64)
    fit[lengths] = lengths
    np.maximum.accumulate(fit, out=fit)  # the longest piece that fits, by space
    one = int(fit[space])
    found = [(space - one, (one,))]
    if one < space:
        second = fit[space - lengths]
        twice = (second == lengths) & (counts[lengths] < 2)
        second = np.where(twice, np.where(lengths > 0, fit[np.maximum(lengths - 1, 0)], 0), second)
        waste = space - lengths - second
        for at in np.lexsort((-lengths, waste))[:4]:
            if second[at] and waste[at] < found[0][0]:
                found.append((int(waste[at]), (int(lengths[at]), int(second[at]))))
        if most > 2 and min(found)[0] > 0:
            for length in lengths[::-1][:64]:
                left = counts.copy()
                left[length] -= 1
                rest = _fillings(space - int(length), left, most - 1)[0]
                found.append((space - int(length) - sum(rest), (int(length), *rest)))
                if found[-1][0] == 0:
                    break
    return [f for _, f in sorted(found, key=lambda x: (x[0], len(x[1])))]


def _repeats(kind: list[int], counts: np.ndarray) -> int:
    lengths, uses = np.unique(kind, return_counts=True)
    return int((counts[lengths] // uses).min())


def _complete(counts: np.ndarray, capacity: int, choices: dict[int, int], most_bins: float) -> list[tuple[list[int], int]] | None:
    """Fill sequence after sequence around the largest piece left; None once ``most_bins`` can't be undercut.

    ``choices`` says at which step to take which filling; elsewhere it is the one with the least waste.
    """
    counts, plan, used, step = counts.copy(), [], 0, 0
    sizes = np.arange(len(counts))
    while counts.any():
        largest = int(np.flatnonzero(counts)[-1])
        kind, space = [largest], capacity - largest
        counts[largest] -= 1
        while space:
            options = _fillings(space, counts)
            filling = options[min(choices.get(step, 0), len(options) - 1)]
            step += 1
            if not filling:
                break
            kind += filling
            space -= sum(filling)
            for length in filling:
                counts[length] -= 1
        for length in kind:
            counts[length] += 1
        n = max(1, _repeats(kind, counts))
        np.subtract.at(counts, kind, n)
        plan.append((kind, n))
        used += n
        if used + -(-int(counts @ sizes) // capacity) >= most_bins:
            return None
    return plan


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """The first solution: the largest piece left, then always the largest that still fits."""
    counts, plan = counts.copy(), []
    while counts.any():
        kind, space = [], capacity
        left = counts.copy()
        while (fits := np.flatnonzero(left[: space + 1])).size:
            kind.append(int(fits[-1]))
            left[fits[-1]] -= 1
            space -= kind[-1]
        n = _repeats(kind, counts)
        np.subtract.at(counts, kind, n)
        plan.append((kind, n))
    return plan


def plan_sequences(counts: np.ndarray, capacity: int, search_steps: int = SEARCH_STEPS) -> list[tuple[list[int], int]]:
    """Kinds of sequences (the piece lengths in each) with their repeats, for ``counts[length]`` pieces.

    The search ends when no plan could be shorter: when the number of sequences reaches the tokens divided by
    ``capacity``, or the number of pieces that can't share a sequence; or after ``search_steps`` alternatives.
    """
    total = lambda plan: sum(n for _, n in plan)
    least = max(-(-int(counts @ np.arange(len(counts))) // capacity), int(counts[capacity // 2 + 1:].sum()))
    best = _best_fit(counts, capacity)
    pending: list[dict[int, int]] = [{}]
    for _ in range(search_steps):
        if total(best) <= least or not pending:
            break
        choices = pending.pop(0)
        found = _complete(counts, capacity, choices, total(best))
        if found:
            best = found
        after = max(choices, default=-1) + 1
        pending += [{**choices, step: 1} for step in range(after, after + 8)]
    return best


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS,
                   end: int = END_OF_DOCUMENT, text_col: str = "text") -> DataFrame:
    """Place every document of ``docs`` in sequences of at most ``capacity`` tokens.

    Returns one row a piece: the other columns of ``docs``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there, without gaps). Repeated
    rows are packed as often as they occur.
    """
    pieces = materialise(tokenised_pieces(docs, tokenizer_dir, capacity, end, text_col), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row a length
        counts[row["length"]] = row["n"]

    keys, rows, ranked, sequence = [], [], np.zeros(capacity + 1, np.int64), 0
    for kind, n in plan_sequences(counts, capacity):
        offset = 0
        for length, uses in zip(*(x.tolist() for x in np.unique(kind, return_counts=True))):
            keys.append((length << 44) + ranked[length])
            rows.append((ranked[length], uses, sequence, offset))
            ranked[length] += uses * n
            offset += length * uses
        sequence += n
    order = np.argsort(np.array(keys, np.int64))
    keys, rows = np.array(keys, np.int64)[order], np.array(rows, np.int64).reshape(-1, 4)[order]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            first, uses, base, offset = rows[np.searchsorted(keys, (length << 44) + rank, side="right") - 1].T
            placed = [pa.array(base + (rank - first) // uses), pa.array(offset + (rank - first) % uses * length)]
            yield pa.RecordBatch.from_arrays([*batch.select(out).columns, *placed], names=[*out, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    out = [c for c in pieces.columns if c not in ("task", "rank", "sequence_id", "offset")]
    ranked_pieces = pieces.join(ranks, ["length", "task"]).select(*out, (F.col("rank") + F.col("before")).alias("rank"))
    schema = StructType([pieces.schema[c] for c in out]
                        + [StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked_pieces.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 1,024-token sequences, with the vocabulary in ``TOKENIZER_DIR``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])
