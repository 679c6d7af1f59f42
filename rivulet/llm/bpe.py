"""Byte-pair encoding and decoding by guessing first and checking afterwards.

Merging byte pairs one by one is slow, and rarely needed: the longest tokens, taken greedily from the left, are mostly
the right ones. A guess is right exactly when no merge rule could have joined the text across the border of two
neighbouring tokens, so it can be checked pair by pair, for all new words of a batch at once. Only the words that fail
are merged step by step. Each distinct word is looked at once while it stays in the worker's memory.

Ids and texts are those of the ``tokenizers`` library: the end-of-text marker is one token wherever it stands.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from rivulet.llm.corpus import read_table

#: How the vocabulary splits text into words before merging bytes.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Distinct words whose ids a worker remembers.
REMEMBERED_WORDS = 500_000
#: Words of up to so many bytes are merged together, longer ones one by one.
SHORT_WORD = 64
NEVER = np.int64(1) << 40


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merge rules of a byte-level vocabulary file, as arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of, ids = _byte_characters(), spec["model"]["vocab"]
        self.markers = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.texts = [b""] * (max([*ids.values(), *self.markers.values()]) + 1)
        for token, i in ids.items():
            self.texts[i] = bytes(map(byte_of.__getitem__, token))
        for marker, i in self.markers.items():
            self.texts[i] = marker.encode()
        self.n = len(self.texts)
        self.single = np.zeros(256, np.int64)
        for character, byte in byte_of.items():
            self.single[byte] = ids[character]

        # A token's rank is that of the rule that makes it; bytes are there from the start.
        self.rank = np.full(self.n, -1, np.int64)
        self.left, self.right = np.arange(self.n), np.arange(self.n)
        self.rules: dict[tuple[int, int], int] = {}  # by pair: rank * n + the token made
        for rank, rule in enumerate(spec["model"]["merges"]):
            a, b = rule if isinstance(rule, list) else rule.split(" ")
            pair, made = (ids[a], ids[b]), ids[a + b]
            if pair in self.rules:
                continue
            self.rules[pair] = rank * self.n + made
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, *pair
        keys = np.array([a * self.n + b for a, b in self.rules], np.int64)
        order = np.argsort(keys)
        self.rule_keys = keys[order]
        rules = np.array(list(self.rules.values()), np.int64)
        self.rule_ranks, self.rule_order, self.rule_makes = rules[order] // self.n, order, rules % self.n

        # Tokens that merging their own bytes doesn't give can't be guessed.
        made = np.flatnonzero(self.rank >= 0)
        made = made[np.argsort(self.rank[made])]
        sound = np.ones(self.n, bool)
        sound[made] = self.first_merge(self.left[made], self.right[made]) == self.rank[made]
        for i in made:
            sound[i] &= sound[self.left[i]] and sound[self.right[i]]
        self._grow_tree([i for i in ids.values() if sound[i]])

    def _grow_tree(self, tokens: list[int]) -> None:
        """Tree of the tokens' bytes: ``edges`` (node * 256 + byte, sorted) lead to ``targets``; ``ends`` holds tokens."""
        nodes: dict[bytes, int] = {b"": 0}
        edges: dict[int, int] = {}
        ends = {0: -1}
        for i in tokens:
            text, parent = self.texts[i], 0
            for end in range(1, len(text) + 1):
                node = nodes.setdefault(text[:end], len(nodes))
                edges[parent * 256 + text[end - 1]] = node
                parent = node
            ends[parent] = i
        self.edges = np.array(sorted(edges), np.int64)
        self.targets = np.array([edges[e] for e in self.edges.tolist()], np.int64)
        self.ends = np.array([ends.get(node, -1) for node in range(len(nodes))], np.int64)

    def first_merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the first rule that joins bytes across the border of tokens ``a`` and ``b``; ``NEVER`` without one.

        Goes back in time: whichever token was made last is taken apart, so that the two pieces at the border always
        existed together. A rule counts if it comes before the step at which one of them was merged away.
        """
        found = np.full(len(a), NEVER)
        a, b, at = a.copy(), b.copy(), np.arange(len(a))
        until = np.full(len(a), 2 * NEVER)  # twice the rank; odd where a tie lets the border merge first
        while len(at):
            keys = a * self.n + b
            place = np.minimum(np.searchsorted(self.rule_keys, keys), len(self.rule_keys) - 1)
            rank = np.where(self.rule_keys[place] == keys, self.rule_ranks[place], NEVER)
            joins = 2 * rank < until
            found[at[joins]] = rank[joins]  # later finds are earlier merges
            until = np.minimum(until, np.where(joins, 2 * rank, until))
            left_last = self.rank[a] > self.rank[b]
            until = np.minimum(until, 2 * np.where(left_last, self.rank[a], self.rank[b]) + ~left_last)
            a, b = np.where(left_last, self.right[a], a), np.where(left_last, b, self.left[b])
            more = until >= 0
            a, b, at, until = a[more], b[more], at[more], until[more]
        return found

    def guess(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest token at each byte of ``data`` that ends before the next of the ``borders``, and its length."""
        room = np.repeat(borders[1:], np.diff(borders)) - np.arange(len(data))
        token, length = self.single[data], np.ones(len(data), np.int64)
        at, node, depth = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        while len(at):
            edge = node * 256 + data[at + depth]
            place = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            on = self.edges[place] == edge
            at, node, depth = at[on], self.targets[place[on]], depth + 1
            full = self.ends[node] >= 0
            token[at[full]], length[at[full]] = self.ends[node[full]], depth
            inside = room[at] > depth
            at, node = at[inside], node[inside]
        return token, length

    def merge_short(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge many words at once: in each step, every word's first pair of lowest rank. Ids, and the word of each."""
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), list(map(len, words)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            keys = ids[:-1] * self.n + ids[1:]
            place = np.minimum(np.searchsorted(self.rule_keys, keys), len(self.rule_keys) - 1)
            rules = np.full(len(ids), len(self.rule_keys))  # places in the list of rules, by rank
            known = (self.rule_keys[place] == keys) & (word[1:] == word[:-1])
            rules[:-1][known] = self.rule_order[place[known]]
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rules, starts), np.diff(np.append(starts, len(ids))))
            going_on = lowest < len(self.rule_keys)
            done.append((ids[~going_on], word[~going_on]))
            at = np.flatnonzero(going_on & (rules == lowest))
            at = at[np.diff(word[at], prepend=-1) > 0]
            ids[at] = self.rule_makes[rules[at]]
            going_on[at + 1] = False
            ids, word = ids[going_on], word[going_on]
        ids, word = (np.concatenate(x) for x in zip(*done)) if done else (ids, word)
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def merge_long(self, word: bytes) -> list[int]:
        """Apply the merge rules to ``word`` in order of rank, equal ones from the left, with a queue of pairs."""
        ids = self.single[np.frombuffer(word, np.uint8)].tolist()
        rule_of = self.rules.get
        following, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(rule_of(pair), i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.rules]
        heapq.heapify(waiting)
        while waiting:
            rule, i, a, b = heapq.heappop(waiting)
            j = following[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of them was merged meanwhile
            ids[i], ids[j], following[i] = rule % self.n, -1, following[j]
            if following[i] < len(ids):
                before[following[i]] = i
            for k, m in ((i, following[i]), (before[i], i)):
                if k >= 0 and m < len(ids) and (ids[k], ids[m]) in self.rules:
                    heapq.heappush(waiting, (rule_of((ids[k], ids[m])), k, ids[k], ids[m]))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words (none of them empty) in one array, and the border of each word's."""
        raw = [word.encode() for word in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        borders = np.concatenate([[0], np.cumsum([len(w) for w in raw], dtype=np.int64)])
        token, length = (x.tolist() for x in self.guess(data, borders))
        ids, starts, at = [], [], 0
        for end in borders[1:].tolist():
            starts.append(len(ids))
            while at < end:
                ids.append(token[at])
                at += length[at]
        guessed, starts = np.array(ids, np.int64), np.array(starts, np.int64)

        left = np.setdiff1d(np.arange(len(guessed) - 1), starts[1:] - 1)  # tokens with a right neighbour in their word
        pairs, kind = np.unique(guessed[left] * self.n + guessed[left + 1], return_inverse=True)
        wrong = (self.first_merge(pairs // self.n, pairs % self.n) < NEVER)[kind]
        failed = np.unique(np.searchsorted(starts, left[wrong], side="right") - 1)
        short = np.array([len(raw[i]) <= SHORT_WORD for i in failed], bool)
        word = np.repeat(np.arange(len(raw)), np.diff(np.append(starts, len(ids))))
        right = ~np.isin(word, failed)
        merged, of = self.merge_short([raw[i] for i in failed[short]])
        parts = [(guessed[right], word[right]), (merged, failed[short][of])]
        for i in failed[~short].tolist():
            long = np.array(self.merge_long(raw[i]))
            parts.append((long, np.full(len(long), i)))
        ids, word = (np.concatenate(x) for x in zip(*parts))
        counts = np.bincount(word, minlength=len(raw))
        return ids[np.argsort(word, kind="stable")].astype(np.int32), np.append(0, np.cumsum(counts))


@lru_cache(maxsize=1)
def load_vocabulary(folder: str) -> Vocabulary:
    """The vocabulary ``byte_bpe_50k`` in ``folder``."""
    return Vocabulary(os.path.join(folder, "byte_bpe_50k.json"))


class Encoder:
    """Encodes texts and remembers the ids of words: those of word ``i`` are ``ids[borders[i]: borders[i + 1]]``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.marker = regex.compile("(" + "|".join(map(regex.escape, vocabulary.markers)) + ")")
        self._forget()

    def _forget(self) -> None:
        markers = self.vocabulary.markers
        self.number = {marker: i for i, marker in enumerate(markers)}
        self.ids, self.borders = np.array(list(markers.values()), np.int32), np.arange(len(markers) + 1)

    def _words(self, text: str) -> list[str]:
        parts = self.marker.split(text) if self.marker.search(text) else [text]
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else SPLIT.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the border of each text's."""
        if len(self.number) > REMEMBERED_WORDS:
            self._forget()
        split = [self._words(text) for text in texts]
        new = list(set(chain.from_iterable(split)).difference(self.number))
        if new:
            ids, borders = self.vocabulary.encode_words(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.borders = np.concatenate([self.borders, borders[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        n_words = np.cumsum([0, *map(len, split)])
        words = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64, n_words[-1])
        length = self.borders[words + 1] - self.borders[words]
        ends = np.concatenate([[0], np.cumsum(length)])
        return self.ids[np.arange(ends[-1]) + np.repeat(self.borders[words] - ends[:-1], length)], ends[n_words]


def _runs(column: pa.Array, characters: int = 1 << 20) -> Iterator[list[str]]:
    """The texts of a column, null ones as empty, in runs of about so many characters."""
    run, size = [], 0
    for text in column:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size > characters:
            yield run
            run, size = [], 0
    yield run


def encode_texts(docs: DataFrame, tokenizer_dir: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the column ``ids_col`` (array of int) in place of its text; a null or empty text has no ids.

    Repeated rows stay repeated. A column that is already called ``ids_col`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, ids_col)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(load_vocabulary(tokenizer_dir))
        for batch in batches:
            first = 0
            for run in _runs(batch.column(text_col)):
                ids, borders = encoder.encode(run)
                column = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.select(kept).slice(first, len(run)).columns, column],
                                                 names=[*kept, ids_col])
                first += len(run)

    schema = StructType([docs.schema[c] for c in kept] + [StructField(ids_col, ArrayType(IntegerType()))])
    return docs.select(*kept, text_col).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_dir: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the column ``text_col`` in place of its ids.

    Bytes that are no UTF-8 become U+FFFD, ids outside the vocabulary and null ids are skipped, and a null array gives
    an empty text. A column that is already called ``text_col`` is replaced.
    """
    kept = [c for c in encoded.columns if c not in (text_col, ids_col)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = dict(enumerate(load_vocabulary(tokenizer_dir).texts))
        for batch in batches:
            found = []
            for ids in batch.column(ids_col):
                tokens = ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else []
                found.append(b"".join([texts.get(i, b"") for i in tokens]).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(found, pa.string())],
                                             names=[*kept, text_col])

    schema = StructType([encoded.schema[c] for c in kept] + [StructField(text_col, StringType())])
    return encoded.select(*kept, ids_col).mapInArrow(decode, schema)


def round_trip_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to, with the vocabulary in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    encoded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), folder)
    counted = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids")
    decoded = decode_ids(counted, folder)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
