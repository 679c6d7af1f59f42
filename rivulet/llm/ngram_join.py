"""Groups of documents with nearly the same word n-grams (a Jaccard self-join).

The work is done in three steps, each on less data than the one before:

1. Every text becomes the set of its n-gram hashes. Equal sets are one class, so exact copies cost nothing further.
2. Classes meet where the first n-gram of their sets agrees under one of several global orders of all n-grams. Two
   sets of Jaccard similarity s agree under an order with probability s, so the number of orders is chosen to leave a
   link fewer than one chance in ``1 / MISS`` to be overlooked. A 512-bit sketch bounds the difference of two sets
   from below and drops pairs that can't be similar. What remains connects into small candidate groups.
3. Each candidate group stores its sets, sorted in the global order, in a prefix tree. A set looks for its partners
   by walking the tree: sets with a common beginning share the overlap counted so far, and a subtree is left as soon
   as its remaining lengths can't reach the similarity. Only these exact matches become links.

Groups too large for one tree are first parted by longer sketches. What is still too large is joined in blocks: each
block on its own, then the sets that don't belong to the largest part of their group with all others. So a large group
of near copies is read once or twice, not once for each pair of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from rivulet.llm.components import connected_components
from rivulet.llm.corpus import materialise, read_table, released
from rivulet.llm.text_arrays import BASE, Texts, distinct, mix, shingles, slices

#: Highest probability that a link just at the required similarity is overlooked.
MISS = 1e-9
SKETCH_BITS = 512
#: Bits as a power of two of the longer sketches that guide the walks through a prefix tree.
TREE_SKETCH_POWER = 12
#: N-grams (8 bytes each) of the sets in one block of a candidate group; a prefix tree holds up to two blocks.
BLOCK_GRAMS = 2_000_000
#: Up to so many classes (16 bytes each) are broadcast to pick texts; beyond that, Spark joins by shuffling.
MAX_BROADCAST_CLASSES = 2_000_000


def _sets(texts: Texts, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams (ascending within each text), the texts that have any, where each begins, and its key."""
    rows, grams = distinct(*shingles(texts, k))
    has, first = np.unique(rows, return_index=True)
    if len(has) == 0:
        return grams, has, first, np.zeros(0, np.uint64)
    size = np.diff(np.append(first, len(rows))).astype(np.uint64)
    return grams, has, first, mix(np.add.reduceat(mix(grams ^ BASE), first) + size)


def set_signatures(docs: DataFrame, k: int, n_orders: int, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``n`` (set size), ``set_key``, ``lowest`` (first n-gram by order) and ``sketch``."""
    kept = [c for c in docs.columns if c not in (text_col, "n", "set_key", "lowest", "sketch")]
    factors = _order_factors(n_orders)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for texts in slices(batch.column(text_col)):
                size, keys = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.uint64)
                lowest = np.zeros((len(texts), n_orders), np.uint64)
                sketch = np.zeros((len(texts), SKETCH_BITS // 8), np.uint8)
                grams, has, first, key = _sets(texts, k)
                if len(has):
                    size[has], keys[has] = np.diff(np.append(first, len(grams))), key
                    for i, factor in enumerate(factors):
                        lowest[has, i] = np.minimum.reduceat(grams * factor, first)
                    bit = np.repeat(np.arange(len(has)), size[has]) * SKETCH_BITS + (grams >> np.uint64(55)).astype(np.int64)
                    odd = np.bincount(bit, minlength=len(has) * SKETCH_BITS) & 1
                    sketch[has] = np.packbits(odd.astype(bool).reshape(-1, SKETCH_BITS), axis=1)
                borders = pa.array(np.arange(len(texts) + 1) * n_orders, pa.int32())
                columns = [pa.array(size), pa.array(keys.view(np.int64)),
                           pa.ListArray.from_arrays(borders, pa.array(lowest.ravel().view(np.int64))),
                           pa.array([s.tobytes() for s in sketch], pa.binary())]
                own = batch.select(kept).slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns, *columns], names=[*kept, "n", "set_key", "lowest", "sketch"])

    schema = StructType([docs.schema[c] for c in kept] + [
        StructField("n", LongType()), StructField("set_key", LongType()), StructField("lowest", ArrayType(LongType())),
        StructField("sketch", BinaryType())])
    return docs.select(*kept, text_col).mapInArrow(sign, schema)


def _links_by_group(df: DataFrame, key: str, find: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Links that ``find`` returns for the rows of each value of ``key`` with two rows or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(table: pa.Table) -> pa.RecordBatch:
            keys = table.column(key).to_numpy()
            ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
            starts = np.append(0, ends[:-1])
            found = [link for s, e in zip(starts, ends) if e - s > 1 for link in find(table.slice(s, e - s))]
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

        open_rows: list[pa.RecordBatch] = []  # of the last key so far, which may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column(key).to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (open_rows and open_rows[-1].column(key)[0].as_py() != keys[0]):
                yield links(pa.Table.from_batches([*open_rows, batch.slice(0, last)]).combine_chunks())
                open_rows = []
            open_rows.append(batch.slice(last))
        if open_rows:
            yield links(pa.Table.from_batches(open_rows).combine_chunks())

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, "a long, b long")


def _plausible(sketch: np.ndarray, n: np.ndarray, at: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Marks ``others`` whose sizes and sketches allow the similarity to ``at``. It leaves out no similar set."""
    differ = np.bitwise_count(sketch[others] ^ sketch[at]).sum(axis=1, dtype=np.int64)
    return (differ * (100 + percent) <= (n[others] + n[at]) * (100 - percent)) & (
        100 * np.minimum(n[others], n[at]) >= percent * np.maximum(n[others], n[at]))


def _may_be_similar(percent: int) -> Callable[[pa.Table], list[tuple[int, int]]]:
    """Finds links that connect all classes of a group whose sketches allow the similarity."""

    def find(table: pa.Table) -> list[tuple[int, int]]:
        keys, n = table.column("set_key").to_numpy(), table.column("n").to_numpy()
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(keys), -1)
        found, left = [], np.arange(len(keys))
        queue: list[int] = []
        while len(left):
            if not queue:
                queue, left = [int(left[0])], left[1:]
            at = queue.pop()
            near = _plausible(sketch, n, at, left, percent)
            found += [(int(keys[at]), int(keys[i])) for i in left[near]]
            queue += left[near].tolist()
            left = left[~near]
        return found

    return find


class PrefixTree:
    """Sorted n-gram sets in a path-compressed tree; sets found once are taken out."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = [len(s) for s in sets]
        self.grams: list[np.ndarray] = [np.zeros(0, np.uint64)]
        self.ends, self.parents, self.children = [0], [-1], [[]]
        self.members: list[list[int]] = [[]]
        self.node_of = [0] * len(sets)
        previous, path = np.zeros(0, np.uint64), [0]
        for i in sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes()):
            grams, short = sets[i], min(len(sets[i]), len(previous))
            differs = np.flatnonzero(grams[:short] != previous[:short])
            common = int(differs[0]) if len(differs) else short
            while len(path) > 1 and self.ends[path[-2]] >= common:
                path.pop()
            if self.ends[path[-1]] > common:
                path[-1] = self._split(path[-1], common)
            if len(grams) > common:
                path.append(self._add(path[-1], grams[common:], len(grams)))
            self.members[path[-1]].append(i)
            self.node_of[i] = path[-1]
            previous = grams
        self.live = [0] * len(self.ends)
        self.least, self.most = [1 << 60] * len(self.ends), [0] * len(self.ends)
        for i, node in enumerate(self.node_of):
            while node >= 0:
                self.live[node] += 1
                self.least[node] = min(self.least[node], self.sizes[i])
                self.most[node] = max(self.most[node], self.sizes[i])
                node = self.parents[node]

    def _add(self, parent: int, grams: np.ndarray, end: int) -> int:
        for values, value in ((self.grams, grams), (self.ends, end), (self.parents, parent), (self.children, []),
                              (self.members, [])):
            values.append(value)
        self.children[parent].append(len(self.ends) - 1)
        return len(self.ends) - 1

    def _split(self, node: int, at: int) -> int:
        """Put a new node over ``node`` that takes its n-grams up to depth ``at``."""
        parent, cut = self.parents[node], at - (self.ends[node] - len(self.grams[node]))
        upper = self._add(parent, self.grams[node][:cut], at)
        self.children[parent].remove(node)
        self.children[upper].append(node)
        self.parents[node], self.grams[node] = upper, self.grams[node][cut:]
        return upper

    def take(self, i: int) -> None:
        """Take set ``i`` out."""
        node = self.node_of[i]
        self.members[node].remove(i)
        while node >= 0:
            self.live[node] -= 1
            node = self.parents[node]

    def similar(self, grams: np.ndarray, percent: int, among: list[int]) -> list[int]:
        """The sets left whose Jaccard similarity to ``grams`` is at least ``percent`` / 100; all are in ``among``."""
        found, n = [], len(grams)
        leads = set()  # nodes on the way to sets in ``among``
        for i in among:
            node = self.node_of[i]
            while node >= 0 and node not in leads:
                leads.add(node)
                node = self.parents[node]
        pending = [(0, 0)]
        while pending:
            node, shared = pending.pop()
            own = self.grams[node]
            passed = 0  # n-grams of the query up to here
            if len(own):
                at = np.searchsorted(grams, own)
                hit = grams[np.minimum(at, n - 1)] == own
                shared += int(hit.sum())
                passed = int(at[-1] + hit[-1])
            most, least = self.most[node], self.least[node]
            if (most - self.ends[node] + shared) * (100 + percent) < percent * (n + most) or (
                    n - passed + shared) * (100 + percent) < percent * (n + least):
                continue  # what is left of the longest set, or of the query, can't reach the overlap needed
            for i in self.members[node]:
                if 100 * shared >= percent * (n + self.sizes[i] - shared):
                    found.append(i)
            pending += [(child, shared) for child in self.children[node] if child in leads and self.live[child]]
        return found


def _long_sketch(grams: np.ndarray) -> np.ndarray:
    """Sketch of one set with 2 ** ``TREE_SKETCH_POWER`` bits."""
    at = (grams >> np.uint64(64 - TREE_SKETCH_POWER)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=1 << TREE_SKETCH_POWER).astype(np.uint8) & 1)


def _similar(percent: int) -> Callable[[pa.Table], list[tuple[int, int]]]:
    """Finds links that connect all truly similar sets of a group."""

    def find(table: pa.Table) -> list[tuple[int, int]]:
        keys = table.column("set_key").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("grams").to_pylist()]
        tree, found = PrefixTree(sets), []
        n = np.array(tree.sizes)
        sketch = np.stack([_long_sketch(s) for s in sets]).view(np.uint64)
        left = np.arange(len(sets))
        queue: list[int] = []
        while len(left):
            if not queue:
                queue, left = [int(left[0])], left[1:]
                tree.take(queue[0])
            at = queue.pop()
            among = left[_plausible(sketch, n, at, left, percent)].tolist()
            near = tree.similar(sets[at], percent, among) if among else []
            for i in near:
                found.append((int(keys[at]), int(keys[i])))
                tree.take(i)
            queue += near
            if near:
                left = left[~np.isin(left, near)]
        return found

    return find


def _picked_sets(docs: DataFrame, k: int, text_col: str) -> DataFrame:
    """``set_key``, ``component``, ``grams`` and their number ``n`` of the picked documents.

    A row whose set isn't the wanted one is left out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            wanted = batch.column("set_key").to_numpy().view(np.uint64)
            for texts in slices(batch.column(text_col)):
                rows, found = [], []
                grams, has, first, key = _sets(texts, k)
                for row, s, e, own in zip(has + texts.first_row, first, np.append(first[1:], len(grams)), key):
                    if own == wanted[row]:
                        rows.append(row)
                        found.append(grams[s:e].tobytes())
                picked = batch.select(["set_key", "component"]).take(pa.array(rows, pa.int64()))
                sizes = pa.array([len(s) // 8 for s in found], pa.int64())
                yield pa.RecordBatch.from_arrays([*picked.columns, sizes, pa.array(found, pa.binary())],
                                                 names=["set_key", "component", "n", "grams"])

    return docs.select("set_key", "component", text_col).mapInArrow(
        read, "set_key long, component long, n long, grams binary")


def _long_meetings(sets: DataFrame, n_orders: int) -> DataFrame:
    """``set_key``, ``n``, a long ``sketch`` and the ``bucket`` of each set under each order."""
    factors = _order_factors(n_orders)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            lowest, sketches = [], []
            for value in batch.column("grams"):
                grams = np.frombuffer(value.as_buffer(), np.uint64)
                lowest.append([int((grams * factor).min().view(np.int64)) for factor in factors])
                sketches.append(_long_sketch(grams).tobytes())
            columns = [pa.array(lowest, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("set_key"), batch.column("n"), *columns],
                                             names=["set_key", "n", "lowest", "sketch"])

    signed = sets.select("set_key", "n", "grams").mapInArrow(sign, "set_key long, n long, lowest array<long>, sketch binary")
    return _meetings(signed)


def _meetings(signed: DataFrame) -> DataFrame:
    """Each set once for every order, with the ``bucket`` where it meets the sets with the same first n-gram."""
    return signed.select("set_key", "n", "sketch", F.posexplode("lowest").alias("order", "gram")).select(
        "set_key", "n", "sketch", F.xxhash64("order", "gram").alias("bucket"))


def _order_factors(n_orders: int) -> np.ndarray:
    """One factor for each global order: n-grams are ordered by their products with it."""
    return mix(np.arange(101, 101 + n_orders, dtype=np.uint64) * BASE) | np.uint64(1)


def _in_blocks(sets: DataFrame) -> DataFrame:
    """``sets`` with the number of ``blocks`` of their group (``component``), and the ``own`` one."""
    blocks = sets.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_GRAMS).cast("int").alias("blocks"))
    dealt = sets.join(F.broadcast(blocks.where("blocks > 1")), "component", "left").fillna(1, ["blocks"])  # few groups are large
    return dealt.withColumn("own", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))


def _similar_sets(sets: DataFrame, percent: int, n_orders: int) -> DataFrame:
    """Components of the truly similar ones among ``sets``, which only link within their ``component``."""
    dealt = _in_blocks(sets)
    large = dealt.where("blocks > 1").drop("blocks", "own")
    bucket = F.xxhash64("component", "own").alias("bucket")
    if large.isEmpty():
        return connected_components(_links_by_group(dealt.select("set_key", "grams", bucket), "bucket", _similar(percent)))

    closer = connected_components(_links_by_group(_long_meetings(large, n_orders), "bucket", _may_be_similar(percent)))
    closer = closer.withColumnRenamed("node", "set_key")
    large = materialise(_in_blocks(large.drop("component").join(closer, "set_key")), "large-groups")
    dealt = dealt.where("blocks = 1").unionByName(large)
    links = materialise(_links_by_group(dealt.select("set_key", "grams", bucket), "bucket", _similar(percent)), "links")
    parts = connected_components(links).select(F.col("node").alias("set_key"), F.col("component").alias("part"))

    # Within the largest part of a group, no link is missing. All other pairs of blocks meet.
    parted = large.where("blocks > 1").select("set_key", "component", "n", "own", "blocks").join(parts, "set_key", "left")
    parted = parted.withColumn("part", F.coalesce("part", "set_key"))
    main = parted.groupBy("component", "part").agg(F.count(F.lit(1)).alias("size")).groupBy("component").agg(
        F.max(F.struct("size", "part"))["part"].alias("main"))
    parted = materialise(parted.join(main, "component"), "parts")
    others = _in_blocks(parted.where("part <> main").select("set_key", "component", "n"))
    others = others.withColumnsRenamed({"own": "other", "blocks": "others"}).drop("n")
    others = materialise(others, "others")
    if others.isEmpty():
        return connected_components(links)
    to = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    n_others = others.select("component", "others").distinct()
    inner = parted.where("part = main").join(n_others, "component").select(
        "set_key", F.explode(to("others")).alias("other"), "component", "own").select(
        "set_key", F.xxhash64("component", F.lit(0), "own", "other").alias("bucket"))
    outer = others.join(parted.select("set_key", "blocks"), "set_key")
    crossing = outer.select("set_key", "component", "other", F.explode(to("blocks")).alias("own")).select(
        "set_key", F.xxhash64("component", F.lit(0), "own", "other").alias("bucket"))
    among = outer.where("others > 1").select("set_key", "component", "other", F.explode(to("others")).alias("second")).select(
        "set_key", F.xxhash64("component", F.lit(1), F.least("other", "second"), F.greatest("other", "second")).alias("bucket"))
    meet = inner.unionByName(crossing).unionByName(among).join(large.select("set_key", "grams"), "set_key")
    return connected_components(links.unionByName(_links_by_group(meet, "bucket", _similar(percent))))


def similar_groups(docs: DataFrame, k: int = 5, percent: int = 80, key: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100 over word ``k``-grams.

    Returns the other columns of ``docs``, ``n`` (the number of distinct n-grams; a text of fewer than ``k`` words is
    one n-gram) and ``component``, the smallest key that links reach. A text without words is linked with nothing.
    Rows with a null key are only grouped with exact copies, and have a null component if no copy has a key.
    """
    n_orders = math.ceil(math.log(MISS) / math.log(1 - percent / 100))
    signed = materialise(set_signatures(docs, k, n_orders, text_col), "signatures")
    full = signed.where("n > 0")
    classes = full.dropDuplicates(["set_key"]).select("set_key", "n", "lowest", "sketch")
    candidates = connected_components(_links_by_group(_meetings(classes), "bucket", _may_be_similar(percent)))

    chosen = full.join(candidates, F.col("set_key") == F.col("node")).groupBy("set_key", "component").agg(
        F.min(key).alias(key))
    chosen = materialise(chosen, "candidates")
    picked = F.broadcast(chosen) if chosen.count() <= MAX_BROADCAST_CLASSES else chosen
    sets = _picked_sets(docs.select(key, text_col).join(picked, key), k, text_col).dropDuplicates(["set_key"])
    groups = _similar_sets(materialise(sets, "sets"), percent, n_orders)

    named = full.groupBy("set_key").agg(F.min(key).alias("lowest_key")).join(
        groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "group", F.coalesce("component", "set_key"))
    lowest = named.groupBy("group").agg(F.min("lowest_key").alias("component"))
    named = named.drop("component").join(lowest, "group").select("set_key", "component")
    kept = [c for c in signed.columns if c not in ("set_key", "lowest", "sketch", "component")]
    linked = full.select(*kept, "set_key").join(named, "set_key").select(*kept, "component")
    return linked.unionByName(signed.where("n = 0").select(*kept, F.col(key).alias("component")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by 4-word shingles at a similarity of 0.85."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return similar_groups(docs, k=4, percent=85).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
