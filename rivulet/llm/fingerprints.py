"""I-Match document fingerprints, robust to small edits.

A fingerprint uses only terms of middling rarity: those whose inverse document frequency lies within a band. This
lexicon is cut at random into subsets, and each subset gives one hash over the document's sorted distinct terms in it.
An edit changes only the hashes of the subsets it touches, so the share of equal hashes measures likeness.

Terms are hashed to ``2 ** TERM_BITS`` numbers. The lexicon is then one bit for each number, the same small size for
any corpus, and every fingerprint is computed within its row: no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.corpus import SPACE, bind, read_table

TERM_BITS = 18
#: The band, as shares of all documents that contain a term.
RAREST, COMMONEST = 0.01, 0.1
N_SUBSETS = 64
#: Text bytes in a block of neighbouring documents.
BLOCK_BYTES = 8 << 20


def _terms(text: Column) -> Column:
    """Sorted distinct term numbers of a text."""
    words = F.array_remove(F.split(F.lower(text), f"{SPACE}+"), "")
    return F.sort_array(F.array_distinct(F.transform(
        words, lambda w: F.xxhash64(w).bitwiseAND(F.lit((1 << TERM_BITS) - 1)))))


def _literal(values: list[int]) -> Column:
    """An array of longs that is part of the plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def choose_lexicon(docs: DataFrame, text_col: str = "text", rarest: float = RAREST,
                   commonest: float = COMMONEST) -> list[int]:
    """The term numbers within the band, as 64 bits a value, counted over all documents."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counts = docs.select(F.explode(_terms(text)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    n_docs = docs.count()
    bits = counts.where(F.col("n").between(rarest * n_docs, commonest * n_docs)).groupBy(
        F.shiftright("term", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(term & 63))")).alias("bits"))
    lexicon = [0] * (1 << TERM_BITS - 6)
    for row in bits.collect():  # 2 ** (TERM_BITS - 6) rows at most
        lexicon[row["at"]] = row["bits"]
    return lexicon


def subset_hashes(text: Column, lexicon: list[int], n_subsets: int = N_SUBSETS) -> Column:
    """One hash for each lexicon subset, 0 where the text has no term of it. A null text is an empty one.

    A text without any term of the lexicon is judged by all its terms.
    """
    bits = _literal(lexicon)
    chosen = lambda terms: F.filter(
        terms, lambda t: F.getbit(F.get(bits, F.shiftright(t, 6).cast("int")), t.bitwiseAND(F.lit(63)).cast("int")) == 1)

    def hashes(terms: Column) -> Column:
        part = lambda k: F.filter(terms, lambda t: F.pmod(F.shiftright(t * F.lit(0x9E3779B1), 7), F.lit(n_subsets)) == k)
        return F.transform(F.sequence(F.lit(0), F.lit(n_subsets - 1)), lambda k: bind(
            part(k), lambda p: F.when(F.size(p) == 0, F.lit(0)).otherwise(F.xxhash64(p).bitwiseAND(F.lit(0xFFFFFFFF)))))

    return bind(_terms(F.coalesce(text, F.lit(""))), lambda terms: bind(
        chosen(terms), lambda c: hashes(F.when(F.size(c) > 0, c).otherwise(terms))))


def fingerprint(hashes: Column) -> Column:
    """The subset hashes as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either text has terms of; 1 for two texts without any."""
    used = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda h: (h["a"] != 0) | (h["b"] != 0))
    return bind(used, lambda u: F.when(F.size(u) == 0, F.lit(1.0)).otherwise(
        F.size(F.filter(u, lambda h: h["a"] == h["b"])) / F.size(u)))


def _count_below(bounds: list[int], key: Column) -> Column:
    """Number of ascending ``bounds`` below ``key``, by binary search."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    values = _literal(bounds)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(values, at + step - 1) < key), at + step).otherwise(at))


def with_next(docs: DataFrame, key: str, columns: list[str], text_col: str = "text") -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: its value in the row with the next lower ``key``.

    The row with the highest key follows the last one. Null keys come last; equal keys are ordered by their text. Rows
    are sorted in blocks of neighbouring keys, and each block also gets a copy of the row that follows it, so every
    text moves about once and no task sees more than its blocks.
    """
    order = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = max(1, total // BLOCK_BYTES)
    shares = [i / n for i in range(1, n)]
    bounds = sorted(set(docs.agg(F.percentile_approx(order, shares, 20 * n)).first()[0] or [])) if shares else []
    block = _count_below(bounds, order) if bounds else F.lit(0)
    keyed = docs.withColumns({"_order": order, "_block": block})
    tops = {r["_block"]: r["top"] for r in keyed.groupBy("_block").agg(F.max("_order").alias("top")).collect()}
    if not tops:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    present = sorted(tops)
    before = dict(zip(present, [*present[1:], present[0]]))  # the block that this one's first row follows
    top = _literal([tops.get(i, 0) for i in range(len(bounds) + 1)])
    receiver = _literal([before.get(i, 0) for i in range(len(bounds) + 1)])
    own = F.struct(F.col("_block").cast("long").alias("block"), F.lit(False).alias("copy"))
    also = F.struct(F.get(receiver, F.col("_block")).alias("block"), F.lit(True).alias("copy"))
    spread = keyed.withColumn("_place", F.explode(
        F.when(F.get(top, F.col("_block")) == F.col("_order"), F.array(own, also)).otherwise(F.array(own))))
    following = Window.partitionBy("_place.block").orderBy("_place.copy", F.desc("_order"), F.xxhash64(text_col))
    out = spread.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
    return out.where(~F.col("_place.copy")).drop("_order", "_block", "_place")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, and how alike they and the next document's are.

    The edited form has the second half of the text replaced by the beginning of the next document (descending id).
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = choose_lexicon(docs)
    pairs = with_next(docs.withColumn("hashes", subset_hashes(F.col("text"), lexicon)), "doc_id", ["text", "hashes"])
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - half), F.substring(F.col("next_text"), F.lit(1), half))
    staged = pairs.withColumn("edited", edited).withColumn("edited_hashes", subset_hashes(F.col("edited"), lexicon))
    return staged.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("hashes")).alias("fingerprint"), fingerprint(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )
