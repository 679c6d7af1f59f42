"""Rule-based quality filtering with a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per failed rule, so that any
number of policies (named, versioned sets of rules) and ablations can be applied later without reading a text again:
a policy is one bitwise ``and``, an ablation one pass over the counts of distinct bit patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.corpus import SPACE, WORD, bind, read_table

SYMBOLS = "[#*$%&|<>]"

#: Name and failure condition of each rule, by bit. New rules are appended, so stored ledgers stay readable.
RULES: tuple[tuple[str, str], ...] = (
    ("too_few_words", "n_words < 50"),
    ("repeated_passages", "100 * n_repeat_words > 50 * n_words"),
    ("symbol_heavy", "100 * n_symbols > 5 * word_chars"),
    ("duplicate_lines", "100 * n_dup_lines > 40 * n_lines"),
    ("shouting", "100 * n_upper > 40 * word_chars"),
    ("exclamations", "100 * n_exclamations > 30 * n_words"),
    ("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules; a document is kept when it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
        return sum(bits[name] for name in self.rules)


BASE_POLICY = Policy("base", ("too_few_words", "repeated_passages"))
STANDARD_POLICY = Policy("standard-1", tuple(name for name, _ in RULES))


def _repeated_window_words(words: Column) -> Column:
    """Number of words that lie in a 3-word window found twice or more in ``words``.

    Windows are sorted by hash, so equal ones become neighbours; the words they cover are summed over the sorted
    starts, each start adding at most its distance to the next. Cost: one sort per document.
    """

    def starts(hashes: Column) -> Column:
        at = F.arrays_zip(hashes.alias("h"), F.sequence(F.lit(0), F.size(hashes) - 1).alias("i"))
        return bind(
            F.sort_array(at),
            lambda s: F.array_sort(F.array_distinct(F.flatten(F.zip_with(
                s, F.slice(s, 2, F.size(s)),
                lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
            )))),
        )

    def covered(s: Column) -> Column:
        steps = F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    n = F.size(words)
    hashes = F.zip_with(
        F.arrays_zip(F.slice(words, 1, n - 2).alias("a"), F.slice(words, 2, n - 2).alias("b")),
        F.slice(words, 3, n - 2),
        lambda ab, c: F.xxhash64(ab["a"], ab["b"], c),
    )
    return F.when(n >= 3, bind(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), bind(starts(h), covered)).otherwise(F.lit(0).cast("long"))
    )).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus the measurements that the rules read.

    Words are runs of characters other than ASCII white space. A null text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")
    words = F.array_remove(F.split(text, f"{SPACE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    staged = docs.withColumns({"_words": words, "_lines": lines})
    measured = staged.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": found(f"{WORD}+"),
        "n_symbols": found(f"{SYMBOLS}+"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_window_words(F.col("_words")),
        "n_upper": found("[A-ZÀ-ÖØ-Þ]+"),
        "n_exclamations": found("!+"),
    })
    return measured.drop("_words", "_lines", text_col)


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The ledger: ``docs`` without its text, the measurements, and ``failed`` with bit ``i`` set when rule ``i`` fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, rule) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, text_col).withColumn("failed", failed)


def passes(policy: Policy, failed: str = "failed") -> Column:
    """True for ledger rows that fail no rule of ``policy``."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and those that only it rejects.

    The ledger is first counted by bit pattern, so the comparison of rules works on at most ``2 ** len(RULES)`` rows.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(
        F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, (name, _) in enumerate(RULES) if name in policy.rules])
    each = patterns.select("bits", "n", F.explode(rules).alias("r"))
    return each.groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict of the standard policy for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return rule_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"),
        passes(STANDARD_POLICY).alias("kept"),
        "failed", "n_lines", "n_upper", "n_exclamations",
    )
