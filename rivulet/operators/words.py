"""Word counting over text lines.

Tokens follow :func:`rivulet.functions.parsing.line_tokens`: trailing spaces
removed, then split at every single space; words compare exactly. Counts are
hash aggregates with a map-side partial step, so a very common word is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.parsing import line_tokens


def tokens(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (1-based) and ``word``."""
    return df.select(*keep, F.posexplode(line_tokens(line_col)).alias("pos0", "word")).select(
        *keep, (F.col("pos0") + 1).cast("bigint").alias("pos"), "word"
    )


def word_counts(df: DataFrame, group_by: Sequence[str], line_col: str = "line") -> DataFrame:
    """Occurrences ``n`` of each word per ``group_by`` key."""
    words = df.select(*group_by, F.explode(line_tokens(line_col)).alias("word"))
    return words.groupBy(*group_by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, group_by: Sequence[str], top: int = 10) -> DataFrame:
    """The ``top`` most frequent words per group, ranked by ``n`` descending then word.

    Words compare by Unicode code point (Spark orders strings by their UTF-8
    bytes, which is the same order). The window runs per group over
    already-aggregated counts, one row per distinct word of the group.
    """
    rank = Window.partitionBy(*group_by).orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("word_rank", F.row_number().over(rank).cast("bigint"))
    return ranked.where(F.col("word_rank") <= top).select(*group_by, "word_rank", "word", "n")
