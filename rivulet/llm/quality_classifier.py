"""Quality scores from document statistics: random Fourier features, ridge regression, isotonic calibration.

Random Fourier features approximate a Gaussian kernel over about a dozen statistics of the whole text. The ridge
solution needs only sums over the labelled rows (the normal equations), which tasks add up where the rows are; what
reaches the driver has a fixed size. Isotonic regression on a held-back part of the labelled rows turns the linear
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rivulet.llm.corpus import materialise, read_table
from rivulet.llm.text_arrays import Texts, slices, span_hash

STATISTICS = (
    "log_words", "word_length", "distinct_words", "repeated_neighbours", "repeated_windows", "uppercase", "digits",
    "symbols", "exclamations", "sentence_marks", "non_ascii", "repeated_lines", "log_line_length",
)
N_FEATURES = 256
CALIBRATION_BINS = 1000
#: Score from which a document counts as good.
KEEP_FROM = 0.7

_CLASSES = {
    "uppercase": range(65, 91), "digits": range(48, 58), "symbols": b"#*$%&|<>{}[]=_~^\\/@", "exclamations": b"!?",
    "sentence_marks": b".,;:", "non_ascii": range(128, 256),
}


def _share_repeated(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """For each row, the share of its values that repeat an earlier equal one."""
    total = np.bincount(rows, minlength=n)
    order = np.lexsort((values, rows))
    r, v = rows[order], values[order]
    again = np.zeros(len(r), bool)
    again[1:] = (r[1:] == r[:-1]) & (v[1:] == v[:-1])
    return np.bincount(r[again], minlength=n) / np.maximum(total, 1)


def text_statistics(texts: Texts) -> np.ndarray:
    """One row of ``STATISTICS`` for each text. An empty text has zeros."""
    n, size = len(texts), np.maximum(np.diff(texts.offsets), 1)
    rows, starts, ends = texts.words()
    prefix = texts.prefix_hash()
    words = span_hash(prefix, starts, ends)
    n_words = np.bincount(rows, minlength=n)
    same = (rows[1:] == rows[:-1]) & (words[1:] == words[:-1])
    windows = words[:-2] + words[1:-1] * np.uint64(3) + words[2:] * np.uint64(7)
    in_row = rows[:-2] == rows[2:]
    breaks = np.flatnonzero(texts.data == 10)
    line_starts = np.union1d(texts.offsets[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(texts.data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(texts.data)), len(texts.data))
    line_rows = np.searchsorted(texts.offsets, line_starts, side="right") - 1
    n_lines = np.bincount(line_rows, minlength=n)
    out = {
        "log_words": np.log1p(n_words),
        "word_length": np.bincount(rows, ends - starts, minlength=n) / np.maximum(n_words, 1),
        "distinct_words": 1 - _share_repeated(rows, words, n),
        "repeated_neighbours": np.bincount(rows[1:][same], minlength=n) / np.maximum(n_words, 1),
        "repeated_windows": _share_repeated(rows[:-2][in_row], windows[in_row], n),
        "repeated_lines": _share_repeated(line_rows, span_hash(prefix, line_starts, line_ends), n),
        "log_line_length": np.log1p(size / np.maximum(n_lines, 1)),
    }
    for name, members in _CLASSES.items():
        table = np.zeros(256, np.int64)
        table[list(members)] = 1
        counts = np.zeros(len(texts.data) + 1, np.int64)
        np.cumsum(table[texts.data], out=counts[1:])
        out[name] = np.diff(counts[texts.offsets]) / size
    return np.column_stack([out[name] for name in STATISTICS]) * (n_words > 0)[:, None]


def document_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus one column for each of ``STATISTICS``. A null text counts as empty."""
    kept = [c for c in docs.columns if c != text_col and c not in STATISTICS]
    fields = [StructField(name, DoubleType()) for name in STATISTICS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_statistics(t) for t in slices(batch.column(text_col))]
            stats = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))
            columns = [batch.column(c) for c in kept] + [pa.array(stats[:, i]) for i in range(len(STATISTICS))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *STATISTICS])

    schema = StructType([docs.schema[c] for c in kept] + fields)
    return docs.select(*kept, text_col).mapInArrow(measure, schema)


@dataclass
class QualityModel:
    """Scaling, random features, ridge weights and calibration curve of a fitted classifier."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve_x: np.ndarray
    curve_y: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([np.ones(len(stats)), waves])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.curve_x, self.curve_y)


def isotonic(x: np.ndarray, total: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing least-squares fit of the means ``total / count`` at ascending ``x``, by pooling violators."""
    blocks: list[list[float]] = []  # first x, last x, total, count
    for xi, t, c in zip(x, total, count):
        blocks.append([xi, xi, t, c])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, last, t2, c2 = blocks.pop()
            blocks[-1][1:] = [last, blocks[-1][2] + t2, blocks[-1][3] + c2]
    ends = np.array([[b[0], b[1]] for b in blocks]).ravel()
    return ends, np.repeat([b[2] / b[3] for b in blocks], 2)


def fit_quality(labelled: DataFrame, label: str = "label", key: str = "doc_id", n_features: int = N_FEATURES,
                ridge: float = 1e-3, seed: int = 0) -> QualityModel:
    """Fit a classifier to rows that carry ``STATISTICS`` and a 0/1 ``label``; rows without a label are ignored.

    A fifth of the rows, chosen by a hash of ``key``, only calibrates the scores. Without any labelled row every
    score is 0.5.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    spread = labelled.agg(*[f(s).alias(f"{f.__name__}_{s}") for f in (F.avg, F.stddev_pop) for s in STATISTICS]).first()
    mean = np.array([spread[f"avg_{s}"] or 0.0 for s in STATISTICS])
    scale = np.array([spread[f"stddev_pop_{s}"] or 1.0 for s in STATISTICS])
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean, scale, rng.normal(0, 0.35, (len(STATISTICS), n_features)), rng.uniform(0, 2 * np.pi, n_features),
        np.zeros(n_features + 1), np.array([0.0]), np.array([0.5]),
    )
    size = n_features + 1
    calibrates = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(5)) == 0

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 2))
        for frame in frames:
            z, y = model.features(frame[list(STATISTICS)].to_numpy()), frame[label].to_numpy(float)
            total += np.column_stack([z.T @ z, z.T @ y, z.sum(axis=0)])
        yield pd.DataFrame({"cell": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    parts = labelled.where(~calibrates).select(*STATISTICS, label).mapInPandas(sums, "cell int, value double")
    cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()  # one row for each cell of the equations
    total = np.zeros((size, size + 2))
    total.ravel()[cells["cell"]] = cells["value"]
    if total[0, 0] == 0:
        return model
    penalty = ridge * total[0, 0] * np.eye(size)
    penalty[0, 0] = 0
    model.weights = np.linalg.solve(total[:, :size] + penalty + 1e-9 * np.eye(size), total[:, size])

    def to_bins(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            raw = np.clip(model.raw(frame[list(STATISTICS)].to_numpy()), -0.5, 1.5)
            yield pd.DataFrame({"bin": ((raw + 0.5) / 2 * CALIBRATION_BINS).astype("int32"), "label": frame[label].astype(float)})

    bins = labelled.where(calibrates).select(*STATISTICS, label).mapInPandas(to_bins, "bin int, label double")
    curve = bins.groupBy("bin").agg(F.sum("label").alias("t"), F.count("label").alias("c")).orderBy("bin").collect()
    if curve:
        x = (np.array([r["bin"] for r in curve]) + 0.5) / CALIBRATION_BINS * 2 - 0.5
        model.curve_x, model.curve_y = isotonic(x, [r["t"] for r in curve], [r["c"] for r in curve])
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``stats`` with its ``STATISTICS`` replaced by ``score``, the probability of good quality."""
    kept = [c for c in stats.columns if c not in STATISTICS and c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(s).to_numpy(zero_copy_only=False) for s in STATISTICS])
            scores = pa.array(model.score(values), pa.float64())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], scores], names=[*kept, "score"])

    schema = StructType([stats.schema[c] for c in kept] + [StructField("score", DoubleType())])
    return stats.select(*kept, *STATISTICS).mapInArrow(score, schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    stats = materialise(document_statistics(docs), "quality-statistics")
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    model = fit_quality(stats.where(~F.col("held_out")).join(labels, "doc_id"))
    return score_quality(stats, model).withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
