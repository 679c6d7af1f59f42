"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic documents are the positives; everything else is unlabelled, toxic documents among it included. The
classifiers minimise a risk estimate that takes the positives' expected share (the class prior) out of the unlabelled
risk and never lets that corrected part fall below zero, so unlabelled toxic text isn't learned as clean.

Several linear classifiers over hashed words and word beginnings are trained in parallel, each on its own bounded
sample, and averaged. Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rivulet.llm.corpus import read_table, released
from rivulet.llm.text_arrays import BASE, Texts, distinct, shingles, slices, span_hash

#: Bytes of a word's beginning that are features of their own, so that inflected and compound forms count too.
BEGINNINGS = (4, 5, 6)
N_CLASSIFIERS = 4
#: Expected number of positive and of unlabelled documents that each classifier learns from, at most.
MAX_POSITIVE, MAX_UNLABELLED = 1500, 6000
#: Bytes of text within which near copies are left out of the training.
COPIES_WITHIN = 2 << 20
#: Standard errors by which a feature's shares must differ to be learned from.
MIN_DEVIATIONS = 5.0
TOXIC_FROM = 0.5


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct word and word beginning; case of A-Z doesn't matter."""
    rows, starts, ends = texts.words()
    prefix = texts.prefix_hash(lower=True)
    found = [(rows, span_hash(prefix, starts, ends))]
    for n in BEGINNINGS:
        long = ends - starts > n
        found.append((rows[long], span_hash(prefix, starts[long], starts[long] + n) + np.uint64(n)))
    return distinct(*(np.concatenate(x) for x in zip(*found)))


@dataclass
class ToxicityModel:
    """The learned features (ascending hashes), their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: Texts) -> np.ndarray:
        raw = np.full(len(texts), self.bias)
        if len(self.features):
            rows, values = text_features(texts)
            at = np.minimum(np.searchsorted(self.features, values), len(self.features) - 1)
            known = self.features[at] == values
            raw += np.bincount(rows[known], self.weights[at[known]], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def first_of_copies(texts: Texts) -> np.ndarray:
    """False for texts that are probably a near copy of an earlier one: they share one of three minimum shingles."""
    rows, values = shingles(texts, 4)
    fresh = np.ones(len(texts), bool)
    if len(rows) == 0:
        return fresh
    has, first = np.unique(rows, return_index=True)
    for factor in (1, 3, 5):
        lowest = np.minimum.reduceat(values * BASE * np.uint64(factor), first)
        _, earliest = np.unique(lowest, return_index=True)
        again = np.ones(len(has), bool)
        again[earliest] = False
        fresh[has[again]] = False
    return fresh


#: Texts to learn from, a mark on those to use, and whether they are confirmed to be toxic.
Part = tuple[Texts, np.ndarray, bool]


def telling_features(parts: list[Part]) -> np.ndarray:
    """The features (ascending) that take part in training.

    Their shares among confirmed and other texts differ by ``MIN_DEVIATIONS`` standard errors, as hundreds of chance
    words in a long text would drown the few that matter.
    """
    known, times, n_texts = np.zeros(0, np.uint64), np.zeros((2, 0), np.int64), [0, 0]
    for texts, used, confirmed in parts:
        rows, features = text_features(texts)
        found, n = np.unique(features[used[rows]], return_counts=True)
        merged = np.union1d(known, found)
        total = np.zeros((2, len(merged)), np.int64)
        total[:, np.searchsorted(merged, known)] = times
        total[int(confirmed), np.searchsorted(merged, found)] += n
        known, times = merged, total
        n_texts[int(confirmed)] += int(used.sum())
    n0, n1 = (max(1, n) for n in n_texts)
    share = (times.sum(axis=0) + 1) / (sum(n_texts) + 2)
    gap = times[1] / n1 - times[0] / n0
    return known[np.abs(gap) > MIN_DEVIATIONS * np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))]


def train_pu(parts: list[Part], prior: float, hidden: float, steps: int = 400, rate: float = 0.05,
             penalty: float = 1e-5) -> ToxicityModel:
    """The linear model that minimises the non-negative positive-unlabelled logistic risk, by Adam on all rows.

    ``prior`` is the toxic share of all documents, ``hidden`` that of the unlabelled ones. The texts are read twice, so
    that only their telling features are held at once.
    """
    used = telling_features(parts)
    found, n = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    for texts, fresh, _ in parts:
        at, features = text_features(texts)
        known = fresh[at] & np.isin(features, used)
        found.append(((np.cumsum(fresh) - 1 + n)[at[known]], np.searchsorted(used, features[known])))
        n += int(fresh.sum())
    rows, columns = (np.concatenate(x) for x in zip(*found))
    positive = np.concatenate([np.full(int(fresh.sum()), confirmed) for _, fresh, confirmed in parts])
    n1, n0 = max(1, positive.sum()), max(1, (~positive).sum())
    w = np.zeros(len(used) + 1)
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        f = np.clip(w[-1] + np.bincount(rows, w[columns], minlength=n), -30, 30)
        p = 1 / (1 + np.exp(-f))
        as_clean = np.logaddexp(0, f)  # loss of calling a row clean
        corrected = as_clean[~positive].sum() / n0 - hidden * as_clean[positive].sum() / n1
        toward_toxic = np.where(positive, prior * (p - 1) / n1, 0.0)
        clean_part = np.where(positive, -hidden * p / n1, p / n0)
        slope = toward_toxic + clean_part if corrected >= 0 else -clean_part
        g = np.append(np.bincount(columns, slope[rows], minlength=len(used)), slope.sum())
        g[:-1] += penalty * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(used, w[:-1], float(w[-1]))


def average(models: list[ToxicityModel]) -> ToxicityModel:
    """One model with the mean weights; a feature that a model lacks weighs 0 there."""
    features, at = np.unique(np.concatenate([m.features for m in models]), return_inverse=True)
    weights = np.bincount(at, np.concatenate([m.weights for m in models]), minlength=len(features)) / len(models)
    return ToxicityModel(features, weights, float(np.mean([m.bias for m in models])))


#: Says of every text that it isn't toxic; the answer where nothing toxic was ever confirmed.
ALL_CLEAN = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -10.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
                 text_col: str = "text", seed: int = 0) -> ToxicityModel:
    """Learn from ``docs``, whose toxic members ``labels`` confirms in part.

    Each classifier takes about ``MAX_POSITIVE`` confirmed and ``MAX_UNLABELLED`` other documents, chosen by a hash of
    the key. The class prior is the toxic share of the labelled rows. Without confirmed rows every score is near 0.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(
        F.max(label).alias("is_toxic"))
    share = known.agg(F.count(F.lit(1)).alias("n"), F.sum("is_toxic").alias("toxic")).first()
    if not share["toxic"]:
        return ALL_CLEAN
    prior = min(0.9, share["toxic"] / share["n"])
    n_docs = docs.count()
    hidden = max(0.0, (prior * n_docs - share["toxic"]) / max(1, n_docs - share["toxic"]))

    def drawn(limit: int, total: int):
        """A draw for each classifier; true for about ``limit`` of ``total`` rows."""
        draws = [F.pmod(F.xxhash64(F.lit(seed + i), F.col(key)), F.lit(1 << 30)) / float(1 << 30) < limit / total
                 for i in range(N_CLASSIFIERS)]
        return F.filter(F.array(*[F.when(d, F.lit(i)) for i, d in enumerate(draws)]), lambda i: i.isNotNull())

    positive = known.where("is_toxic = 1").select(key, F.lit(True).alias("confirmed"), drawn(MAX_POSITIVE, share["toxic"]).alias("samples"))
    positive = positive.where(F.size("samples") > 0)  # bounded by N_CLASSIFIERS * MAX_POSITIVE, so it can be broadcast
    chosen = docs.select(key, text_col).join(F.broadcast(positive), key, "left")
    unlabelled = drawn(MAX_UNLABELLED, n_docs)
    chosen = chosen.select(
        key, text_col, F.coalesce("confirmed", F.lit(False)).alias("confirmed"),
        F.explode(F.when(F.col("confirmed"), F.col("samples")).otherwise(unlabelled)).alias("sample"))

    # Confirmed documents that weren't drawn are not unlabelled: they would be learned as clean.
    toxic = known.where("is_toxic = 1").select(key, F.lit(True).alias("toxic"))
    chosen = chosen.join(toxic, key, "left").where(F.col("confirmed") | F.col("toxic").isNull()).drop(key, "toxic")

    def train(frame: pa.Table) -> pa.Table:
        confirmed = frame.column("confirmed").to_numpy().astype(bool)
        parts = []
        for group in (confirmed, ~confirmed):  # the words of a text copied often would look telling
            for texts in slices(frame.column(text_col).filter(pa.array(group)), COPIES_WITHIN):
                parts.append((texts, first_of_copies(texts), group is confirmed))
        model = train_pu(parts, prior, hidden)
        return pa.table({"features": [model.features.tobytes()], "weights": [model.weights.tobytes()],
                         "bias": [model.bias]})

    found = chosen.groupBy("sample").applyInArrow(train, "features binary, weights binary, bias double").collect()
    return average([ToxicityModel(np.frombuffer(m["features"], np.uint64), np.frombuffer(m["weights"]), m["bias"])
                    for m in found]) if found else ALL_CLEAN


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``toxicity``, the estimated probability that the text is toxic; null texts count as empty.

    The text itself is dropped unless ``keep_text`` is set.
    """
    kept = [c for c in docs.columns if c != "toxicity" and (keep_text or c != text_col)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            scores = [model.score(texts) for texts in slices(batch.column(text_col))]
            values = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], values], names=[*kept, "toxicity"])

    schema = StructType([docs.schema[c] for c in kept] + [StructField("toxicity", DoubleType())])
    return docs.mapInArrow(score, schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of a fifth of them."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = fit_toxicity(docs.where(~F.col("held_out")), labels)
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
