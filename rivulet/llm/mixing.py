"""Mixing documents of uncertain domain to target weights.

A classifier trained on labelled rows gives every document a posterior over the domains. Documents then get rates (how
often each is used in expectation) such that the expected tokens of each domain match the targets. The rates solve a
least-squares problem under a lower bound by projected gradient steps. A step needs a few sums over all documents, and
a rate depends only on its document's posterior and one small vector, so nothing else moves.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from rivulet.llm.corpus import few_rows, materialise, read_table
from rivulet.llm.packing import load_tokenizer
from rivulet.llm.text_arrays import Texts, slices, span_hash

FEATURE_BITS = 14
#: Expected number of labelled rows that the classifier learns from, at most.
MAX_LABELLED = 40_000
#: A text counts as this many independent words at most, which keeps the posteriors of long texts soft.
EVIDENCE_WORDS = 8
#: Largest difference between a domain's share of the tokens and its target.
TOLERANCE = 1e-3
#: Weight of the rates' distance from one against the missed tokens: small, so that targets within reach are met.
SOFTNESS = 1e-5

#: Target share of the tokens by language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def _word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    rows, starts, ends = texts.words()
    return rows, (span_hash(texts.prefix_hash(lower=True), starts, ends) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


@dataclass
class DomainModel:
    """Multinomial naive Bayes over hashed words: log probabilities by feature and domain, and log priors."""

    domains: list[str]
    log_words: np.ndarray
    log_prior: np.ndarray

    def posterior(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Number of words and domain posterior of each text; without words it is the prior."""
        rows, features = _word_features(texts)
        n = np.bincount(rows, minlength=len(texts))
        score = np.column_stack([np.bincount(rows, column[features], minlength=len(texts)) for column in self.log_words.T])
        score *= (np.minimum(n, EVIDENCE_WORDS) / np.maximum(n, 1))[:, None]
        score += self.log_prior
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return n, score / score.sum(axis=1, keepdims=True)


def fit_domains(labelled: DataFrame, domains: list[str], domain_col: str, text_col: str = "text",
                key: str = "doc_id", seed: int = 0) -> DomainModel:
    """Learn from about ``MAX_LABELLED`` rows of ``labelled`` whose ``domain_col`` names one of ``domains``."""
    rows = labelled.where(F.col(domain_col).isin(domains))
    share = MAX_LABELLED / max(MAX_LABELLED, rows.count())
    rows = rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents = np.zeros((len(domains), 1 << FEATURE_BITS)), np.zeros(len(domains))
        for batch in batches:
            number = np.array([domains.index(d) for d in batch.column(domain_col).to_pylist()], np.int64)
            documents += np.bincount(number, minlength=len(domains))
            for texts in slices(batch.column(text_col)):
                at, features = _word_features(texts)
                both = (number[at + texts.first_row] << FEATURE_BITS) + features
                total += np.bincount(both, minlength=total.size).reshape(total.shape)
        yield pa.RecordBatch.from_pydict({"domain": pa.array(range(len(domains)), pa.int32()), "documents": documents,
                                          "words": pa.array(total.tolist(), pa.list_(pa.float64()))})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"domain": frame["domain"][:1], "documents": [frame["documents"].sum()],
                             "words": [np.sum(frame["words"].to_list(), axis=0)]})

    schema = "domain int, documents double, words array<double>"
    sums = rows.select(domain_col, text_col).mapInArrow(count, schema).groupBy("domain").applyInPandas(add, schema)
    words, documents = np.ones((len(domains), 1 << FEATURE_BITS)), np.ones(len(domains))
    for row in sums.collect():  # one row a domain
        words[row["domain"]] += row["words"]
        documents[row["domain"]] += row["documents"]
    return DomainModel(domains, np.log(words / words.sum(axis=1, keepdims=True)).T, np.log(documents / documents.sum()))


def domain_posteriors(docs: DataFrame, model: DomainModel, text_col: str = "text", keep_text: bool = False,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``posterior`` (in the order of the model's domains).

    Tokens are those of the packing vocabulary in ``tokenizer_dir``, or words when there is none.
    The text itself is dropped unless ``keep_text`` is set.
    """
    kept = [c for c in docs.columns if c not in ("n_tokens", "posterior") and (keep_text or c != text_col)]

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            found = [model.posterior(texts) for texts in slices(batch.column(text_col))]
            if tokenizer_dir:
                encode = load_tokenizer(tokenizer_dir).encode
                n = [len(encode(text.as_py() or "", allowed_special="all")) for text in batch.column(text_col)]
            else:
                n = np.concatenate([x for x, _ in found]) if found else np.zeros(0, np.int64)
            posterior = np.concatenate([p for _, p in found]).tolist() if found else []
            yield pa.RecordBatch.from_arrays(
                [*batch.select(kept).columns, pa.array(n, pa.int64()), pa.array(posterior, pa.list_(pa.float64()))],
                names=[*kept, "n_tokens", "posterior"])

    added = [StructField("n_tokens", LongType()), StructField("posterior", ArrayType(DoubleType()))]
    return docs.mapInArrow(classify, StructType([docs.schema[c] for c in kept] + added))


def fit_rates(classified: DataFrame, weights: list[float], least: float = 0.0) -> np.ndarray:
    """The vector ``pull`` for which the rates ``max(least, 1 - posterior . pull)`` match ``weights``.

    These are the rates closest to one, in squares weighted by tokens, that give the domains their shares of the expected
    tokens. The total is the smallest for which no domain has to lose tokens, or a larger one where documents of mixed
    domain need it. Each step follows the gradient, scaled by the second moment of the documents above their bound, and
    projects all rates on the bound again; a step that overshoots is halved. Shares that no rates can give are met as
    far as ``SOFTNESS`` allows, and logged.
    """
    share = np.array(weights) / sum(weights)
    d = len(share)
    names = [f"m{i}" for i in range(d * (d + 1) + 1)]
    schema = ", ".join(f"{name} double" for name in names)

    def measure(pull: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Expected tokens by domain, second moment of the documents that can move, and height of the dual problem."""

        def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(names))
            for frame in frames:
                if len(frame):
                    p, t = np.array(frame["posterior"].to_list()), frame["n_tokens"].to_numpy()
                    change = p @ pull
                    rate = np.maximum(least, 1 - change)
                    moment = (p * (t * (1 - change >= least))[:, None]).T @ p
                    height = t @ ((rate - 1) ** 2 / 2 + change * rate)
                    total += np.concatenate([p.T @ (t * rate), moment.ravel(), [height]])
            yield pd.DataFrame([total], columns=names)

        row = classified.select("n_tokens", "posterior").mapInPandas(add, schema).agg(*[F.sum(n).alias(n) for n in names])
        total = np.array([x or 0.0 for x in row.first()])
        return total[:d], total[d:-1].reshape(d, d), total[-1]

    pull = np.zeros(d)
    now, moment, height = measure(pull)
    smallest, soft = np.max(now / share), SOFTNESS * now.sum()
    if soft == 0:
        return pull
    # First with any total: the pull is then at right angles to the shares. Then with the smallest one, if that is larger.
    for ways, wanted in ((np.linalg.svd(share[None])[2][1:].T, 0.0), (np.eye(d), smallest)):
        if wanted and now.sum() >= wanted:
            break
        height_at = lambda h, x: h - wanted * (x @ share) - soft * (x @ x) / 2
        while True:
            slope = ways.T @ (now - wanted * share - soft * pull)
            if np.abs(slope).max(initial=0) <= TOLERANCE / 4 * now.sum():
                break
            step = ways @ np.linalg.solve(ways.T @ moment @ ways + soft * np.eye(ways.shape[1]), slope)
            found = measure(pull + step)
            while height_at(found[2], pull + step) <= height_at(height, pull) and np.abs(step).max() > 1e-9:
                step /= 2
                found = measure(pull + step)
            if np.abs(step).max() <= 1e-9:  # as high as the arithmetic can tell
                break
            pull, (now, moment, height) = pull + step, found
    missed = np.abs(now / now.sum() - share).max()
    if missed > TOLERANCE:
        logging.getLogger(__name__).warning("token shares miss their targets by up to %.4f", missed)
    return pull


def mix_to_weights(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], domain_col: str,
                   text_col: str = "text", key: str = "doc_id", least: float = 0.0, seed: int = 0,
                   keep_text: bool = False, tokenizer_dir: str | None = None) -> DataFrame:
    """Rates under which ``docs`` has the token shares ``weights`` by domain.

    Returns the other columns of ``docs``, ``n_tokens``, ``posterior`` (by domain, in the order of ``weights``),
    ``rate`` (at least ``least``) and ``copies``: the rate rounded up or down by a hash of the key, with the rate as
    its expected value. Weights must be positive. Null and empty texts have no tokens and the prior as posterior.
    The text stays only with ``keep_text``. Tokens are those of the packing vocabulary in ``tokenizer_dir``, or words
    when there is none.
    """
    model = fit_domains(labelled, list(weights), domain_col, text_col, key, seed)
    docs = docs.drop("rate", "copies")
    classified = materialise(domain_posteriors(docs, model, text_col, keep_text, tokenizer_dir), "posteriors")
    pull = fit_rates(classified, list(weights.values()), least)
    change = sum((F.col("posterior")[i] * float(x) for i, x in enumerate(pull)), F.lit(0.0))
    rate = F.greatest(F.lit(float(least)), F.lit(1.0) - change)
    draw = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return classified.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates of all documents for the token shares of ``LANGUAGE_WEIGHTS``, languages judged from the text.

    Tokens are those of the vocabulary in ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, tables_dir, "documents")
    return mix_to_weights(docs.select("doc_id", "text"), docs, LANGUAGE_WEIGHTS, "lang",
                          tokenizer_dir=os.environ["TOKENIZER_DIR"])
