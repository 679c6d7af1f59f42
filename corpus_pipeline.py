"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept and returns documents with the same columns; the last returns the place of
every piece in the training sequences. Between stages the documents are written to the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.corpus import materialise, read_table
from rivulet.llm.mixing import LANGUAGE_WEIGHTS, mix_to_weights
from rivulet.llm.ngram_join import MAX_BROADCAST_CLASSES, similar_groups
from rivulet.llm.packing import pack_documents
from rivulet.llm.personal_data import sanitise
from rivulet.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are probably toxic."""
    model = fit_toxicity(docs.select("doc_id", "text"), read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs, model, keep_text=True)
    return scored.where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (5-word shingles, similarity 0.8); textless ones stay."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))  # equal only for repeated rows
    groups = materialise(similar_groups(keyed.select("_row", "text"), key="_row"), "groups")
    kept = F.col("_row") == F.col("component")
    # Of most rows nothing needs to be known: they occur once and stay.
    others = materialise(groups.groupBy("_row").agg(F.first(kept).alias("_kept"), F.count(F.lit(1)).alias("_times")).where(
        "not _kept or _times > 1").select("_row", "_kept"), "dropped-or-repeated")
    if others.count() > MAX_BROADCAST_CLASSES:  # moves the texts once
        firsts = groups.where(kept).select("_row").distinct()
        return keyed.join(firsts, "_row").dropDuplicates(["_row"]).select(*docs.columns)
    marked = keyed.join(F.broadcast(others), "_row", "left")
    repeated = marked.where("_kept").dropDuplicates(["_row"])
    return marked.where("_kept is null").unionByName(repeated).select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Generalise personal data, and words that disclose it, in the texts."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents until the languages have their target shares; every document stays at least once."""
    mixed = mix_to_weights(docs, docs, LANGUAGE_WEIGHTS, "lang", least=1.0, keep_text=True,
                           tokenizer_dir=os.environ["TOKENIZER_DIR"])
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack_documents(docs.select("doc_id", "text"), os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_similar),
    ("personal data", remove_personal_data),
    ("language mix", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
