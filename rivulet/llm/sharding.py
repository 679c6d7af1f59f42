"""Random global order and equal shards by a two-pass external shuffle.

Pass one scatters the records uniformly over buckets that fit in memory, by a seeded hash. Pass two shuffles each
bucket on its own (Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it. The buckets one after the other are
a random order of all records; shards are equal runs of that order, so their row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.corpus import materialise, read_table

BUCKET_BYTES = 16 << 20
#: Up to so many buckets (24 bytes each), their places are broadcast; beyond that, Spark joins by shuffling.
MAX_BROADCAST_BUCKETS = 1_000_000
N_SHARDS = 24
LAW = "rows"


def record_bytes(text: Column) -> Column:
    """Bytes a record takes: its text in UTF-8 and eight for its id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def shard_records(docs: DataFrame, n_shards: int = N_SHARDS, seed: int = 0, bucket_bytes: int = BUCKET_BYTES,
                  text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` in a random place: all its columns, and ``shard`` and ``slot`` (from 0, without gaps).

    Columns of ``docs`` named ``shard`` or ``slot`` are replaced. Equal rows and null keys spread like any others,
    because the scattering hash also takes the row's place in its input partition; ``docs`` should therefore be read
    from a table. No bucket holds much more than ``bucket_bytes``, unless a single record does. An empty table gives
    an empty result.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(record_bytes(F.col(text_col)))).first()[0] or 0
    n_buckets = max(1, -(-total // bucket_bytes))
    scattered = docs.select(
        F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(n_buckets)).alias("bucket"),
        F.struct(*docs.columns).alias("record"),
    ).repartition(n_buckets, "bucket")
    shuffled = scattered.groupBy("bucket").agg(F.collect_list("record").alias("records")).select(
        "bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
    written = materialise(shuffled, "shards")

    counts = written.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(  # one row a bucket
        "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
        F.sum("n").over(Window.partitionBy()).alias("total"))
    if n_buckets <= MAX_BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    place = F.col("start") + F.col("place")
    shard = F.expr(f"((start + place + 1) * {n_shards} - 1) div total").cast("int")
    return written.join(starts, "bucket").withColumn("shard", shard).select(
        "record.*", "shard", (place - F.expr(f"(shard * total) div {n_shards}")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``sharded`` to a new folder, one subfolder a shard, each file in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document among 24 shards whose row counts differ by one at most."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return shard_records(docs).select(
        "doc_id",
        record_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit(LAW).alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
