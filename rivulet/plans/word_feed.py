"""Jobs over the text feed: free text lines, counted word by word per arrival batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.batches import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, batch_number, interval_index, interval_start,
)
from rivulet.operators.intervals import number_spine
from rivulet.operators.words import tokens, top_words, word_counts
from rivulet.sources.feeds import WORD_LINES, read_deliveries, read_table
from rivulet.sources.tables import read_partitions, write_partitions
from rivulet.workspace import scratch_dir

COUNTS_SCHEMA = "word STRING, n BIGINT, batch_start TIMESTAMP, batch_no BIGINT"


def _origin(spark: SparkSession, tables_dir: str, interval_us: int) -> tuple[int | None, int | None]:
    feed = read_table(spark, tables_dir, WORD_LINES)
    row = feed.agg(
        F.min(interval_index("arrival_ts", interval_us)).alias("lo"),
        F.max(interval_index("arrival_ts", interval_us)).alias("hi"),
    ).first()
    if row is None or row["lo"] is None:
        return None, None
    return int(row["lo"]), int(row["hi"]) - int(row["lo"]) + 1


def word_deliveries(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Each text line once, with the requested columns and ``line``."""
    return read_deliveries(spark, tables_dir, WORD_LINES, *columns, "line")


def line_tokens_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every line: line id, 1-based position and the word."""
    return tokens(word_deliveries(spark, tables_dir), keep=["line_id"])


def batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word per 1-second arrival batch, with the batch start time."""
    origin, _ = _origin(spark, tables_dir, MICROS_PER_SECOND)
    feed = word_deliveries(spark, tables_dir, "arrival_ts")
    if origin is None:
        return feed.sparkSession.createDataFrame([], COUNTS_SCHEMA)
    batched = feed.select(
        batch_number("arrival_ts", MICROS_PER_SECOND, origin).alias("batch_no"),
        interval_start("arrival_ts", MICROS_PER_SECOND).alias("batch_start"),
        "line",
    )
    return word_counts(batched, ["batch_no", "batch_start"])


def write_word_counts(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the counts of each 1-second arrival batch into its own folder; returns where their table lies."""
    counts = batch_word_counts(spark, tables_dir)
    write_partitions(
        counts.select("word", "n", "batch_start", "batch_no"), f"{out_dir}/counts", ["batch_no"]
    )
    return f"{out_dir}/counts"


def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count words per 1-second arrival batch and write the counts partitioned by batch.

    Nothing carries between batches; rewriting a batch replaces only its own
    partition. Returns the written table read back.
    """
    written = write_word_counts(spark, tables_dir, out_dir or scratch_dir(spark, "word_count_job"))
    return read_partitions(spark, written, COUNTS_SCHEMA).select("batch_no", "word", "n")


def hourly_word_rollup_from(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Hourly totals per word from a written per-second counts table, without the raw feed."""
    counts = read_partitions(spark, counts_dir, COUNTS_SCHEMA)
    return counts.groupBy(interval_start("batch_start", MICROS_PER_HOUR).alias("hour_start"), "word").agg(
        F.sum("n").cast("bigint").alias("n")
    )


def hourly_word_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the per-second word count job, then roll its written partitions up to hours."""
    out = out_dir or scratch_dir(spark, "hourly_word_rollup")
    return hourly_word_rollup_from(spark, write_word_counts(spark, tables_dir, out))


def batch_top_words(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ten most frequent words of each 1-second arrival batch."""
    return top_words(batch_word_counts(spark, tables_dir).drop("batch_start"), ["batch_no"], top)


def distinct_words_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, tokens and distinct words per 1-second arrival batch, empty batches included."""
    origin, last = _origin(spark, tables_dir, MICROS_PER_SECOND)
    schema = "batch_no BIGINT, n_lines BIGINT, n_tokens BIGINT, n_words BIGINT"
    if origin is None:
        return spark.createDataFrame([], schema)
    feed = word_deliveries(spark, tables_dir, "arrival_ts").select(
        batch_number("arrival_ts", MICROS_PER_SECOND, origin).alias("batch_no"), "line"
    )
    lines = feed.groupBy("batch_no").agg(F.count(F.lit(1)).alias("n_lines"))
    per_word = word_counts(feed, ["batch_no"])
    words = per_word.groupBy("batch_no").agg(
        F.sum("n").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_words")
    )
    spine = number_spine(spark, 1, last)
    return (
        spine.join(lines, "batch_no", "left")
        .join(words, "batch_no", "left")
        .select(
            "batch_no",
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
            F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        )
    )


def channel_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per channel and arrival hour.

    The busiest channel carries about a quarter of all lines; the count is a
    hash aggregate on (channel, hour, word), so the partial step combines each
    task's rows before the shuffle and the final step spreads one channel's
    words over many reducers.
    """
    feed = word_deliveries(spark, tables_dir, "channel", "arrival_ts").select(
        "channel", interval_start("arrival_ts", MICROS_PER_HOUR).alias("hour_start"), "line"
    )
    return word_counts(feed, ["channel", "hour_start"])


def trending_words_job(spark: SparkSession, tables_dir: str, minutes: int = 10, top: int = 10) -> DataFrame:
    """For every full minute, the words whose use rose most from the ``minutes`` before last to the last ones.

    Words are counted by minute first. Each count then enters the windows it belongs to, so the work after the first
    count grows with the distinct words of a minute, not with the lines.
    """
    minute = interval_index("arrival_ts", MICROS_PER_MINUTE)
    feed = word_deliveries(spark, tables_dir, "arrival_ts")
    last = read_table(spark, tables_dir, WORD_LINES).agg(F.max(minute).alias("last"))  # one row
    counts = word_counts(feed.select(minute.alias("minute"), "line"), ["minute"])
    entered = counts.withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(2 * minutes))))
    entered = entered.withColumn("end", F.col("minute") + F.col("age"))
    recent = F.when(F.col("age") <= minutes, F.col("n")).otherwise(0)
    used = entered.groupBy("end", "word").agg(F.sum(recent).alias("n"), F.sum(F.col("n") - recent).alias("n_before"))
    rising = used.withColumn("gain", F.col("n") - F.col("n_before")).where("gain > 0")
    rising = rising.join(F.broadcast(last), F.col("end") <= F.col("last") + 1)
    order = Window.partitionBy("end").orderBy(F.desc("gain"), F.desc("n"), "word")
    ranked = rising.withColumn("word_rank", F.row_number().over(order).cast("bigint")).where(F.col("word_rank") <= top)
    return ranked.select(F.timestamp_micros(F.col("end") * MICROS_PER_MINUTE).alias("minute_end"), "word_rank", "word", "n",
                         "n_before", "gain")
