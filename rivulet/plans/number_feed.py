"""Jobs over the number feed: one integer per line, from metering channels.

Each function takes a session and the folder holding the feed tables and
returns a DataFrame. Jobs that must leave tables behind (quarantine, ledgers,
per-batch folders) write under ``out_dir``, by default a fresh folder under
the session's checkpoint root, and return what they wrote, read back. A
one-shot output refuses to replace a folder that already exists; only the
resumable jobs (with a ledger) add to an existing ``out_dir``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.batches import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    batch_number,
    batch_start_of,
    interval_index,
    interval_start,
    utc_date,
)
from rivulet.functions.parsing import number_line
from rivulet.operators.indexing import gap_free_index
from rivulet.operators.intervals import number_spine, running_sum, silent_runs
from rivulet.operators.positions import admitted_positions, held_positions, locate, rows_at
from rivulet.operators.reservoir import (
    NOFILL,
    RECENCY,
    UNIFORM,
    check_settings,
    merge_reservoirs,
    printed_samples,
    reservoir_sample,
    snapshots,
    with_decisions,
)
from rivulet.sources.feeds import NUMBER_LINES, read_deliveries, read_table
from rivulet.sources.tables import read_or_empty, read_partitions, write_partitions
from rivulet.workspace import scratch_dir

TEN_SECONDS = 10 * MICROS_PER_SECOND
# Rows are counted in intervals this short to find the ones at given positions.
POSITION_INTERVAL = MICROS_PER_SECOND // 10


def utc_micros(text: str) -> int:
    """Epoch microseconds of an ISO date-time read as UTC (an explicit offset wins)."""
    stamp = datetime.fromisoformat(text)
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=timezone.utc)
    return int(stamp.timestamp()) * 1_000_000 + stamp.microsecond


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_dir(spark, name)


def number_deliveries(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Each number-feed line once, with ``valid`` and ``value`` (null unless valid)."""
    feed = read_deliveries(spark, tables_dir, NUMBER_LINES, *columns, "line")
    valid, value = number_line("line")
    return feed.select(*feed.columns, valid.alias("valid"), value.alias("value"))


def valid_numbers(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Valid deliveries only: ``line_id``, ``arrival_ts``, the requested columns and ``value``."""
    cols = ["arrival_ts", *[c for c in columns if c != "arrival_ts"]]
    feed = number_deliveries(spark, tables_dir, *cols)
    return feed.where(F.col("valid")).select("line_id", *cols, "value")


def indexed_numbers(spark: SparkSession, tables_dir: str, *columns: str, start: int = 0) -> DataFrame:
    """Valid deliveries with ``idx``: their gap-free position by arrival time, then line id."""
    return gap_free_index(valid_numbers(spark, tables_dir, *columns), ["arrival_ts", "line_id"], start=start)


def _batch_bounds(spark: SparkSession, tables_dir: str, interval_us: int) -> tuple[int | None, int | None]:
    """(origin interval, last batch number) of the whole feed, all deliveries counted."""
    feed = read_table(spark, tables_dir, NUMBER_LINES)
    row = feed.agg(
        F.min(interval_index("arrival_ts", interval_us)).alias("lo"),
        F.max(interval_index("arrival_ts", interval_us)).alias("hi"),
    ).first()
    if row is None or row["lo"] is None:
        return None, None
    return int(row["lo"]), int(row["hi"]) - int(row["lo"]) + 1


# ---------------------------------------------------------------- parsing


def number_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery with its raw line, whether it is a 32-bit integer, and the value when it is."""
    feed = number_deliveries(spark, tables_dir)
    return feed.select("line_id", "line", "valid", "value")


# ---------------------------------------------------------------- reservoirs


def numbers_at(rows: DataFrame, counts: DataFrame, k: int, seed: int, mode: str, *, final: bool = True) -> DataFrame:
    """The numbers that a k-slot reservoir holds at the end, or (``final=False``) all that it ever admits.

    ``rows`` are valid numbers, copies included, with ``line_id``, ``arrival_ts`` and a payload; ``counts`` has their
    distinct lines by :data:`POSITION_INTERVAL` (``interval``, ``n_rows``). Adds ``idx`` and ``slot``.
    """
    check_settings(k, mode)
    spark = rows.sparkSession
    total = counts.agg(F.sum("n_rows").alias("n")).first()["n"] or 0
    positions = (held_positions if final else admitted_positions)(spark, total, k, seed, mode)
    found = rows_at(rows, interval_index("arrival_ts", POSITION_INTERVAL), ["arrival_ts", "line_id"],
                    locate(positions, counts, total))
    return found.drop("interval")


def _sampled_numbers(
    spark: SparkSession, tables_dir: str, k: int, seed: int, mode: str, *columns: str, final: bool = True
) -> DataFrame:
    """:func:`numbers_at` over the number feed. The feed is counted by its ids; lines are read where a sampled one lies."""
    valid, value = number_line("line")
    feed = read_table(spark, tables_dir, NUMBER_LINES)
    ids = feed.where(valid).select("line_id", interval_index("arrival_ts", POSITION_INTERVAL).alias("interval")).distinct()
    counts = ids.groupBy("interval").agg(F.count(F.lit(1)).alias("n_rows")).checkpoint()
    rows = feed.where(valid).select("line_id", "arrival_ts", *columns, value.alias("value"))
    return numbers_at(rows, counts, k, seed, mode, final=final)


def reservoir_uniform(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Uniform fixed-size sample of the valid numbers, carrying each line's channel and arrival time."""
    sample = _sampled_numbers(spark, tables_dir, k, seed, UNIFORM, "channel")
    return sample.select("slot", "idx", "value", "line_id", "channel", "arrival_ts")


def reservoir_nofill(spark: SparkSession, tables_dir: str, k: int = 5000, seed: int = 42) -> DataFrame:
    """The sampler without a fill phase: every admitted row goes to a drawn slot."""
    return _sampled_numbers(spark, tables_dir, k, seed, NOFILL).select("slot", "idx", "value", "line_id")


def reservoir_recency(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """The sampler with the reversed admission test, which favours recent rows."""
    return _sampled_numbers(spark, tables_dir, k, seed, RECENCY).select("slot", "idx", "value", "line_id")


def reservoir_trace(
    spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42, mode: str = UNIFORM
) -> DataFrame:
    """Every reservoir decision: phase, threshold ``k / idx``, draw, admission and slot."""
    check_settings(k, mode)
    rows = indexed_numbers(spark, tables_dir)
    traced = with_decisions(rows, k, seed, mode)
    return traced.select(
        "line_id",
        "idx",
        "value",
        F.when(F.col("idx") <= k, F.lit("fill")).otherwise(F.lit("replace")).alias("phase"),
        "probability",
        "u",
        "admitted",
        "slot",
    )


def _admitted_with_batches(
    spark: SparkSession, tables_dir: str, k: int, seed: int, mode: str, interval_us: int
) -> tuple[DataFrame, DataFrame, int | None]:
    origin, last = _batch_bounds(spark, tables_dir, interval_us)
    if origin is None:
        origin, last = 0, 0
    admitted = _sampled_numbers(spark, tables_dir, k, seed, mode, final=False)
    admitted = admitted.withColumn("batch_no", batch_number("arrival_ts", interval_us, origin))
    spine = number_spine(spark, 1, last)
    return admitted, spine, origin


def reservoir_snapshots(
    spark: SparkSession,
    tables_dir: str,
    k: int = 10,
    seed: int = 42,
    mode: str = NOFILL,
    pad: int | None = 0,
) -> DataFrame:
    """The sample printed in slot order after every 10-second batch, empty batches included."""
    check_settings(k, mode)
    admitted, spine, _ = _admitted_with_batches(spark, tables_dir, k, seed, mode, TEN_SECONDS)
    held = snapshots(admitted, spine, k, payload=["value"])
    return printed_samples(held, spine, k, pad=pad).select("batch_no", "sample", "sample_text")


def reservoir_merge(
    spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Sample each arrival hour into a partial reservoir, write the partials, then merge them.

    The merge reads only the written partials (at most ``k`` rows per hour),
    never the lines: admission depends on the global index alone, so the
    highest-index holder of a slot across partials is the whole feed's holder.
    """
    check_settings(k, UNIFORM)
    out = _out(spark, out_dir, "reservoir_merge")
    rows = indexed_numbers(spark, tables_dir).withColumn("hour", interval_index("arrival_ts", MICROS_PER_HOUR))
    partials = reservoir_sample(rows, k, seed, UNIFORM, group_by=["hour"], payload=["value"])
    write_partitions(partials, f"{out}/partials", ["hour"])
    schema = "slot BIGINT, idx BIGINT, line_id BIGINT, value BIGINT, hour BIGINT"
    written = read_partitions(spark, f"{out}/partials", schema)
    return merge_reservoirs(written, payload=["value"]).select("slot", "idx", "value", "line_id")


def number_reservoir_job(
    spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """A k-slot uniform reservoir across 10-second batches, reported in full after every batch.

    Writes the quarantine of bad lines, the admission log (each admitted row
    with its batch) and the per-batch snapshots; returns the snapshots.
    """
    check_settings(k, UNIFORM)
    out = _out(spark, out_dir, "number_reservoir_job")
    origin, _ = _batch_bounds(spark, tables_dir, TEN_SECONDS)
    feed = number_deliveries(spark, tables_dir, "arrival_ts")
    if origin is not None:
        bad = feed.where(~F.col("valid")).select(
            "line_id", batch_number("arrival_ts", TEN_SECONDS, origin).alias("batch_no"), "arrival_ts", "line"
        )
        bad.write.parquet(f"{out}/quarantine")
    admitted, spine, _ = _admitted_with_batches(spark, tables_dir, k, seed, UNIFORM, TEN_SECONDS)
    admitted.select("batch_no", "slot", "idx", "value", "line_id").write.parquet(
        f"{out}/admission_log"
    )
    log = read_partitions(spark, f"{out}/admission_log", "batch_no BIGINT, slot BIGINT, idx BIGINT, value BIGINT, line_id BIGINT")
    held = snapshots(log, spine, k, payload=["value"])
    held.select("batch_no", "slot", "idx", "value", "line_id").write.parquet(f"{out}/snapshots")
    return read_partitions(spark, f"{out}/snapshots", "batch_no BIGINT, slot BIGINT, idx BIGINT, value BIGINT, line_id BIGINT")


def hourly_sum_estimate(spark: SparkSession, tables_dir: str, m: int = 1000, seed: int = 42) -> DataFrame:
    """Estimate each hour's sum from a uniform sample of at most ``m`` of its valid values.

    Each hour's valid deliveries are indexed in arrival order and sampled
    with an ``m``-slot uniform reservoir: a sample without replacement of
    ``min(m, n)`` rows. The estimate is ``n`` times the sample mean, exact
    when the hour has at most ``m`` rows.
    """
    check_settings(m, UNIFORM)
    rows = valid_numbers(spark, tables_dir).withColumn("hour_start", interval_start("arrival_ts", MICROS_PER_HOUR))
    counts = rows.groupBy("hour_start").agg(F.count(F.lit(1)).alias("n_valid"))
    indexed = gap_free_index(rows, ["arrival_ts", "line_id"], within=["hour_start"])
    sample = reservoir_sample(indexed, m, seed, UNIFORM, group_by=["hour_start"], payload=["value"])
    sums = sample.groupBy("hour_start").agg(F.sum("value").alias("total"), F.count("value").alias("n_sampled"))
    estimate = F.col("total").cast("double") * F.col("n_valid") / F.col("n_sampled")  # not by the rounded mean
    return counts.join(sums, "hour_start").select("hour_start", "n_valid", estimate.alias("est_sum"))


# ---------------------------------------------------------------- indexing


def channel_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid deliveries with ``idx``: their gap-free position within their channel, in arrival order."""
    rows = valid_numbers(spark, tables_dir, "channel")
    return gap_free_index(rows, ["arrival_ts", "line_id"], within=["channel"])


def channel_line_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free position of each valid value within its channel, in arrival order."""
    return channel_numbers(spark, tables_dir).select("channel", "line_id", "value", "idx")


LEDGER_SCHEMA = "batch_no BIGINT, n_rows BIGINT, first_idx BIGINT, last_idx BIGINT"
INDEX_SCHEMA = "line_id BIGINT, value BIGINT, idx BIGINT, batch_no BIGINT"
QUARANTINE_SCHEMA = "line_id BIGINT, arrival_ts TIMESTAMP, line STRING, batch_no BIGINT"


def line_index_job(
    spark: SparkSession,
    tables_dir: str,
    start: int = 0,
    out_dir: str | None = None,
    until_batch: int | None = None,
) -> DataFrame:
    """Gap-free running index of valid values in arrival order, continuing from ``start``.

    Bad lines are quarantined. Output is partitioned by 10-second batch, and a
    ledger records each batch's row count and index range. A rerun over the
    same ``out_dir`` takes the lines not recorded yet, numbering from the
    ledger's last index: a line that arrives in a batch indexed before takes
    the next free index. ``until_batch`` stops after that batch (to run the job
    in steps). Batches keep their numbers, so one from before the first has a
    number below 1. Rewriting a batch replaces only its own partition.
    """
    out = _out(spark, out_dir, "line_index_job")
    origin, last = _batch_bounds(spark, tables_dir, TEN_SECONDS)
    if origin is None:
        return spark.createDataFrame([], INDEX_SCHEMA)
    ledger = read_or_empty(spark, f"{out}/ledger", LEDGER_SCHEMA)
    done = ledger.agg(F.count(F.lit(1)).alias("n"), F.max("last_idx").alias("i")).first()
    offset = int(done["i"]) if done["i"] is not None else start
    index = read_or_empty(spark, f"{out}/index", INDEX_SCHEMA)
    quarantine = read_or_empty(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).join(ledger, "batch_no", "left_semi")
    kept = index.where(F.col("idx") <= offset)
    feed = number_deliveries(spark, tables_dir, "arrival_ts")
    if done["n"]:
        recorded = kept.select("line_id", "batch_no").unionByName(quarantine.select("line_id", "batch_no"))
        known = feed.join(recorded, "line_id").select("arrival_ts", "batch_no").first()
        if known:
            number = batch_number("arrival_ts", TEN_SECONDS, origin) - F.col("batch_no")
            shift = int(spark.createDataFrame([known], "arrival_ts TIMESTAMP, batch_no BIGINT").select(number).first()[0])
            origin, last = origin + shift, last - shift
        feed = feed.join(recorded, "line_id", "left_anti")
    # A run that ended before its ledger was written left rows beyond the last index; they are all written anew.
    unfinished = index.where(F.col("idx") > offset).agg(F.max("batch_no")).first()[0]
    stop = last if until_batch is None else min(max(until_batch, unfinished or until_batch), last)
    todo = feed.withColumn("batch_no", batch_number("arrival_ts", TEN_SECONDS, origin)).where(F.col("batch_no") <= stop)
    valid = todo.where(F.col("valid")).select("line_id", "arrival_ts", "value", "batch_no")
    bad = todo.where(~F.col("valid")).select("line_id", "arrival_ts", "line", "batch_no")
    batches = todo.select("batch_no").distinct()
    indexed = gap_free_index(valid, ["arrival_ts", "line_id"], start=offset).select("line_id", "value", "idx", "batch_no")
    if done["n"]:  # partitions are replaced whole, so they get their earlier rows again
        batches = batches.checkpoint()
        indexed = indexed.unionByName(kept.join(batches, "batch_no", "left_semi").select(indexed.columns))
        bad = bad.unionByName(quarantine.join(batches, "batch_no", "left_semi").select(bad.columns)).checkpoint()
    write_partitions(bad, f"{out}/quarantine", ["batch_no"])
    write_partitions(indexed, f"{out}/index", ["batch_no"])
    # The ledger is written last: a batch counts as done only once its rows are in place. Batches of bad lines count too.
    indexes = read_partitions(spark, f"{out}/index", INDEX_SCHEMA).groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx")
    )
    entries = batches.join(indexes, "batch_no", "left").fillna(0, ["n_rows"])
    write_partitions(entries, f"{out}/ledger", ["batch_no"])
    return read_partitions(spark, f"{out}/index", INDEX_SCHEMA)


LOAD_SCHEMA = "line_id BIGINT, value BIGINT, idx BIGINT, load_no BIGINT"
LOAD_LEDGER_SCHEMA = "load_no BIGINT, n_rows BIGINT, last_idx BIGINT"


def index_load(
    spark: SparkSession, rows: DataFrame, load_no: int, out_dir: str
) -> None:
    """Append one load of valid rows to the index at ``out_dir``, continuing from its ledger.

    Only the ledger (one row per earlier load) is read, never earlier loads'
    lines. The load's rows go to their own partition and its ledger row is
    written last.
    """
    ledger = read_or_empty(spark, f"{out_dir}/ledger", LOAD_LEDGER_SCHEMA).where(F.col("load_no") < load_no)
    last = ledger.agg(F.max("last_idx").alias("i")).first()["i"]
    offset = int(last) if last is not None else 0
    indexed = gap_free_index(rows, ["arrival_ts", "line_id"], start=offset).withColumn("load_no", F.lit(load_no))
    write_partitions(indexed.select("line_id", "value", "idx", "load_no"), f"{out_dir}/index", ["load_no"])
    written = read_partitions(spark, f"{out_dir}/index", LOAD_SCHEMA).where(F.col("load_no") == load_no)
    entry = written.groupBy("load_no").agg(F.count(F.lit(1)).alias("n_rows"), F.max("idx").alias("last_idx"))
    if entry.isEmpty():
        entry = spark.createDataFrame([(load_no, 0, offset)], LOAD_LEDGER_SCHEMA)
    write_partitions(entry, f"{out_dir}/ledger", ["load_no"])


def incremental_index_append(
    spark: SparkSession, tables_dir: str, cut: str = "2026-03-02 12:00:00", out_dir: str | None = None
) -> DataFrame:
    """Index valid values in two loads split at ``cut`` (UTC); load 2 continues from load 1's ledger."""
    out = _out(spark, out_dir, "incremental_index_append")
    rows = valid_numbers(spark, tables_dir)
    boundary = F.timestamp_micros(F.lit(utc_micros(cut)))
    index_load(spark, rows.where(F.col("arrival_ts") < boundary), 1, out)
    index_load(spark, rows.where(F.col("arrival_ts") >= boundary), 2, out)
    return read_partitions(spark, f"{out}/index", LOAD_SCHEMA)


# ---------------------------------------------------------------- intervals


def channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and UTC day: valid and bad counts, sum, extremes, first and last arrival."""
    feed = number_deliveries(spark, tables_dir, "channel", "arrival_ts")
    return feed.groupBy("channel", utc_date("arrival_ts").alias("arrival_day")).agg(
        F.count(F.when(F.col("valid"), F.lit(1))).alias("n_valid"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("n_bad"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def channel_interval_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and minute: valid count, sum (0 when silent) and running sum, every minute present."""
    feed = number_deliveries(spark, tables_dir, "channel", "arrival_ts").withColumn(
        "minute", interval_index("arrival_ts", MICROS_PER_MINUTE)
    )
    bounds = feed.agg(F.min("minute").alias("lo"), F.max("minute").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return feed.sparkSession.createDataFrame(
            [], "channel STRING, minute_start TIMESTAMP, n_valid BIGINT, minute_sum BIGINT, running_sum BIGINT"
        )
    per_minute = feed.groupBy("channel", "minute").agg(
        F.count(F.when(F.col("valid"), F.lit(1))).alias("n_valid"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("minute_sum"),
    )
    # Every channel that delivered anything gets every minute of the feed's span.
    spine = feed.select("channel").distinct().select(
        "channel",
        F.explode(F.sequence(F.lit(int(bounds["lo"])).cast("bigint"), F.lit(int(bounds["hi"])).cast("bigint"))).alias(
            "minute"
        ),
    )
    filled = spine.join(per_minute, ["channel", "minute"], "left").select(
        "channel",
        "minute",
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce("minute_sum", F.lit(0)).cast("bigint").alias("minute_sum"),
    )
    summed = running_sum(filled, "minute", "minute_sum", "running_sum", within=["channel"])
    return summed.select(
        "channel",
        F.timestamp_micros(F.col("minute") * F.lit(MICROS_PER_MINUTE).cast("bigint")).alias("minute_start"),
        "n_valid",
        "minute_sum",
        "running_sum",
    )


def _batch_report(feed: DataFrame, spine: DataFrame, origin: int) -> DataFrame:
    per_batch = feed.groupBy("batch_no").agg(
        F.count(F.when(F.col("valid"), F.lit(1))).alias("n_valid"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("n_bad"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("batch_sum"),
    )
    filled = spine.join(per_batch, "batch_no", "left").select(
        "batch_no",
        batch_start_of("batch_no", TEN_SECONDS, origin).alias("batch_start"),
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad"),
        F.coalesce("batch_sum", F.lit(0)).cast("bigint").alias("batch_sum"),
    )
    return running_sum(filled, "batch_no", "n_valid", "element_count").select(
        "batch_no", "batch_start", "n_valid", "n_bad", "batch_sum", "element_count"
    )


REPORT_SCHEMA = (
    "batch_no BIGINT, batch_start TIMESTAMP, n_valid BIGINT, n_bad BIGINT, batch_sum BIGINT, element_count BIGINT"
)


def interval_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per 10-second batch: valid and bad counts, 64-bit sum and running valid count; bad lines quarantined."""
    out = _out(spark, out_dir, "interval_report_job")
    origin, last = _batch_bounds(spark, tables_dir, TEN_SECONDS)
    if origin is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    feed = number_deliveries(spark, tables_dir, "arrival_ts").withColumn(
        "batch_no", batch_number("arrival_ts", TEN_SECONDS, origin)
    )
    feed.where(~F.col("valid")).select("line_id", "batch_no", "arrival_ts", "line").write.parquet(
        f"{out}/quarantine"
    )
    report = _batch_report(feed, number_spine(spark, 1, last), origin)
    report.write.parquet(f"{out}/report")
    return read_partitions(spark, f"{out}/report", REPORT_SCHEMA)


LISTING_SCHEMA = "batch_no BIGINT, batch_start TIMESTAMP, lines ARRAY<STRING>, n_lines BIGINT, element_count BIGINT"


def interval_listing_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every delivery listed under its 10-second batch, with the running element count, empty batches too.

    Each batch's lines are written to their own batch folder; the listing
    array per batch is ordered by arrival time then line id.
    """
    out = _out(spark, out_dir, "interval_listing_job")
    origin, last = _batch_bounds(spark, tables_dir, TEN_SECONDS)
    if origin is None:
        return spark.createDataFrame([], LISTING_SCHEMA)
    feed = read_deliveries(spark, tables_dir, NUMBER_LINES, "arrival_ts", "line").withColumn(
        "batch_no", batch_number("arrival_ts", TEN_SECONDS, origin)
    )
    write_partitions(feed, f"{out}/batches", ["batch_no"])
    written = read_partitions(spark, f"{out}/batches", "line_id BIGINT, arrival_ts TIMESTAMP, line STRING, batch_no BIGINT")
    listed = written.groupBy("batch_no").agg(
        F.array_sort(F.collect_list(F.struct("arrival_ts", "line_id", "line"))).alias("__l")
    )
    spine = number_spine(spark, 1, last)
    filled = spine.join(listed, "batch_no", "left").select(
        "batch_no",
        batch_start_of("batch_no", TEN_SECONDS, origin).alias("batch_start"),
        F.coalesce(F.transform("__l", lambda s: s["line"]), F.array().cast("array<string>")).alias("lines"),
    )
    filled = filled.withColumn("n_lines", F.size("lines").cast("bigint"))
    counted = running_sum(filled, "batch_no", "n_lines", "element_count")
    counted.select("batch_no", "n_lines", "element_count").write.parquet(f"{out}/running_count")
    return counted.select("batch_no", "batch_start", "lines", "n_lines", "element_count")


def empty_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive 10-second batches in which the feed delivered nothing."""
    origin, last = _batch_bounds(spark, tables_dir, TEN_SECONDS)
    schema = "first_batch BIGINT, last_batch BIGINT, n_batches BIGINT, gap_start TIMESTAMP, gap_end TIMESTAMP"
    if origin is None:
        return spark.createDataFrame([], schema)
    feed = read_table(spark, tables_dir, NUMBER_LINES)
    nonempty = feed.select(batch_number("arrival_ts", TEN_SECONDS, origin).alias("batch_no")).distinct()
    runs = silent_runs(nonempty, "batch_no", last)
    return runs.select(
        "first_batch",
        "last_batch",
        (F.col("last_batch") - F.col("first_batch") + 1).alias("n_batches"),
        batch_start_of("first_batch", TEN_SECONDS, origin).alias("gap_start"),
        batch_start_of(F.col("last_batch") + 1, TEN_SECONDS, origin).alias("gap_end"),
    )


EXPORT_SCHEMA = "line_id BIGINT, arrival_ts TIMESTAMP, line STRING, batch_no BIGINT"


def write_hour_batches(rows: DataFrame, out_path: str, origin_hour: int) -> None:
    """Write deliveries into one folder per hourly arrival batch, replacing only the batches written."""
    write_partitions(rows.select("line_id", "arrival_ts", "line", batch_number("arrival_ts", MICROS_PER_HOUR, origin_hour).alias("batch_no")), out_path, ["batch_no"])


def read_hour_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read hourly batch folders back with ``batch_no`` as BIGINT."""
    return read_partitions(spark, path, EXPORT_SCHEMA).select("batch_no", "line_id", "arrival_ts", "line")


def batch_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every delivery into the folder of its hourly batch and read the folders back."""
    out = _out(spark, out_dir, "batch_export")
    origin, _ = _batch_bounds(spark, tables_dir, MICROS_PER_HOUR)
    rows = read_deliveries(spark, tables_dir, NUMBER_LINES, "arrival_ts", "line")
    if origin is None:
        return spark.createDataFrame([], EXPORT_SCHEMA).select("batch_no", "line_id", "arrival_ts", "line")
    write_hour_batches(rows, f"{out}/batches", origin)
    return read_hour_batches(spark, f"{out}/batches")
