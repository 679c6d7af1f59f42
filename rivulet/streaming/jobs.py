"""Streaming forms of the feed jobs, resumable from their checkpoints.

Every job reads a folder of feed files as a stream with the feed's fixed
schema, keeps each delivery once however late it comes, and writes through
``foreachBatch`` with the epoch-keyed writes and ledger of
:mod:`rivulet.streaming.ledger`. A job's folder ``root`` holds its Spark
checkpoint, its settings, its ledger and its outputs; the matching ``read_*``
function returns the committed result.

Micro-batches store partial results (counts, slot holders) under absolute
arrival intervals and never rewrite older ones. Readers combine the committed
partials, and number the batches from the earliest committed interval, so
a late line changes exactly the batches it belongs to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.batches import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, batch_start_of, interval_index, interval_start,
)
from rivulet.functions.parsing import STATUS_OK, indexed_line, number_line
from rivulet.operators.indexing import gap_free_index
from rivulet.operators.intervals import number_spine, running_sum
from rivulet.operators.positions import held_positions, locate, rows_at
from rivulet.operators.reservoir import UNIFORM, admitted_rows, check_settings, hold_slots, snapshots
from rivulet.operators.words import top_words, word_counts
from rivulet.sources.feeds import INDEXED_LINES, NUMBER_LINES, SCHEMAS, WORD_LINES
from rivulet.sources.tables import read_or_empty
from rivulet.streaming.ledger import (
    commit_epoch, committed, committed_only, guard_settings, is_committed, last_epoch, new_lines, read_state,
    record_lines, stored_settings, write_epoch, write_state,
)

TEN_SECONDS = 10 * MICROS_PER_SECOND
POSITION_INTERVAL = MICROS_PER_SECOND // 10
EPOCH_LEDGER = "n_rows BIGINT"
BATCH_LEDGER = "interval BIGINT, n_rows BIGINT"


# ---------------------------------------------------------------- sources


def feed_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files of feed ``table`` read as a stream with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def text_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of plain text files read as a stream with one column, ``line``.

    A line ends at a line feed, a carriage return, or both. Nothing else is changed or left out.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(source_dir).withColumnRenamed("value", "line")


def _run(
    stream: DataFrame,
    root: str,
    handler: Callable[[DataFrame, int], None],
    available_now: bool = True,
    every_delivery: bool = False,
) -> StreamingQuery:
    """Start ``handler`` on the lines of each micro-batch that no earlier one delivered (or on all of them)."""
    spark = stream.sparkSession

    def once(batch: DataFrame, epoch: int) -> None:
        # A replayed epoch that already has its ledger row wrote all of its outputs; leave them as they are.
        if is_committed(spark, f"{root}/ledger", epoch):
            return
        # Handlers write several outputs from one micro-batch: read its input once.
        lines = (batch if every_delivery else new_lines(batch, root, epoch)).persist()
        try:
            if not every_delivery:
                record_lines(lines, root, epoch)
            handler(lines, epoch)
        finally:
            lines.unpersist()

    writer = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(once)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def _commit_batches(lines: DataFrame, root: str, epoch: int, interval_us: int) -> None:
    """Commit ``epoch`` with one ledger row per arrival interval in it."""
    entries = lines.groupBy(interval_index("arrival_ts", interval_us).alias("interval")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    commit_epoch(lines.sparkSession, f"{root}/ledger", epoch, entries=entries)


def _first_interval(ledger: DataFrame) -> int | None:
    return ledger.agg(F.min("interval").alias("i")).first()["i"]


def _read_batches(spark: SparkSession, root: str, folder: str, schema: str) -> DataFrame:
    """Committed rows of ``folder``, with their ``interval`` turned into a ``batch_no`` counted from 1."""
    ledger = committed(spark, f"{root}/ledger", BATCH_LEDGER)
    first = F.lit(_first_interval(ledger)).cast("bigint")
    rows = committed_only(spark, f"{root}/{folder}", f"{schema}, interval BIGINT", ledger)
    return rows.withColumn("batch_no", F.col("interval") - first + F.lit(1)).drop("interval", "epoch")


def _read_all(spark: SparkSession, roots: list[str], folder: str, schema: str) -> DataFrame:
    """Committed rows of ``folder`` of several jobs that keep one ledger row per epoch."""
    out = None
    for root in roots:
        part = committed_only(spark, f"{root}/{folder}", schema, committed(spark, f"{root}/ledger", EPOCH_LEDGER))
        out = part if out is None else out.unionByName(part)
    return out.drop("epoch")


# ---------------------------------------------------------------- landing


def line_replay(spark: SparkSession, source_dir: str, table: str, root: str, **options) -> StreamingQuery:
    """Land every delivery of one feed once, unchanged."""

    def handle(lines: DataFrame, epoch: int) -> None:
        write_epoch(lines.select(F.lit(table).alias("source"), "line_id", "arrival_ts", "line"), f"{root}/landed", epoch)
        commit_epoch(spark, f"{root}/ledger", epoch, n_rows=lines.count())

    return _run(feed_stream(spark, source_dir, table, **options), root, handle)


def read_landed(spark: SparkSession, roots: list[str]) -> DataFrame:
    """The landed rows of one or more :func:`line_replay` jobs."""
    return _read_all(spark, roots, "landed", "source STRING, line_id BIGINT, arrival_ts TIMESTAMP, line STRING")


def text_landing_stream(spark: SparkSession, source_dir: str, root: str, **options) -> StreamingQuery:
    """Land every line of a folder of text files. Lines have no ids here, so equal ones all count."""

    def handle(lines: DataFrame, epoch: int) -> None:
        write_epoch(lines, f"{root}/landed", epoch)
        commit_epoch(spark, f"{root}/ledger", epoch, n_rows=lines.count())

    return _run(text_stream(spark, source_dir, **options), root, handle, every_delivery=True)


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """The distinct lines that :func:`text_landing_stream` landed, and how often each came (``n``)."""
    return _read_all(spark, [root], "landed", "line STRING").groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def batch_export_stream(spark: SparkSession, source_dir: str, root: str, **options) -> StreamingQuery:
    """Land the number feed into one folder per hourly arrival interval, safely across retries.

    Each micro-batch writes into ``interval=<i>/epoch=<e>`` sub-folders, so a
    retried micro-batch replaces exactly its own files and an hour spread
    over several micro-batches keeps all of them.
    """

    def handle(lines: DataFrame, epoch: int) -> None:
        rows = lines.select("line_id", "arrival_ts", "line", interval_index("arrival_ts", MICROS_PER_HOUR).alias("interval"))
        write_epoch(rows, f"{root}/batches", epoch, ("interval",))
        _commit_batches(lines, root, epoch, MICROS_PER_HOUR)

    return _run(feed_stream(spark, source_dir, NUMBER_LINES, **options), root, handle)


def read_batch_export(spark: SparkSession, root: str) -> DataFrame:
    """Committed hourly batches: ``batch_no, line_id, arrival_ts, line``."""
    rows = _read_batches(spark, root, "batches", "line_id BIGINT, arrival_ts TIMESTAMP, line STRING")
    return rows.select("batch_no", "line_id", "arrival_ts", "line")


def _checked_lines(lines: DataFrame, table: str) -> DataFrame:
    """Lines of a number or generator feed with their ``status`` and parsed fields."""
    if table == NUMBER_LINES:
        valid, value = number_line("line")
        status = F.when(valid, F.lit(STATUS_OK)).otherwise(F.lit("bad"))
        return lines.select("*", status.alias("status"), value.alias("value"))
    status, value, idx = indexed_line("line")
    return lines.select("*", status.alias("status"), value.alias("value"), idx.alias("idx"))


def _write_quarantine(checked: DataFrame, table: str, root: str, epoch: int) -> None:
    bad = checked.where(F.col("status") != STATUS_OK)
    write_epoch(bad.select(F.lit(table).alias("source"), "line_id", "arrival_ts", "line", "status"),
                f"{root}/quarantine", epoch)


def quarantine_stream(spark: SparkSession, source_dir: str, table: str, root: str, **options) -> StreamingQuery:
    """Validate a number or generator feed as it streams in; divert bad and rejected lines.

    Each micro-batch writes its quarantined lines and its good lines (for
    downstream jobs) under its own epoch, then commits.
    """
    if table not in (NUMBER_LINES, INDEXED_LINES):
        raise ValueError(f"no line rules for {table!r}")

    def handle(lines: DataFrame, epoch: int) -> None:
        checked = _checked_lines(lines, table)
        _write_quarantine(checked, table, root, epoch)
        write_epoch(checked.where(F.col("status") == STATUS_OK).drop("status"), f"{root}/valid", epoch)
        commit_epoch(spark, f"{root}/ledger", epoch, n_rows=lines.count())

    return _run(feed_stream(spark, source_dir, table, **options), root, handle)


def read_quarantine(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Committed quarantine rows of one or more jobs that divert bad lines."""
    schema = "source STRING, line_id BIGINT, arrival_ts TIMESTAMP, line STRING, status STRING"
    return _read_all(spark, roots, "quarantine", schema)


# ---------------------------------------------------------------- word counts


def word_count_stream(spark: SparkSession, source_dir: str, root: str, **options) -> StreamingQuery:
    """Word counts per 1-second arrival interval, exact across micro-batches.

    Each micro-batch writes the counts of its own lines; the readers add up
    the committed ones. The cost follows the size of the micro-batch, not the
    age of the stream.
    """

    def handle(lines: DataFrame, epoch: int) -> None:
        batched = lines.select(interval_index("arrival_ts", MICROS_PER_SECOND).alias("interval"), "line")
        write_epoch(word_counts(batched, ["interval"]), f"{root}/counts", epoch)
        _commit_batches(lines, root, epoch, MICROS_PER_SECOND)

    return _run(feed_stream(spark, source_dir, WORD_LINES, **options), root, handle)


def read_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch word counts of the committed micro-batches of :func:`word_count_stream`."""
    rows = _read_batches(spark, root, "counts", "word STRING, n BIGINT")
    return rows.groupBy("batch_no", "word").agg(F.sum("n").cast("bigint").alias("n"))


def read_top_words(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` most frequent words per batch, ranked on the batch's full committed counts."""
    return top_words(read_word_counts(spark, root), ["batch_no"], top).select("batch_no", "word_rank", "word", "n")


def cumulative_word_count_stream(spark: SparkSession, source_dir: str, root: str, **options) -> StreamingQuery:
    """Word totals since the start of the feed: every micro-batch adds the counts of its own lines."""

    def handle(lines: DataFrame, epoch: int) -> None:
        write_epoch(word_counts(lines.select("line"), []), f"{root}/counts", epoch)
        commit_epoch(spark, f"{root}/ledger", epoch, n_rows=lines.count())

    return _run(feed_stream(spark, source_dir, WORD_LINES, **options), root, handle)


def read_cumulative_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Current total of every word seen by :func:`cumulative_word_count_stream`."""
    return _read_all(spark, [root], "counts", "word STRING, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))


def channel_count_stream(spark: SparkSession, source_dir: str, root: str, **options) -> StreamingQuery:
    """Lines and null lines per text channel and arrival minute, kept current as the feed streams in."""

    def handle(lines: DataFrame, epoch: int) -> None:
        counts = lines.groupBy("channel", interval_start("arrival_ts", MICROS_PER_MINUTE).alias("minute_start")).agg(
            F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("line").isNull(), F.lit(1))).alias("n_null")
        )
        write_epoch(counts, f"{root}/counts", epoch)
        commit_epoch(spark, f"{root}/ledger", epoch, n_rows=lines.count())

    return _run(feed_stream(spark, source_dir, WORD_LINES, **options), root, handle)


def read_channel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current counts per (channel, minute) written by :func:`channel_count_stream`."""
    schema = "channel STRING, minute_start TIMESTAMP, n_lines BIGINT, n_null BIGINT"
    return _read_all(spark, [root], "counts", schema).groupBy("channel", "minute_start").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_null").alias("n_null")
    )


def trigger_word_count_stream(
    spark: SparkSession, source_dir: str, root: str, available_now: bool = True, **options
) -> StreamingQuery:
    """Words counted per trigger: a batch is whatever the engine received since the last trigger."""

    def handle(batch: DataFrame, epoch: int) -> None:
        counts = word_counts(batch.select("line"), []).withColumn("batch_no", F.lit(epoch + 1).cast("bigint"))
        write_epoch(counts, f"{root}/counts", epoch)
        commit_epoch(spark, f"{root}/ledger", epoch, n_rows=batch.count())

    rows = feed_stream(spark, source_dir, WORD_LINES, **options)
    return _run(rows, root, handle, available_now=available_now, every_delivery=True)


def read_trigger_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-trigger counts written by :func:`trigger_word_count_stream`."""
    return _read_all(spark, [root], "counts", "word STRING, n BIGINT, batch_no BIGINT").select("batch_no", "word", "n")


# ---------------------------------------------------------------- number feed: report, index, reservoir


def interval_report_stream(spark: SparkSession, source_dir: str, root: str, **options) -> StreamingQuery:
    """Per 10-second batch valid and bad counts and sums of the number feed, exactly once.

    Bad lines are quarantined under the epoch; the epoch's per-interval counts
    are the ledger, written last. The report is built from committed ledger
    rows only.
    """

    def handle(lines: DataFrame, epoch: int) -> None:
        checked = _checked_lines(lines, NUMBER_LINES)
        _write_quarantine(checked, NUMBER_LINES, root, epoch)
        ok = F.col("status") == STATUS_OK
        entries = checked.groupBy(interval_index("arrival_ts", TEN_SECONDS).alias("interval")).agg(
            F.count(F.when(ok, F.lit(1))).alias("n_valid"),
            F.count(F.when(~ok, F.lit(1))).alias("n_bad"),
            F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("batch_sum"),
        )
        commit_epoch(spark, f"{root}/ledger", epoch, entries=entries)

    return _run(feed_stream(spark, source_dir, NUMBER_LINES, **options), root, handle)


def read_interval_report(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """The interval report from committed epochs: every batch from the first to the last seen, with running counts.

    With ``as_of``, the report as it stood after that epoch.
    """
    counts = ["n_valid", "n_bad", "batch_sum"]
    before = None if as_of is None else as_of + 1
    ledger = committed(spark, f"{root}/ledger", "interval BIGINT, n_valid BIGINT, n_bad BIGINT, batch_sum BIGINT", before)
    seen = ledger.agg(F.min("interval").alias("first"), F.max("interval").alias("last")).first()
    first, last = (0, -1) if seen["first"] is None else (seen["first"], seen["last"])
    per_batch = ledger.groupBy((F.col("interval") - F.lit(first) + F.lit(1)).alias("batch_no")).agg(
        *[F.sum(c).alias(c) for c in counts]
    )
    filled = number_spine(spark, 1, last - first + 1).join(per_batch, "batch_no", "left").select(
        "batch_no",
        batch_start_of("batch_no", TEN_SECONDS, first).alias("batch_start"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
    return running_sum(filled, "batch_no", "n_valid", "element_count").select(
        "batch_no", "batch_start", *counts, "element_count"
    )


def read_report_correction(spark: SparkSession, root: str, published: int) -> DataFrame:
    """The current interval report beside the one published after epoch ``published``, batch by batch.

    A batch that the published report didn't reach has a sum of 0 there, and the count of all batches before it.
    """
    then = read_interval_report(spark, root, as_of=published).select(
        "batch_start", F.col("batch_sum").alias("published_sum"), F.col("n_valid").alias("published_n"))
    both = read_interval_report(spark, root).join(then, "batch_start", "left").fillna(0, ["published_sum", "published_n"])
    counted = running_sum(both, "batch_no", "published_n", "published_count")
    changed = (F.col("batch_sum") != F.col("published_sum")) | (F.col("element_count") != F.col("published_count"))
    return counted.select("batch_no", "batch_start", "published_sum", "published_count", "batch_sum", "element_count",
                          changed.alias("changed"))


INDEX_LEDGER = f"{BATCH_LEDGER}, n_total BIGINT"
INDEX_ROWS = "line_id BIGINT, value BIGINT, idx BIGINT, interval BIGINT"
SLOT_ROWS = "slot BIGINT, idx BIGINT, line_id BIGINT, value BIGINT"
CONNECTION_SLOTS = f"conn_id BIGINT, {SLOT_ROWS}"
NUMBERS = "line_id BIGINT, arrival_ts TIMESTAMP, value BIGINT"


def _rows_before(spark: SparkSession, root: str, epoch: int) -> int:
    """Valid rows indexed by the epochs before ``epoch``.

    Epochs run one after another, so this is normally the running total in
    the ledger of ``epoch - 1`` (one small folder). When that is missing the
    earlier ledger rows are summed instead.
    """
    previous = read_or_empty(spark, f"{root}/ledger/epoch={epoch - 1}", "n_total BIGINT").first()
    if previous:
        return int(previous["n_total"])
    before = committed(spark, f"{root}/ledger", INDEX_LEDGER, before=epoch)
    return int(before.agg(F.sum("n_rows").alias("n")).first()["n"] or 0)


def index_sample_stream(
    spark: SparkSession,
    source_dir: str,
    root: str,
    *,
    start: int = 0,
    k: int = 10,
    seed: int = 42,
    mode: str = UNIFORM,
    **options,
) -> StreamingQuery:
    """Index the valid numbers of a number-feed stream and keep a k-slot reservoir of them.

    Per micro-batch ``e``:

    1. Bad lines go to the quarantine under ``e``.
    2. Valid rows are numbered in (arrival_ts, line_id) order, continuing
       from ``start`` plus the rows indexed before ``e`` (the running total
       in the ledger of ``e - 1``). The indexed rows are written under ``e``.
       A line that arrives after later ones were indexed takes the next free
       number.
    3. The admitted row that each slot holds at the end of each 10-second
       interval is written under ``e``: at most k rows per interval.
    4. The ledger rows of ``e`` (rows per interval, running total) are written last.

    Each micro-batch reads only the ledger of the one before, so its cost
    does not grow with the age of the stream. A repeated epoch reads the same
    earlier rows, so it would write the same rows; one already in the ledger
    is skipped. The checkpoint refuses other settings.
    """
    check_settings(k, mode)
    guard_settings(spark, root, {"start": start, "k": k, "seed": seed, "mode": mode})

    def handle(lines: DataFrame, epoch: int) -> None:
        done = _rows_before(spark, root, epoch)
        checked = _checked_lines(lines, NUMBER_LINES).withColumn("interval", interval_index("arrival_ts", TEN_SECONDS))
        _write_quarantine(checked, NUMBER_LINES, root, epoch)
        good = checked.where(F.col("status") == STATUS_OK).select("line_id", "arrival_ts", "value", "interval")
        indexed = gap_free_index(good, ["arrival_ts", "line_id"], start=start + done)
        write_epoch(indexed.select("line_id", "value", "idx", "interval"), f"{root}/index", epoch)
        written = read_or_empty(spark, f"{root}/index/epoch={epoch}", INDEX_ROWS)
        admitted = admitted_rows(written, k, seed, mode)
        write_epoch(hold_slots(admitted, ["interval", "slot"], payload=["value"]), f"{root}/admitted", epoch)
        entries = checked.groupBy("interval").agg(F.count(F.when(F.col("status") == STATUS_OK, F.lit(1))).alias("n_rows"))
        total = F.lit(done + written.count()).cast("bigint")
        commit_epoch(spark, f"{root}/ledger", epoch, entries=entries.withColumn("n_total", total))

    return _run(feed_stream(spark, source_dir, NUMBER_LINES, **options), root, handle)


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """The committed running index: ``line_id, value, idx, batch_no``."""
    rows = _read_batches(spark, root, "index", "line_id BIGINT, value BIGINT, idx BIGINT")
    return rows.select("line_id", "value", "idx", "batch_no")


def read_sample(spark: SparkSession, root: str) -> DataFrame:
    """The sample after the last committed micro-batch: ``slot, idx, value, line_id``."""
    held = hold_slots(_read_batches(spark, root, "admitted", SLOT_ROWS), ["slot"], payload=["value"])
    return held.select("slot", "idx", "value", "line_id")


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The sample after every 10-second batch seen: ``batch_no, slot, idx, value, line_id``."""
    settings = stored_settings(spark, root)
    ledger = committed(spark, f"{root}/ledger", BATCH_LEDGER)
    first = F.lit(_first_interval(ledger)).cast("bigint")
    batch_no = F.col("interval") - first + F.lit(1)
    rows = committed_only(spark, f"{root}/admitted", f"{SLOT_ROWS}, interval BIGINT", ledger).withColumn("batch_no", batch_no)
    held = snapshots(rows, ledger.select(batch_no.alias("batch_no")).distinct(), settings["k"], payload=["value"])
    return held.select("batch_no", "slot", "idx", "value", "line_id")


CHANNEL_COUNTS = "channel STRING, n BIGINT"


def channel_index_stream(spark: SparkSession, source_dir: str, root: str, **options) -> StreamingQuery:
    """A gap-free running index of the valid numbers of each channel, in arrival order.

    Each micro-batch numbers its own lines, from the last index that its channels had before (one row a channel is all
    that is carried on). A written index never changes: a line that comes after later ones of its channel takes the
    channel's next free index. A channel that holds most lines is numbered by many tasks.
    """

    def handle(lines: DataFrame, epoch: int) -> None:
        checked = _checked_lines(lines, NUMBER_LINES)
        _write_quarantine(checked, NUMBER_LINES, root, epoch)
        good = checked.where(F.col("status") == STATUS_OK).select("line_id", "channel", "arrival_ts", "value")
        before = read_state(spark, f"{root}/counts", CHANNEL_COUNTS, epoch - 1)
        known = before.select(F.col("channel").alias("_channel"), F.col("n").alias("_before"))
        indexed = gap_free_index(good, ["arrival_ts", "line_id"], within=["channel"]).join(
            known, F.col("channel").eqNullSafe(F.col("_channel")), "left")
        idx = F.col("idx") + F.coalesce("_before", F.lit(0))
        write_epoch(indexed.select("channel", "line_id", "value", idx.alias("idx")), f"{root}/index", epoch)
        added = good.groupBy("channel").agg(F.count(F.lit(1)).alias("n"))
        write_state(before.unionByName(added).groupBy("channel").agg(F.sum("n").alias("n")), f"{root}/counts", epoch)
        commit_epoch(spark, f"{root}/ledger", epoch, n_rows=lines.count())

    return _run(feed_stream(spark, source_dir, NUMBER_LINES, **options), root, handle)


def read_channel_index(spark: SparkSession, root: str) -> DataFrame:
    """The committed index of :func:`channel_index_stream`: ``channel, line_id, value, idx``."""
    return _read_all(spark, [root], "index", "channel STRING, line_id BIGINT, value BIGINT, idx BIGINT")


INTERVAL_COUNTS = "interval BIGINT, n_rows BIGINT"


def sample_stream(
    spark: SparkSession, source_dir: str, root: str, *, k: int = 10, seed: int = 42, mode: str = UNIFORM, **options
) -> StreamingQuery:
    """The k-slot reservoir of the whole number feed in arrival order, whatever order its lines come in.

    A late line moves all later ones by one position, so the rows that were sampled before can't just be kept. Each
    micro-batch lands its valid numbers by arrival hour and adds them to the counts of short arrival intervals. The
    positions of the sample follow from the total, and the counts say where to read them: in at most k hours. The whole
    sample is written after every micro-batch. The checkpoint refuses other settings.
    """
    check_settings(k, mode)
    guard_settings(spark, root, {"k": k, "seed": seed, "mode": mode})
    interval = interval_index("arrival_ts", POSITION_INTERVAL)
    hour = interval_index("arrival_ts", MICROS_PER_HOUR)
    hour_of = F.floor(F.col("interval") * POSITION_INTERVAL / MICROS_PER_HOUR)

    def handle(lines: DataFrame, epoch: int) -> None:
        checked = _checked_lines(lines, NUMBER_LINES)
        _write_quarantine(checked, NUMBER_LINES, root, epoch)
        good = checked.where(F.col("status") == STATUS_OK).select("line_id", "arrival_ts", "value", hour.alias("hour"))
        write_epoch(good, f"{root}/numbers", epoch, ("hour",))
        added = good.groupBy(interval.alias("interval")).agg(F.count(F.lit(1)).alias("n_rows"))
        counts = read_state(spark, f"{root}/counts", INTERVAL_COUNTS, epoch - 1).unionByName(added)
        write_state(counts.groupBy("interval").agg(F.sum("n_rows").alias("n_rows")), f"{root}/counts", epoch)

        counts = read_state(spark, f"{root}/counts", INTERVAL_COUNTS, epoch)
        total = counts.agg(F.sum("n_rows").alias("n")).first()["n"] or 0
        located = locate(held_positions(spark, total, k, seed, mode), counts, total).checkpoint()
        hours = [r["hour"] for r in located.select(hour_of.alias("hour")).distinct().collect()]  # at most k
        landed = read_or_empty(spark, f"{root}/numbers", f"{NUMBERS}, hour BIGINT, epoch BIGINT")
        landed = landed.where(F.col("hour").isin(hours) & (F.col("epoch") <= epoch)).drop("hour", "epoch")
        sample = rows_at(landed, interval, ["arrival_ts", "line_id"], located)
        write_state(sample.select("slot", "idx", "value", "line_id"), f"{root}/sample", epoch)
        commit_epoch(spark, f"{root}/ledger", epoch, n_rows=lines.count())

    return _run(feed_stream(spark, source_dir, NUMBER_LINES, **options), root, handle)


def read_feed_sample(spark: SparkSession, root: str) -> DataFrame:
    """The sample that the last committed micro-batch of :func:`sample_stream` wrote: ``slot, idx, value, line_id``."""
    sample = read_state(spark, f"{root}/sample", SLOT_ROWS, last_epoch(spark, f"{root}/ledger"))
    return sample.select("slot", "idx", "value", "line_id")


# ---------------------------------------------------------------- generator feed


def connection_reservoir_stream(
    spark: SparkSession, source_dir: str, root: str, *, k: int = 10, seed: int = 42, mode: str = UNIFORM, **options
) -> StreamingQuery:
    """Per-connection reservoirs over a generator-feed stream, with bad and rejected lines quarantined.

    The index is carried by each line, so admission needs no ordering. Each
    micro-batch merges its admitted lines into the samples that the one before
    left, and writes all samples: at most k rows per connection are carried on.
    """
    check_settings(k, mode)
    guard_settings(spark, root, {"k": k, "seed": seed, "mode": mode})

    def handle(lines: DataFrame, epoch: int) -> None:
        checked = _checked_lines(lines, INDEXED_LINES)
        _write_quarantine(checked, INDEXED_LINES, root, epoch)
        admitted = admitted_rows(checked.where(F.col("status") == STATUS_OK), k, seed, mode)
        before = read_state(spark, f"{root}/samples", CONNECTION_SLOTS, epoch - 1)
        held = before.unionByName(admitted.select(before.columns))
        write_state(hold_slots(held, ["conn_id", "slot"], payload=["value"]), f"{root}/samples", epoch)
        commit_epoch(spark, f"{root}/ledger", epoch, n_rows=lines.count())

    return _run(feed_stream(spark, source_dir, INDEXED_LINES, **options), root, handle)


def read_connection_samples(spark: SparkSession, root: str) -> DataFrame:
    """The per-connection sample after the last committed micro-batch."""
    held = read_state(spark, f"{root}/samples", CONNECTION_SLOTS, last_epoch(spark, f"{root}/ledger"))
    return held.select("conn_id", "slot", "idx", "value", "line_id")


def admission_log_stream(
    spark: SparkSession, source_dir: str, root: str, *, k: int = 10, seed: int = 42, **options
) -> StreamingQuery:
    """Admitted generator lines with their 10-second arrival interval; each micro-batch writes its own."""
    guard_settings(spark, root, {"k": k, "seed": seed})

    def handle(lines: DataFrame, epoch: int) -> None:
        ok = _checked_lines(lines, INDEXED_LINES).where(F.col("status") == STATUS_OK)
        admitted = admitted_rows(ok, k, seed, "nofill").withColumn("interval", interval_index("arrival_ts", TEN_SECONDS))
        write_epoch(admitted.select("interval", "conn_id", "idx", "value", "line_id"), f"{root}/admitted", epoch)
        _commit_batches(lines, root, epoch, TEN_SECONDS)

    return _run(feed_stream(spark, source_dir, INDEXED_LINES, **options), root, handle)


def read_admission_log(spark: SparkSession, root: str) -> DataFrame:
    """The committed admission log: per batch and connection, admitted lines numbered in index order."""
    rows = _read_batches(spark, root, "admitted", "conn_id BIGINT, idx BIGINT, value BIGINT, line_id BIGINT")
    seq = Window.partitionBy("batch_no", "conn_id").orderBy("idx", "line_id")
    return rows.select(
        "batch_no", "conn_id", F.row_number().over(seq).cast("bigint").alias("seq"), "idx", "value", "line_id"
    )
