"""Jobs over the generator feed: ``"<value> <index>"`` lines from number generators.

Each generator connection counts its own index from 1, so the index repeats
across connections and per-connection samplers use it as given. Lines can be
lost (gaps), repeated, malformed, or arrive out of index order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.batches import MICROS_PER_SECOND, batch_number, interval_index, interval_start
from rivulet.functions.parsing import STATUS_BAD, STATUS_OK, STATUS_REJECTED, indexed_line
from rivulet.operators.indexing import gap_free_index
from rivulet.operators.intervals import group_spine
from rivulet.operators.reservoir import (
    UNIFORM,
    NOFILL,
    admitted_rows,
    check_settings,
    hold_slots,
    printed_samples,
    reservoir_sample,
    snapshots,
    with_decisions,
)
from rivulet.operators.running import running
from rivulet.plans.number_feed import utc_micros
from rivulet.sources.feeds import INDEXED_LINES, read_deliveries, read_table
from rivulet.sources.tables import read_or_empty, read_partitions, write_partitions
from rivulet.workspace import scratch_dir

TEN_SECONDS = 10 * MICROS_PER_SECOND
# Indexes of a connection that are searched for gaps together.
INDEX_BLOCK = 1 << 16
SAMPLE_SCHEMA = "conn_id BIGINT, slot BIGINT, idx BIGINT, value BIGINT, line_id BIGINT"


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_dir(spark, name)


def parsed_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Each generator line once with ``status`` (ok, bad, rejected), ``value`` and ``idx``."""
    feed = read_deliveries(spark, tables_dir, INDEXED_LINES, "conn_id", *columns, "line")
    status, value, idx = indexed_line("line")
    return feed.select(*feed.columns, status.alias("status"), value.alias("value"), idx.alias("idx"))


def ok_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Well-formed lines with ``idx >= 1``: ``line_id, conn_id``, the requested columns, ``value, idx``."""
    rows = parsed_lines(spark, tables_dir, *columns)
    return rows.where(F.col("status") == STATUS_OK).select("line_id", "conn_id", *columns, "value", "idx")


def _origin(spark: SparkSession, tables_dir: str, interval_us: int) -> int:
    feed = read_table(spark, tables_dir, INDEXED_LINES)
    row = feed.agg(F.min(interval_index("arrival_ts", interval_us)).alias("o")).first()
    return int(row["o"]) if row is not None and row["o"] is not None else 0


def indexed_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery parsed into value and index and classed ok, bad or rejected."""
    return parsed_lines(spark, tables_dir).select("line_id", "conn_id", "status", "value", "idx")


def inclusion_probability(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each well-formed line with its reservoir inclusion probability ``k / idx``, uncapped."""
    rows = ok_lines(spark, tables_dir)
    return rows.select(
        "line_id", "conn_id", "value", "idx", (F.lit(float(k)) / F.col("idx").cast("double")).alias("probability")
    )


def admission_filter(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """The lines that pass the admission test ``u < k / idx`` (so every ``idx <= k`` passes)."""
    check_settings(k, NOFILL)
    rows = with_decisions(ok_lines(spark, tables_dir), k, seed, NOFILL)
    return rows.where(F.col("admitted")).select("line_id", "conn_id", "idx", "value", "u")


def _admission_log(rows: DataFrame, k: int, seed: int) -> DataFrame:
    admitted = admitted_rows(rows, k, seed, NOFILL)
    seq = Window.partitionBy("batch_no", "conn_id").orderBy("idx", "line_id")
    return admitted.select(
        "batch_no",
        "conn_id",
        F.row_number().over(seq).cast("bigint").alias("seq"),
        "idx",
        "value",
        "line_id",
    )


def admission_log(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Admitted lines per 10-second batch and connection, in ascending index order."""
    check_settings(k, NOFILL)
    origin = _origin(spark, tables_dir, TEN_SECONDS)
    rows = ok_lines(spark, tables_dir, "arrival_ts").withColumn(
        "batch_no", batch_number("arrival_ts", TEN_SECONDS, origin)
    )
    return _admission_log(rows, k, seed)


def batch_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery labelled with its 1-second arrival batch number and batch start."""
    origin = _origin(spark, tables_dir, MICROS_PER_SECOND)
    feed = read_deliveries(spark, tables_dir, INDEXED_LINES, "conn_id", "arrival_ts")
    return feed.select(
        "line_id",
        "conn_id",
        "arrival_ts",
        batch_number("arrival_ts", MICROS_PER_SECOND, origin).alias("batch_no"),
        interval_start("arrival_ts", MICROS_PER_SECOND).alias("batch_start"),
    )


def connection_samples(rows: DataFrame, k: int, seed: int, mode: str = UNIFORM) -> DataFrame:
    """Per connection, its own k-slot reservoir over the index as given; ties go to the higher line id."""
    sample = reservoir_sample(rows, k, seed, mode, group_by=["conn_id"], payload=["value"])
    return sample.select("conn_id", "slot", "idx", "value", "line_id")


def connection_reservoir_job(
    spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Per-connection uniform reservoirs over pre-indexed lines, whatever their arrival order.

    Writes the quarantine of bad and rejected lines, the admission log per
    10-second batch, and each connection's sample after every batch in which
    it delivered; returns the final samples.
    """
    check_settings(k, UNIFORM)
    out = _out(spark, out_dir, "connection_reservoir_job")
    origin = _origin(spark, tables_dir, TEN_SECONDS)
    rows = parsed_lines(spark, tables_dir, "arrival_ts").withColumn(
        "batch_no", batch_number("arrival_ts", TEN_SECONDS, origin)
    )
    bad = rows.where(F.col("status") != STATUS_OK)
    bad.select("line_id", "conn_id", "batch_no", "status", "line").write.parquet(f"{out}/quarantine")
    ok = rows.where(F.col("status") == STATUS_OK)
    admitted = admitted_rows(ok, k, seed, UNIFORM).select("batch_no", "conn_id", "slot", "idx", "value", "line_id")
    admitted.write.parquet(f"{out}/admission_log")
    log = read_partitions(
        spark, f"{out}/admission_log", "batch_no BIGINT, conn_id BIGINT, slot BIGINT, idx BIGINT, value BIGINT, line_id BIGINT"
    )
    spine = ok.select("conn_id", "batch_no").distinct()
    held = snapshots(log, spine, k, group_by=["conn_id"], payload=["value"])
    held.select("conn_id", "batch_no", "slot", "idx", "value", "line_id").write.parquet(f"{out}/snapshots")
    final = hold_slots(log, ["conn_id", "slot"], payload=["value"])
    return final.select("conn_id", "slot", "idx", "value", "line_id")


def connection_sample_printout(
    spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42, pad: int | None = 0
) -> DataFrame:
    """Per connection, its whole no-fill sample printed after every 10-second batch.

    Batches run from the connection's first to its last batch with a
    well-formed delivery; slots not yet held print ``pad``.
    """
    check_settings(k, NOFILL)
    origin = _origin(spark, tables_dir, TEN_SECONDS)
    rows = ok_lines(spark, tables_dir, "arrival_ts").withColumn(
        "batch_no", batch_number("arrival_ts", TEN_SECONDS, origin)
    )
    admitted = admitted_rows(rows, k, seed, NOFILL)
    bounds = rows.groupBy("conn_id").agg(F.min("batch_no").alias("lo"), F.max("batch_no").alias("hi"))
    spine = group_spine(bounds, ["conn_id"], "lo", "hi", "batch_no")
    held = snapshots(admitted, spine, k, group_by=["conn_id"], payload=["value"])
    return printed_samples(held, spine, k, group_by=["conn_id"], pad=pad).select(
        "conn_id", "batch_no", "sample", "sample_text"
    )


def connection_index_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per connection: bad, rejected and well-formed lines; over the well-formed ones, index range, gaps and repeats.

    ``zero_start`` says whether a rejected line carries index 0; ``gap_free`` whether the index runs from 1 without
    gaps, repeats or rejected lines.
    """
    rows = parsed_lines(spark, tables_dir, "source_host")
    # Distinct indexes per connection are counted from a (conn_id, status, idx) pre-aggregate, so a
    # long connection is spread over many tasks instead of one.
    per_idx = rows.groupBy("conn_id", "status", "idx").agg(
        F.count(F.lit(1)).alias("n"), F.max("source_host").alias("source_host")
    )
    ok = F.col("status") == STATUS_OK
    lines = lambda status: F.coalesce(F.sum(F.when(F.col("status") == status, F.col("n"))), F.lit(0)).cast("bigint")
    audit = per_idx.groupBy("conn_id").agg(
        F.max("source_host").alias("source_host"),
        lines(STATUS_BAD).alias("n_bad"),
        lines(STATUS_REJECTED).alias("n_rejected"),
        lines(STATUS_OK).alias("n_parsed"),
        F.min(F.when(ok, F.col("idx"))).alias("min_idx"),
        F.max(F.when(ok, F.col("idx"))).alias("max_idx"),
        F.count(F.when(ok, F.col("idx"))).alias("n_distinct_idx"),
        F.coalesce(F.max(~ok & (F.col("idx") == 0)), F.lit(False)).alias("zero_start"),
    )
    missing = F.col("max_idx") - F.col("min_idx") + 1 - F.col("n_distinct_idx")
    repeated = F.col("n_parsed") - F.col("n_distinct_idx")
    gap_free = (F.col("min_idx") == 1) & (missing == 0) & (repeated == 0) & (F.col("n_rejected") == 0)
    return audit.select(
        "conn_id",
        "source_host",
        "n_bad",
        "n_rejected",
        "n_parsed",
        "min_idx",
        "max_idx",
        "n_distinct_idx",
        missing.alias("n_missing"),
        repeated.alias("n_repeated_idx"),
        "zero_start",
        F.coalesce(gap_free, F.lit(False)).alias("gap_free"),
    )


def missing_runs(received: DataFrame, block: int = INDEX_BLOCK) -> DataFrame:
    """Runs of indexes from 1 to each connection's highest one that no row of ``received`` (``conn_id, idx``) carries.

    Each index looks back to the one before it. That is found among ``block`` neighbouring indexes, or, for the first
    of them, from a table with one row for each such block; so one huge connection is the work of many tasks.
    """
    rows = received.select("conn_id", "idx").distinct().withColumn("block", F.floor(F.col("idx") / F.lit(block)))
    inside = Window.partitionBy("conn_id", "block").orderBy("idx")
    before = Window.partitionBy("conn_id").orderBy("block")
    blocks = rows.groupBy("conn_id", "block").agg(F.max("idx").alias("last"))
    blocks = blocks.select("conn_id", "block", F.coalesce(F.lag("last").over(before), F.lit(0)).alias("earlier"))
    looked = rows.withColumn("previous", F.lag("idx").over(inside)).join(blocks, ["conn_id", "block"])
    previous = F.coalesce("previous", "earlier")
    return looked.where(F.col("idx") > previous + 1).select(
        "conn_id", (previous + 1).alias("first_idx"), (F.col("idx") - 1).alias("last_idx"),
        (F.col("idx") - 1 - previous).alias("n_missing"))


def resend_request_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index ranges that each generator connection must send again: lines that were lost or arrived damaged."""
    rows = parsed_lines(spark, tables_dir, "source_host")
    runs = missing_runs(rows.where(F.col("status") == STATUS_OK))
    hosts = rows.groupBy("conn_id").agg(F.min("source_host").alias("source_host"))
    return runs.join(hosts, "conn_id").select("conn_id", "source_host", "first_idx", "last_idx", "n_missing")


def out_of_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per connection: well-formed lines, lines that arrived after a higher index, and the largest lag.

    Each line looks at the highest index that arrived before it. A connection's lines are spread over many tasks, also
    when they all arrive at once.
    """
    rows = ok_lines(spark, tables_dir, "arrival_ts")
    rows = running(rows, ["arrival_ts", "line_id"], {"highest": ("max", "idx")}, within=["conn_id"], current=False)
    lag = F.when(F.col("highest") > F.col("idx"), F.col("highest") - F.col("idx"))
    return rows.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("n_ok"),
        F.count(lag).alias("n_out_of_order"),
        F.coalesce(F.max(lag), F.lit(0)).cast("bigint").alias("max_idx_lag"),
    )


def host_reservoir_samples(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Uniform 10-row sample per source host, indexing each host's lines in arrival order.

    The per-host index is range-partitioned, so the host carrying a tenth of
    all rows is spread over many tasks.
    """
    rows = ok_lines(spark, tables_dir, "source_host", "arrival_ts")
    indexed = gap_free_index(
        rows.drop("idx"), ["arrival_ts", "line_id"], within=["source_host"], idx_col="host_idx"
    )
    sample = reservoir_sample(
        indexed, k, seed, UNIFORM, idx_col="host_idx", group_by=["source_host"], payload=["value"]
    )
    return sample.select("source_host", "slot", "host_idx", "value", "line_id")


def generator_global_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gap-free index over all well-formed generator lines in arrival order."""
    rows = ok_lines(spark, tables_dir, "arrival_ts").withColumnRenamed("idx", "conn_idx")
    indexed = gap_free_index(rows, ["arrival_ts", "line_id"], idx_col="global_idx")
    return indexed.select("line_id", "conn_id", "value", "conn_idx", "global_idx")


def merge_connection_samples(spark: SparkSession, rows: DataFrame, table_dir: str, k: int, seed: int) -> None:
    """Merge one load of well-formed lines into the per-connection sample table at ``table_dir``.

    The table is partitioned by connection. The load's winners per
    (connection, slot) are combined with the existing rows of only the
    connections the load touches, and only those partitions are rewritten: a
    slot row is inserted when absent and replaced when the newcomer has a
    higher index, or the same index and a higher line id.
    """
    newcomers = connection_samples(rows, k, seed)
    touched = newcomers.select("conn_id").distinct()
    existing = read_or_empty(spark, table_dir, SAMPLE_SCHEMA).join(touched, "conn_id", "left_semi")
    merged = hold_slots(newcomers.unionByName(existing), ["conn_id", "slot"], payload=["value"])
    # Materialise before overwriting: the merge reads the partitions it replaces.
    merged = merged.checkpoint(eager=True)
    write_partitions(merged.select("slot", "idx", "value", "line_id", "conn_id"), table_dir, ["conn_id"])


def sample_state_upsert(
    spark: SparkSession,
    tables_dir: str,
    cut: str = "2026-03-02 12:00:00",
    k: int = 10,
    seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """Keep a per-connection sample table current by merging a second load into it, slot by slot."""
    check_settings(k, UNIFORM)
    table = f"{_out(spark, out_dir, 'sample_state_upsert')}/samples"
    rows = ok_lines(spark, tables_dir, "arrival_ts")
    boundary = F.timestamp_micros(F.lit(utc_micros(cut)))
    merge_connection_samples(spark, rows.where(F.col("arrival_ts") < boundary), table, k, seed)
    merge_connection_samples(spark, rows.where(F.col("arrival_ts") >= boundary), table, k, seed)
    return read_partitions(spark, table, SAMPLE_SCHEMA).select("conn_id", "slot", "idx", "value", "line_id")
