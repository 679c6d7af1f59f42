"""Number generators: settings validation and distributed feed generation.

A generator spec describes a feed: either indexed random numbers
(``"<value> <index>"``, value drawn in ``[0, max_value)``) or a plain counting
sequence 2, 3, 4, ... Events are spaced ``1,000,000 div rate`` microseconds
apart from ``start_ts``; a rate of 0 means the default of 10 per second.

Feeds are generated as tables, not by a socket server: each spec is cut into
chunks of ``CHUNK_EVENTS`` events, the chunk rows are spread over the cluster,
and each task expands its chunks into events. A spec with a billion events is
therefore many tasks, not one. Values are hash draws of ``(seed, idx)`` so a
regenerated feed is identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.draws import VALUE_TAG, bounded_draw

KIND_INDEXED = "indexed"
KIND_SEQUENCE = "sequence"
DEFAULT_RATE = 10
CHUNK_EVENTS = 100_000

# Accepted spellings of the indexed flag after trimming and lower-casing.
INDEXED_FLAGS = ("y", "yes")
SEQUENCE_FLAGS = ("n", "no")


def _trimmed_lower(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _holds(condition: Column) -> Column:
    """True only when ``condition`` is true; a null setting fails the rule."""
    return F.coalesce(condition, F.lit(False))


def validate_specs(specs: DataFrame) -> DataFrame:
    """One row per spec: ``spec_id, valid, kind, rate, step_us, reason``.

    ``reason`` names the first failed rule and is null for a valid spec;
    ``kind``, ``rate`` and ``step_us`` are null for an invalid one.
    """
    flag = _trimmed_lower(F.col("indexed"))
    kind = (
        F.when(flag.isin(*INDEXED_FLAGS), F.lit(KIND_INDEXED))
        .when(flag.isin(*SEQUENCE_FLAGS), F.lit(KIND_SEQUENCE))
    )
    reason = (
        F.when(kind.isNull(), F.lit("indexed flag is not y, yes, n or no"))
        .when(~_holds(F.col("per_second") >= 0), F.lit("per_second is negative or missing"))
        .when(~_holds(F.col("n_events") >= 0), F.lit("n_events is negative or missing"))
        .when(F.col("start_ts").isNull(), F.lit("start_ts is missing"))
        .when((kind == KIND_INDEXED) & ~_holds(F.col("max_value") >= 1), F.lit("max_value is below 1 or missing"))
        .when((kind == KIND_INDEXED) & F.col("seed").isNull(), F.lit("seed is missing"))
    )
    valid = reason.isNull()
    rate = F.when(F.col("per_second") == 0, F.lit(DEFAULT_RATE)).otherwise(F.col("per_second")).cast("bigint")
    return specs.select(
        "spec_id",
        valid.alias("valid"),
        F.when(valid, kind).alias("kind"),
        F.when(valid, rate).alias("rate"),
        F.when(valid, (F.lit(1_000_000) / rate).cast("bigint")).alias("step_us"),
        reason.alias("reason"),
    )


def valid_specs(specs: DataFrame, kind: str) -> DataFrame:
    """The specs of one kind that pass validation, with ``rate`` and ``step_us`` attached."""
    checked = validate_specs(specs).where(F.col("valid") & (F.col("kind") == kind))
    return specs.join(checked.select("spec_id", "rate", "step_us"), "spec_id", "inner")


def _events(specs: DataFrame, first: int) -> DataFrame:
    """Expand each spec row into ``n_events`` rows with ``pos`` from ``first``, chunk by chunk."""
    chunks = specs.where(F.col("n_events") > 0).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), ((F.col("n_events") - 1) / CHUNK_EVENTS).cast("bigint")))
    )
    spread = chunks.repartition(int(specs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "spec_id", "chunk")
    lo = F.col("chunk") * CHUNK_EVENTS + F.lit(first)
    hi = F.least(F.col("chunk") * CHUNK_EVENTS + CHUNK_EVENTS, F.col("n_events")) - 1 + F.lit(first)
    return spread.withColumn("pos", F.explode(F.sequence(lo, hi))).drop("chunk")


def indexed_feed(specs: DataFrame) -> DataFrame:
    """The events of every valid indexed spec: ``spec_id, idx, value, ts``."""
    events = _events(valid_specs(specs, KIND_INDEXED), 1).withColumnRenamed("pos", "idx")
    return events.select(
        "spec_id",
        "idx",
        bounded_draw(F.col("seed"), VALUE_TAG, F.col("idx"), F.col("max_value")).alias("value"),
        F.timestamp_micros(F.unix_micros("start_ts") + (F.col("idx") - 1) * F.col("step_us")).alias("ts"),
    )


def sequence_feed(specs: DataFrame, start: int = 2) -> DataFrame:
    """The events of every valid sequence spec: ``spec_id, value, ts`` with values from ``start``."""
    events = _events(valid_specs(specs, KIND_SEQUENCE), start).withColumnRenamed("pos", "value")
    return events.select(
        "spec_id",
        "value",
        F.timestamp_micros(F.unix_micros("start_ts") + (F.col("value") - start) * F.col("step_us")).alias("ts"),
    )


def feed_lines(indexed: DataFrame) -> DataFrame:
    """Indexed events rendered as the generator's text lines ``"<value> <idx>"``."""
    return indexed.select("spec_id", "idx", F.concat_ws(" ", F.col("value").cast("string"), F.col("idx").cast("string")).alias("line"))


def _epoch_micros(stamp) -> int:
    """Epoch microseconds of a ``datetime`` as Spark returns it, without float rounding."""
    return int(stamp.replace(microsecond=0).timestamp()) * 1_000_000 + stamp.microsecond


def live_spec(specs: DataFrame, spec_id: int) -> dict:
    """One valid spec's settings, with ``kind`` and ``rate``, as :func:`live_feed` takes them."""
    checked = validate_specs(specs).where(F.col("valid") & (F.col("spec_id") == spec_id))
    row = specs.join(checked.select("spec_id", "kind", "rate"), "spec_id", "inner").first()
    if row is None:
        raise ValueError(f"spec {spec_id} is missing or not valid")
    return row.asDict()


def live_feed(spark: SparkSession, spec: dict) -> DataFrame:
    """A live, rate-paced stream of one valid spec's events, from the built-in ``rate`` source.

    The rate source numbers rows from 0 at ``rowsPerSecond``; row ``i``
    becomes event ``i + 1``. Indexed specs emit ``value`` and ``idx``, sequence
    specs the counting value. ``ts`` is the event's scheduled time from
    ``start_ts`` (or the stream's own clock when the spec has none). Events
    past the spec's ``n_events`` are not emitted.
    """
    rate = int(spec.get("rate") or DEFAULT_RATE)
    stream = spark.readStream.format("rate").option("rowsPerSecond", rate).load()
    pos = F.col("value") + F.lit(1)
    step = F.lit(1_000_000 // rate)
    start = spec.get("start_ts")
    ts = (
        F.timestamp_micros(F.lit(_epoch_micros(start)) + (pos - 1) * step)
        if start is not None
        else F.col("timestamp")
    )
    if spec.get("n_events") is not None:
        stream = stream.where(pos <= F.lit(int(spec["n_events"])))
    if spec["kind"] == KIND_INDEXED:
        value = bounded_draw(int(spec["seed"]), VALUE_TAG, pos, int(spec["max_value"]))
        return stream.select(F.lit(spec["spec_id"]).alias("spec_id"), pos.alias("idx"), value.alias("value"), ts.alias("ts"))
    return stream.select(
        F.lit(spec["spec_id"]).alias("spec_id"), pos.alias("idx"), (pos + 1).alias("value"), ts.alias("ts")
    )
