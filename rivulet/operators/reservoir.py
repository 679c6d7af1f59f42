"""Fixed-size reservoir sampling as relational operators.

Once every row carries a 1-based position ``idx`` in the stream, each
reservoir decision is a pure function of that row: whether it is admitted,
and into which slot. The sample is then an aggregate: per slot, the admitted
row with the highest ``idx`` (a later admission overwrites an earlier one).
That aggregate has a map-side partial step, so each task ships at most one
row per slot, and only about ``k * (1 + ln(n / k))`` rows are admitted at all.

Three modes:

``uniform``
    Algorithm R (Vitter, "Random Sampling with a Reservoir", ACM TOMS 1985):
    rows ``idx <= k`` fill slot ``idx - 1``; later rows are admitted when the
    draw ``u < k / idx`` and go to a drawn slot. Every row ends in the sample
    with probability ``k / n``.
``nofill``
    No fill phase: every row, the first ``k`` included, is admitted when
    ``u < k / idx`` and goes to a drawn slot. Slots never drawn stay empty.
``recency``
    Fill in order, then admit when ``u > k / idx``: the admission test is
    reversed, which keeps recent rows far more often than early ones.

Draws come from :mod:`rivulet.functions.draws`: ``u = h(seed, "admit", idx) /
2**52`` and ``drawn = h(seed, "slot", idx) mod k``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.draws import ADMIT_TAG, SLOT_TAG, bounded_draw, uniform_draw

UNIFORM = "uniform"
NOFILL = "nofill"
RECENCY = "recency"
MODES = (UNIFORM, NOFILL, RECENCY)

PHASE_FILL = "fill"
PHASE_REPLACE = "replace"


def _lit(value: Column | int | str) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def check_settings(k: int, mode: str) -> None:
    """Reject settings for which no sample is defined."""
    if k < 1:
        raise ValueError(f"reservoir size must be at least 1, got {k}")
    if mode not in MODES:
        raise ValueError(f"unknown reservoir mode {mode!r}; expected one of {MODES}")


def decision_columns(
    idx: Column,
    k: Column | int,
    seed: Column | int,
    mode: Column | str = UNIFORM,
) -> dict[str, Column]:
    """Per-row reservoir decision as columns: probability, u, drawn, filling, admitted, slot.

    ``k``, ``seed`` and ``mode`` may be literals or columns, so that one job
    can run several sampling plans side by side. ``slot`` is null for rows
    that are not admitted.
    """
    k_col = _lit(k).cast("bigint")
    mode_col = _lit(mode)
    probability = k_col.cast("double") / idx.cast("double")
    u = uniform_draw(seed, ADMIT_TAG, idx)
    drawn = bounded_draw(seed, SLOT_TAG, idx, k_col)
    filling = idx <= k_col
    admitted = (
        F.when(mode_col == F.lit(NOFILL), u < probability)
        .when(mode_col == F.lit(RECENCY), filling | (u > probability))
        .otherwise(filling | (u < probability))
    )
    fill_slot = F.when(mode_col == F.lit(NOFILL), drawn).otherwise(idx - F.lit(1))
    slot = F.when(admitted, F.when(filling, fill_slot).otherwise(drawn)).cast("bigint")
    return {
        "probability": probability,
        "u": u,
        "drawn": drawn,
        "filling": filling,
        "admitted": admitted,
        "slot": slot,
    }


def with_decisions(
    df: DataFrame,
    k: Column | int,
    seed: Column | int,
    mode: Column | str = UNIFORM,
    idx_col: str = "idx",
) -> DataFrame:
    """Add ``probability, u, admitted, slot`` to every row (the full decision trace)."""
    d = decision_columns(F.col(idx_col), k, seed, mode)
    return df.select(
        "*",
        d["probability"].alias("probability"),
        d["u"].alias("u"),
        d["admitted"].alias("admitted"),
        d["slot"].alias("slot"),
    )


def admitted_rows(
    df: DataFrame,
    k: Column | int,
    seed: Column | int,
    mode: Column | str = UNIFORM,
    idx_col: str = "idx",
) -> DataFrame:
    """Only the admitted rows, each with its ``slot``. Stateless: runs the same on streams."""
    d = decision_columns(F.col(idx_col), k, seed, mode)
    return df.where(d["admitted"]).withColumn("slot", d["slot"])


def hold_slots(
    admitted: DataFrame,
    keys: Sequence[str],
    idx_col: str = "idx",
    tiebreak: Sequence[str] = ("line_id",),
    payload: Sequence[str] = (),
) -> DataFrame:
    """Per ``keys`` (which include ``slot``), the admitted row with the highest ``idx``.

    Ties in ``idx`` go to the highest ``tiebreak`` values. The winner is found
    with one ``max`` over a struct whose leading fields are the order, so the
    aggregate is partial-then-final and combines map-side.
    """
    fields = [idx_col, *tiebreak, *[p for p in payload if p not in (idx_col, *tiebreak)]]
    best = F.max(F.struct(*[F.col(f) for f in fields])).alias("__best")
    return admitted.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{f}").alias(f) for f in fields])


def reservoir_sample(
    df: DataFrame,
    k: int,
    seed: int,
    mode: str = UNIFORM,
    *,
    idx_col: str = "idx",
    group_by: Sequence[str] = (),
    tiebreak: Sequence[str] = ("line_id",),
    payload: Sequence[str] = (),
) -> DataFrame:
    """The final reservoir of each group: one row per (group..., slot) held.

    ``df`` needs ``idx_col`` (1-based, at least 1) plus the tie-break and
    payload columns. A group with ``n`` rows holds ``min(k, n)`` slots in
    ``uniform`` and ``recency`` mode and possibly fewer in ``nofill`` mode.
    """
    check_settings(k, mode)
    admitted = admitted_rows(df, k, seed, mode, idx_col)
    return hold_slots(admitted, [*group_by, "slot"], idx_col, tiebreak, payload)


def merge_reservoirs(
    partials: DataFrame,
    *,
    group_by: Sequence[str] = (),
    idx_col: str = "idx",
    tiebreak: Sequence[str] = ("line_id",),
    payload: Sequence[str] = (),
) -> DataFrame:
    """Merge partial reservoirs of disjoint parts of one stream into the whole stream's sample.

    Exact because admission depends only on the global ``idx``: the merged
    slot holder is the highest-``idx`` holder among the partials.
    """
    return hold_slots(partials, [*group_by, "slot"], idx_col, tiebreak, payload)


def slot_grid(spine: DataFrame, k: int | str) -> DataFrame:
    """Every (spine row, slot) pair for slots ``0 .. k - 1``; ``k`` may name a column."""
    k_col = F.col(k) if isinstance(k, str) else F.lit(k)
    return spine.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("bigint"), k_col.cast("bigint") - 1)))


def snapshots(
    admitted: DataFrame,
    spine: DataFrame,
    k: int | str,
    *,
    group_by: Sequence[str] = (),
    batch_col: str = "batch_no",
    idx_col: str = "idx",
    tiebreak: Sequence[str] = ("line_id",),
    payload: Sequence[str] = (),
) -> DataFrame:
    """The sample held after every batch: one row per (group..., batch, slot) held by then.

    ``admitted`` holds admitted rows with ``slot`` and ``batch_col``;
    ``spine`` lists every (group..., batch) to report, empty batches
    included. After batch ``b`` a slot holds the admitted row with the highest
    ``idx`` among batches up to ``b``: a running max per (group, slot) over
    batch order. The window is partitioned by (group, slot) and holds one row
    per batch, so its size is bounded by the number of batches, not rows.
    """
    keys = [*group_by, batch_col, "slot"]
    per_batch = hold_slots(admitted, keys, idx_col, tiebreak, payload)
    fields = [idx_col, *tiebreak, *[p for p in payload if p not in (idx_col, *tiebreak)]]
    grid = slot_grid(spine.select(*group_by, batch_col, *([k] if isinstance(k, str) else [])), k)
    if isinstance(k, str):
        grid = grid.drop(k)
    cond = [grid[c].eqNullSafe(per_batch[c]) for c in keys]
    joined = grid.join(per_batch, cond, "left").select(
        *[grid[c] for c in keys],
        F.when(per_batch[idx_col].isNotNull(), F.struct(*[per_batch[f] for f in fields])).alias("__w"),
    )
    upto = Window.partitionBy(*group_by, "slot").orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)
    held = joined.select(*keys, F.max("__w").over(upto).alias("__held"))
    return held.where(F.col("__held").isNotNull()).select(
        *keys, *[F.col(f"__held.{f}").alias(f) for f in fields]
    )


def printed_samples(
    held: DataFrame,
    spine: DataFrame,
    k: int | str,
    *,
    group_by: Sequence[str] = (),
    batch_col: str = "batch_no",
    value_col: str = "value",
    pad: int | str | None = 0,
) -> DataFrame:
    """The sample as printed after each batch: values in slot order, and the same joined by spaces.

    ``held`` is the output of :func:`snapshots`; ``spine`` lists the
    (group..., batch) rows to print. Slots not held print ``pad`` (a number,
    a column name, or None to leave them out).
    """
    keys = [*group_by, batch_col]
    k_cols = [k] if isinstance(k, str) else []
    pad_cols = [pad] if isinstance(pad, str) else []
    grid = slot_grid(spine.select(*keys, *sorted(set(k_cols + pad_cols))), k)
    cond = [grid[c].eqNullSafe(held[c]) for c in [*keys, "slot"]]
    pad_col = F.col(pad) if isinstance(pad, str) else F.lit(pad).cast("bigint")
    cells = grid.join(held, cond, "left").select(
        *[grid[c] for c in keys],
        grid["slot"],
        F.coalesce(held[value_col], pad_col).alias("__v"),
    )
    sample = F.transform(
        F.array_sort(F.collect_list(F.struct(F.col("slot"), F.col("__v")))),
        lambda s: s["__v"],
    )
    out = cells.groupBy(*keys).agg(sample.alias("sample"))
    out = out.withColumn("sample", F.filter("sample", lambda v: v.isNotNull()))
    return out.select(
        *keys,
        F.col("sample").cast("array<bigint>").alias("sample"),
        F.array_join(F.transform("sample", lambda v: v.cast("string")), " ").alias("sample_text"),
    )


def _match(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal values of ``on``, where null equals null."""
    renamed = right.select(*[F.col(c).alias(f"__{c}") if c in on else F.col(c) for c in right.columns])
    joined = left.join(renamed, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in on], how)
    return joined.drop(*[f"__{c}" for c in on])


def printed_histories(
    admitted: DataFrame,
    spans: DataFrame,
    *,
    group_by: Sequence[str],
    batch_col: str = "batch_no",
    idx_col: str = "idx",
    tiebreak: Sequence[str] = ("line_id",),
    value_col: str = "value",
) -> DataFrame:
    """What :func:`printed_samples` prints of :func:`snapshots`, for reservoirs of any size and groups of any number.

    ``spans`` has one row per group: its first and last batch ``lo`` and ``hi``, its ``k`` and its ``pad``. A sample is
    put together only after batches that changed it, from the slots that are held, and then repeated up to the next
    change. So silent batches and empty slots cost no more than their place in the output.
    """
    keys = list(group_by)
    per_batch = hold_slots(admitted, [*keys, batch_col, "slot"], idx_col, tiebreak, [value_col])
    in_slot = Window.partitionBy(*keys, "slot").orderBy(batch_col)
    entry = F.struct(idx_col, *tiebreak, value_col)
    earlier = F.max(entry).over(in_slot.rowsBetween(Window.unboundedPreceding, -1))
    entered = per_batch.withColumn("__stays", F.coalesce(entry > earlier, F.lit(True))).where("__stays")
    entered = entered.select(*keys, batch_col, "slot", F.col(value_col).alias("__v")).checkpoint()

    changes = entered.select(*keys, batch_col).unionByName(spans.select(*keys, F.col("lo").alias(batch_col))).distinct()
    in_group = Window.partitionBy(*keys)
    changes = changes.select(
        *keys, batch_col, F.row_number().over(in_group.orderBy(batch_col)).alias("__nth"),
        F.lead(batch_col).over(in_group.orderBy(batch_col)).alias("__next"), F.count(F.lit(1)).over(in_group).alias("__n"))
    held = _match(entered, changes.drop("__next"), [*keys, batch_col])
    last = F.coalesce(F.lead("__nth").over(in_slot) - 1, F.col("__n"))
    held = held.withColumn("__last", last).select(
        *keys, "slot", "__v", F.explode(F.sequence(F.col("__nth").cast("bigint"), F.col("__last"))).alias("__nth"))
    held = held.groupBy(*keys, "__nth").agg(F.collect_list(F.struct("slot", "__v")).alias("__held"))

    printed = _match(_match(changes, spans.select(*keys, "hi", "k", "pad"), keys), held, [*keys, "__nth"], "left")
    printed = printed.withColumn("__held", F.coalesce("__held", F.array().cast(held.schema["__held"].dataType)))
    empty = F.array_except(F.sequence(F.lit(0).cast("bigint"), F.col("k") - 1), F.col("__held.slot"))
    pads = F.transform(empty, lambda slot: F.struct(slot.alias("slot"), F.col("pad").alias("__v")))
    cells = F.array_sort(F.when(F.col("pad").isNull(), F.col("__held")).otherwise(F.concat("__held", pads)))
    printed = printed.withColumn("sample", F.transform(cells, lambda c: c["__v"]).cast("array<bigint>"))
    printed = printed.withColumn("sample_text", F.array_join(F.col("sample").cast("array<string>"), " "))
    until = F.coalesce(F.col("__next") - 1, F.col("hi"))
    return printed.select(*keys, F.explode(F.sequence(F.col(batch_col), until)).alias(batch_col), "sample", "sample_text")
