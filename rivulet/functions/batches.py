"""Arrival intervals ("batches") as column expressions.

A batch is a fixed-length interval of epoch time. Batch numbers count from
the interval of a given origin (usually the earliest arrival), starting at 1,
and empty intervals keep their number, so numbers can jump. Everything is
computed on epoch microseconds, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 UTC."""
    return F.unix_micros(_col(ts))


def interval_index(ts: Column | str, interval_us: int) -> Column:
    """Absolute interval number ``floor(epoch_us / interval_us)`` as BIGINT."""
    us = epoch_micros(ts)
    return ((us - F.pmod(us, F.lit(interval_us))) / F.lit(interval_us)).cast("bigint")


def interval_start(ts: Column | str, interval_us: int) -> Column:
    """Start of the interval containing ``ts``, as a TIMESTAMP."""
    us = epoch_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(interval_us)))


def batch_number(ts: Column | str, interval_us: int, origin_interval: int) -> Column:
    """1-based batch number of ``ts`` counted from the absolute interval ``origin_interval``."""
    return interval_index(ts, interval_us) - F.lit(origin_interval) + F.lit(1)


def batch_start_of(batch_no: Column | str, interval_us: int, origin_interval: int) -> Column:
    """Start TIMESTAMP of batch ``batch_no`` (the inverse of :func:`batch_number`)."""
    number = _col(batch_no).cast("bigint")
    return F.timestamp_micros((number - F.lit(1) + F.lit(origin_interval)) * F.lit(interval_us).cast("bigint"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``, independent of the session time zone."""
    us = epoch_micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))
