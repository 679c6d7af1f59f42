"""Reproducible random draws as column expressions.

Every random decision in the library is a hash of the row's position, never a
call to ``rand()``: ``rand(seed)`` depends on how rows are partitioned, so a
retried task or a different cluster size would change the sample. A hash of
``(seed, tag, index)`` gives the same answer on every run, on every engine
that has MD5, which is what makes samples checkable against plain SQL.

``h(seed, tag, i)`` is the first 13 hex digits (52 bits) of
``md5("<seed>:<tag>:<i>")`` read as an integer. Dividing by 2**52 gives a
uniform draw in [0, 1) that a double holds exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**52: the range of a 13-hex-digit hash, so h / TWO_POW_52 lies in [0, 1).
TWO_POW_52 = float(2**52)

# Tags that name the independent draws made for each row.
ADMIT_TAG = "admit"
SLOT_TAG = "slot"
VALUE_TAG = "value"


def _as_column(value: Column | str | int) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def hash52(seed: Column | str | int, tag: str, index: Column | str) -> Column:
    """The 52-bit hash ``h(seed, tag, index)`` as a BIGINT column.

    ``seed`` may be a Python integer (the common case) or a column, so that one
    job can run several seeds side by side (one per sampling plan).
    """
    seed_text = F.lit(str(seed)) if isinstance(seed, int) else _as_column(seed).cast("string")
    text = F.concat(seed_text, F.lit(f":{tag}:"), _as_column(index).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def uniform_draw(seed: Column | str | int, tag: str, index: Column | str) -> Column:
    """A draw in [0, 1) that is a pure function of (seed, tag, index)."""
    return hash52(seed, tag, index).cast("double") / F.lit(TWO_POW_52)


def bounded_draw(seed: Column | str | int, tag: str, index: Column | str, bound: Column | int) -> Column:
    """A draw in [0, bound): the 52-bit hash modulo ``bound``."""
    return F.pmod(hash52(seed, tag, index), _as_column(bound).cast("bigint"))
