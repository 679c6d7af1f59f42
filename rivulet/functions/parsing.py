"""Validation and parsing of raw feed lines, as column expressions.

Lines are taken exactly as received. A number is valid only when the whole
string is an optional sign followed by ASCII digits; Spark's own cast would
also accept surrounding spaces, so a pattern guards every cast. The pattern
ends in ``\\z`` rather than ``$`` because ``$`` also matches before a final
newline, which would let ``"7\\n"`` through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole string: optional + or -, then one or more ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Status labels of a generator line.
STATUS_OK = "ok"
STATUS_BAD = "bad"
STATUS_REJECTED = "rejected"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_value(line: Column | str) -> Column:
    """The line as a 32-bit integer widened to BIGINT, or null when it is not one.

    Null exactly when the line is null, does not match the integer pattern or
    lies outside [-2147483648, 2147483647].
    """
    text = _col(line)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int")).cast("bigint")


def int64_value(text: Column) -> Column:
    """``text`` as a 64-bit integer, or null when it is not a whole signed integer in range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def number_line(line: Column | str = "line") -> tuple[Column, Column]:
    """``(valid, value)`` of a number-feed line; ``value`` is null exactly when not valid."""
    value = int32_value(line)
    return value.isNotNull(), value


def split_fields(line: Column | str) -> Column:
    """Split at every single U+0020, keeping empty fields (Java ``split`` with limit -1)."""
    return F.split(_col(line), " ", -1)


def indexed_line(line: Column | str = "line") -> tuple[Column, Column, Column]:
    """``(status, value, idx)`` of a ``"<value> <index>"`` generator line.

    Field 1 is the value and field 2 the index; further fields are ignored.
    ``bad``: null line, fewer than two fields, or field 1 or 2 empty or not a
    whole signed 64-bit integer. ``rejected``: parsed but ``idx < 1``.
    ``value`` and ``idx`` are null for bad lines.
    """
    fields = split_fields(line)
    value = int64_value(F.try_element_at(fields, F.lit(1)))
    idx = int64_value(F.try_element_at(fields, F.lit(2)))
    parsed = value.isNotNull() & idx.isNotNull()
    status = (
        F.when(~F.coalesce(parsed, F.lit(False)), F.lit(STATUS_BAD))
        .when(idx < 1, F.lit(STATUS_REJECTED))
        .otherwise(F.lit(STATUS_OK))
    )
    return status, F.when(parsed, value), F.when(parsed, idx)


def line_tokens(line: Column | str = "line") -> Column:
    """The tokens a word count sees in a line, as an array.

    Trailing U+0020 spaces are removed, then the rest is split at every single
    U+0020: leading and doubled spaces give empty tokens, an empty line gives
    one empty token, a non-empty line of only spaces gives none and a null
    line gives null (no tokens). Tabs, no-break spaces and carriage returns
    are ordinary characters. Case and Unicode form are kept.
    """
    text = _col(line)
    trimmed = F.rtrim(text)
    return (
        F.when(text.isNull(), F.lit(None))
        .when((trimmed == F.lit("")) & (text != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
