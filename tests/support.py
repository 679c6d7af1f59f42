"""Helpers shared by the tests: a local session, DuckDB reference runs and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("word_lines", "number_lines", "indexed_lines", "sample_plans", "generator_specs")


def data_dir(scale: str) -> str:
    """Folder of the tables at ``scale`` (``sf0.01``, ``odd``, ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with one view per table of ``tables_dir``; return column names and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows, columns: list[str]) -> list[tuple]:
    """Rows as sorted tuples of the given columns, with floats rounded and timestamps in naive UTC."""
    out = []
    for row in rows:
        if hasattr(row, "asDict"):
            d = row.asDict()
            out.append(tuple(_norm(d[c]) for c in columns))
        else:
            out.append(tuple(_norm(v) for v in row))
    return sorted(out, key=_key)


def first_difference(left: list[tuple], right: list[tuple]) -> str | None:
    """A short description of the first difference between two sorted row lists, or None."""
    if len(left) != len(right):
        extra_l = set(left) - set(right)
        extra_r = set(right) - set(left)
        return f"row counts {len(left)} vs {len(right)}; only left {list(extra_l)[:3]}; only right {list(extra_r)[:3]}"
    for a, b in zip(left, right):
        if a != b:
            return f"first differing row: {a} vs {b}"
    return None


def write_tables(spark, folder: str, **tables) -> str:
    """Write small tables (lists of tuples) as ``<name>.parquet`` with the feed schemas; return the folder."""
    from rivulet.sources.feeds import SCHEMAS

    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def at(seconds: float, day: str = "2024-01-01") -> dt.datetime:
    """A UTC timestamp ``seconds`` after midnight of ``day`` (naive, as Spark returns it in UTC)."""
    base = dt.datetime.fromisoformat(day)
    return base + dt.timedelta(seconds=seconds)
