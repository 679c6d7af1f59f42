"""Readers for the raw line feeds and the settings tables.

Every table is read with an explicit schema: no inference, and a file that
drifts from the schema fails loudly instead of silently changing types.

Feeds are landing tables. A re-delivered line repeats its whole row, so rows
equal in ``line_id`` are equal in every column; :func:`deliveries` keeps each
line once. It projects first and then runs ``distinct``, which is a hash
aggregate with a map-side partial step: copies of one line collapse inside
each task before the shuffle, so even a line copied into a third of all rows
does not pile up in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WORD_LINES = "word_lines"
NUMBER_LINES = "number_lines"
INDEXED_LINES = "indexed_lines"
SAMPLE_PLANS = "sample_plans"
GENERATOR_SPECS = "generator_specs"

LINE_FEEDS = (WORD_LINES, NUMBER_LINES, INDEXED_LINES)

SCHEMAS: dict[str, T.StructType] = {
    WORD_LINES: T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("channel", T.StringType()),
            T.StructField("arrival_ts", T.TimestampType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    NUMBER_LINES: T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("channel", T.StringType()),
            T.StructField("arrival_ts", T.TimestampType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    INDEXED_LINES: T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("conn_id", T.LongType()),
            T.StructField("source_host", T.StringType()),
            T.StructField("arrival_ts", T.TimestampType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    SAMPLE_PLANS: T.StructType(
        [
            T.StructField("plan_id", T.LongType()),
            T.StructField("source_table", T.StringType()),
            T.StructField("k", T.LongType()),
            T.StructField("seed", T.LongType()),
            T.StructField("mode", T.StringType()),
            T.StructField("batch_seconds", T.LongType()),
            T.StructField("pad", T.LongType()),
        ]
    ),
    GENERATOR_SPECS: T.StructType(
        [
            T.StructField("spec_id", T.LongType()),
            T.StructField("indexed", T.StringType()),
            T.StructField("max_value", T.LongType()),
            T.StructField("per_second", T.LongType()),
            T.StructField("n_events", T.LongType()),
            T.StructField("seed", T.LongType()),
            T.StructField("start_ts", T.TimestampType()),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def deliveries(feed: DataFrame, *columns: str) -> DataFrame:
    """Each line once, with ``line_id`` and the requested columns.

    Valid because copies of a line agree in every column; projecting first
    keeps the shuffle to the columns the caller needs.
    """
    wanted = ["line_id"] + [c for c in columns if c != "line_id"]
    return feed.select(*wanted).distinct()


def read_deliveries(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """:func:`read_table` followed by :func:`deliveries`."""
    return deliveries(read_table(spark, tables_dir, name), *columns)
