"""Reading the corpus tables and fixing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.workspace import scratch_dir

#: Character class of a word: everything but the space and the five ASCII control spaces.
WORD = r"[^\x20\x09-\x0D]"
SPACE = r"[\x20\x09-\x0D]"
#: Texts that a task handles at once where it has to copy them.
ROWS_AT_ONCE = 500
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def materialise(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table.

    Later reads see the same rows even when executors are lost, and every consumer reads only the columns it needs.
    Python functions in ``df`` are handed ``rows_at_once`` rows, or as many as the session says: fewer long texts take
    less memory outside the executor's heap.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    before = spark.conf.get(_BATCH_ROWS)
    try:
        spark.conf.set(_BATCH_ROWS, str(rows_at_once or before))
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches``; the memory of finished ones goes back to the system, as Python workers share it with the executor."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_AT_ONCE``."""
    for batch in released(batches):
        for first in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)
