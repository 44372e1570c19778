"""Helpers for transferring text and rows to and from Python workers in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_ROWS_PER_BATCH = 1000
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 1 MB, unless a limit is already configured.

    By default a batch holds up to 10,000 rows or 64 MB. Each task keeps several off-heap copies,
    in the JVM and in Python, which Spark can neither track nor spill. A text over the limit is not
    split. Spark reads the limit at query execution time, so it must stay set after this call.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "1m")


@contextmanager
def arrow_batch_limit(spark: SparkSession) -> Iterator[None]:
    """Apply ``set_arrow_batch_limit`` only to queries that run inside the ``with`` block."""
    had_limit = spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is not None
    set_arrow_batch_limit(spark)
    try:
        yield
    finally:
        if not had_limit:
            spark.conf.unset(_MAX_BATCH_BYTES_KEY)


def sanitize_text(column: Column | str) -> Column:
    """Sanitize operator input: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def chunk_by_size(
    items: Iterable[T], limit: int, size_fn: Callable[[T], int]
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items, ending each once its size reaches or exceeds ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition's iterator of row tuples using ``mapInArrow``.

    Arrays of primitives must not contain nulls and are passed as read-only NumPy arrays. Output is
    flushed at least once per input batch, whose size in bytes is limited by Spark.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_index = 0

        def iter_rows() -> Iterator[tuple]:
            nonlocal batch_index
            for batch_index, batch in enumerate(batches):
                for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                    yield from zip(
                        *map(
                            _iter_column_values,
                            batch.slice(start, _ROWS_PER_BATCH).columns,
                        )
                    )

        for _, results in groupby(transform(iter_rows()), lambda _: batch_index):
            for chunk in chunk_by_size(results, _ROWS_PER_BATCH, lambda _: 1):
                yield pa.record_batch(
                    [list(column) for column in zip(*chunk)], schema=arrow_schema
                )
        # Workers are reused across tasks, and Arrow's pool would hold freed memory while they idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_batches, schema)


def _iter_column_values(column: pa.Array) -> Iterable:
    """Return a column's values, converting lists of primitives to NumPy arrays.

    Creating a Python object per list element (such as a token) would dominate the runtime.
    """
    if pa.types.is_list(column.type) and not pa.types.is_nested(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()
