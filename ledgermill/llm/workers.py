"""Helpers for running Python UDFs on size-limited slices of Arrow data."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgermill.storage.shipping import ship_package

Values = TypeVar("Values", pa.Array, pa.RecordBatch)

# Maximum slice size. Text processing uses many times the input size in memory.
_SLICE_BYTES = 12 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CACHES = []


def kept_in_worker(build: Callable) -> Callable:
    """Cache the decorated function's latest result until the worker runs a different UDF.

    Spark reuses Python workers, so without eviction they would accumulate the vocabularies of
    every operator they have run.
    """
    _CACHES.append(lru_cache(maxsize=1)(build))
    return _CACHES[-1]


def iter_slices(values: Values, max_bytes: int = _SLICE_BYTES) -> Iterator[Values]:
    """Yield consecutive slices of at most ``max_bytes``. A single larger value is never split."""
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from iter_slices(values[: len(values) // 2], max_bytes)
        yield from iter_slices(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF. Its output must match its input in length."""
    shared_udf = _SharedUdf(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shared_udf.take_over_worker()
        for batch in batches:
            yield from map(func, iter_slices(batch))

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(column)


def apply_scalar_udf(
    func: Callable[[Any], Any], column: Column, return_type: str
) -> Column:
    """Apply a scalar Python function to each value in a column."""
    arrow_type = _arrow_type(return_type)
    return apply_batch_udf(
        lambda values: pa.array(list(map(func, values.to_pylist())), arrow_type),
        column,
        return_type,
    )


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Transform each record batch slice with ``func``, which may return any number of rows."""
    shared_udf = _SharedUdf(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_udf.take_over_worker()
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return df.mapInArrow(process_batches, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, in order, through a function that yields output rows."""
    shared_udf = _SharedUdf(df.sparkSession)
    arrow_type = _arrow_type(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_udf.take_over_worker()
        for rows in _batch_rows(func(_iter_rows(batches))):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    return df.mapInArrow(process_batches, schema)


class _SharedUdf:
    """Identifies one use of a Python UDF in a query plan, shared by all of its tasks."""

    _last_in_worker: uuid.UUID | None = None

    def __init__(self, spark: SparkSession) -> None:
        ship_package(spark)
        # Lower Spark's 64 MB default, since several copies of a batch are held on and off heap.
        if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
            spark.conf.set(_BATCH_BYTES_CONF, _SLICE_BYTES * 3 // 4)
        self._id = uuid.uuid4()

    def take_over_worker(self) -> None:
        """Clear caches and release unused memory if this worker last ran a different UDF."""
        if _SharedUdf._last_in_worker != self._id:
            _SharedUdf._last_in_worker = self._id
            for cache in _CACHES:
                cache.cache_clear()
            gc.collect()
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for batch_slice in iter_slices(batch):
            yield from zip(*(column.to_pylist() for column in batch_slice.columns))


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) if isinstance(value, (str, bytes)) else 64 for value in row
        )
        if batch_bytes >= _SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))
