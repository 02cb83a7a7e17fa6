"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from ledgermill.functions.columns import ColumnOrName
from ledgermill.session import is_local
from ledgermill.storage.files import join_path, remove_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Materialized results are coalesced to at most one partition per this many bytes, plus two.
_MIN_TASK_BYTES = 2**19
_TABLES_TO_RELEASE: ContextVar[list[str]] = ContextVar("tables_to_release")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="ledgermill-")
        )
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    return join_path(get_scratch_root(spark), f"ledgermill-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame and the statistics collected while writing it.

    After ``select`` or ``where``, ``rows`` and ``size`` (in bytes) are upper bounds.
    """

    frame: DataFrame
    rows: int
    size: int
    widest_row: int
    measures: Mapping[str, Any]

    def select(self, *columns: ColumnOrName) -> MaterializedFrame:
        """Rename or drop columns. The projection must not increase the row size."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column, rows: int | None = None) -> MaterializedFrame:
        """Filter rows. Pass the resulting row count, if known, to tighten the size bound."""
        rows = self.rows if rows is None else rows
        size = min(self.size, rows * self.widest_row)
        return replace(self, frame=self.frame.where(condition), rows=rows, size=size)


def save(frame: DataFrame, **measures: Column) -> MaterializedFrame:
    """Checkpoint a DataFrame, computing its size and the given aggregates in the same pass."""
    return _materialize_with_stats(checkpoint, frame, measures)


def save_step(frame: DataFrame, **measures: Column) -> MaterializedFrame:
    """Materialize a DataFrame like ``save``, for results passed between loop iterations.

    A checkpoint inherits its plan's size estimate, and each self-join squares that estimate, so in
    a loop the optimizer would soon be multiplying numbers with millions of digits. A Parquet table
    avoids this because its estimate comes from its file sizes.
    """
    return _materialize_with_stats(
        partial(as_table, compression="snappy"), frame, measures
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def as_table(frame: DataFrame, compression: str = "zstd") -> DataFrame:
    """Materialize as Parquet. Prefer this to ``checkpoint`` for large, selectively read results."""
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    _TABLES_TO_RELEASE.get([]).append(path)
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def releasing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Results that depend on them must be written inside the block. Spark handles checkpoint cleanup.
    """
    table_paths: list[str] = []
    token = _TABLES_TO_RELEASE.set(table_paths)
    try:
        yield
    finally:
        _TABLES_TO_RELEASE.reset(token)
        for path in table_paths:
            remove_folder(spark, path)


def _materialize_with_stats(
    materialize: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    measures: Mapping[str, Column],
) -> MaterializedFrame:
    row_bytes = _row_size_sql(frame.schema)
    observation = Observation()
    stored_df = materialize(
        frame.observe(
            observation,
            F.expr("count(1) AS _rows"),
            F.expr(f"coalesce(sum({row_bytes}), 0) AS _size"),
            F.expr(f"coalesce(max({row_bytes}), 0) AS _widest"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
    stats = dict(observation.get)
    stored_df = stored_df.coalesce(2 + stats["_size"] // _MIN_TASK_BYTES)
    return MaterializedFrame(
        stored_df, stats.pop("_rows"), stats.pop("_size"), stats.pop("_widest"), stats
    )


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL to estimate in-memory row size: 8 bytes per field plus variable-length data."""
    variable_sizes = (
        _variable_size_sql(f"{prefix}`{field.name}`", field.dataType)
        for field in schema
    )
    return " + ".join([f"{8 * (len(schema) + 1)}L", *variable_sizes])


def _variable_size_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, (StringType, BinaryType)):
        return f"coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return _row_size_sql(kind, f"{value}.")
    if isinstance(kind, ArrayType):
        item_bytes = _variable_size_sql("item", kind.elementType)
        return f"coalesce(aggregate({value}, 0L, (total, item) -> total + 8 + {item_bytes}), 0)"
    if isinstance(kind, (MapType, VariantType)):
        return f"coalesce(octet_length(to_json({value})), 0)"
    return "16" if isinstance(kind, DecimalType) else "0"
