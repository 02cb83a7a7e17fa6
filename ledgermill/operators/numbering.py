"""Assign consecutive row numbers without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.operators.joins import lookup_join
from ledgermill.storage.scratch import as_table


def number_chunked_rows(
    df: DataFrame, chunk_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index, ordered by ``chunk_cols`` and then by position in the chunk.

    Each chunk must be a contiguous run of rows in one partition, such as a file split. Only the
    per-chunk aggregates are shuffled to a single partition.
    """
    rows_with_id = as_table(df.withColumn("_id", F.monotonically_increasing_id()))
    chunk_sizes = rows_with_id.groupBy(*chunk_cols).agg(
        F.count("*").alias("_rows"), F.min("_id").alias("_first")
    )
    rows_before = F.sum("_rows").over(Window.orderBy(*chunk_cols)) - F.col("_rows")
    offsets = chunk_sizes.select(
        *chunk_cols, (rows_before - F.col("_first")).alias("_shift")
    )
    row_index = (F.col("_id") + F.col("_shift")).alias(output_col)
    return lookup_join(rows_with_id, offsets, chunk_cols).select(*df.columns, row_index)


def add_row_index(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index, ordered by ``order_cols``."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    chunked_df = sorted_df.withColumn("_range", F.spark_partition_id())
    return number_chunked_rows(chunked_df, ["_range"], output_col).drop("_range")
