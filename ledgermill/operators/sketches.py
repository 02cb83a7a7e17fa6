"""Mergeable sketches for single-pass approximate aggregation without shuffling raw values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, all_not_null

# A theta sketch is exact up to 2^15 values, and beyond that has a standard error of 0.55%.
_THETA_BITS = 15
_MERGE_SALT_BUCKETS = 128


def merge_salt() -> Column:
    """Return a grouping salt so that no single task merges sketches from all input partitions."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_SALT_BUCKETS)).alias(
        "_merge_group"
    )


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values into a theta sketch, ignoring order and duplicates."""
    # Hash the values first, because the sketch skips empty strings.
    return F.theta_sketch_agg(
        F.when(all_not_null(column), F.xxhash64(column)), _THETA_BITS
    )


def merge_sketches(sketch: ColumnOrName) -> Column:
    """Aggregate theta sketches into their union."""
    return F.theta_union_agg(sketch, _THETA_BITS)


def overlap(left: ColumnOrName, right: ColumnOrName) -> tuple[Column, Column]:
    """Estimate the intersection size and union size of two sketches."""
    union_size = F.theta_sketch_estimate(F.theta_union(left, right, _THETA_BITS))
    return (
        F.least(F.theta_sketch_estimate(F.theta_intersection(left, right)), union_size),
        union_size,
    )


def find_frequent_values(
    df: DataFrame, column: str, min_support: float, error: float
) -> DataFrame:
    """Return every value that occurs in at least a ``min_support`` fraction of the non-null rows.

    Values with support below ``min_support - error`` are never returned.

    Columns: ``column``, ``approx_count`` (overestimated by at most ``error * total_rows``) and
    ``total_rows``.
    """
    # The Misra-Gries sketch overcounts by less than 3.5 * rows / capacity.
    capacity = F.lit(math.ceil(3.5 / error))
    max_items = F.lit(math.ceil(1 / (min_support - error)))
    sketches = (
        df.where(all_not_null(column))
        .groupBy(merge_salt())
        .agg(
            F.call_function("approx_top_k_accumulate", F.col(column), capacity).alias(
                "_summary"
            ),
            F.count("*").alias("total_rows"),
        )
    )
    merged = F.call_function("approx_top_k_combine", F.col("_summary"), capacity)
    # Group by a constant so empty input yields no rows; a global merge would fail on it.
    top_k = sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_estimate", merged, max_items).alias("_top"),
        F.sum("total_rows").alias("total_rows"),
    )
    return top_k.select(
        F.inline("_top").alias(column, "approx_count"), "total_rows"
    ).where(F.col("approx_count") >= F.col("total_rows") * (min_support - 1e-12))
