"""Exact, full-precision quantiles for groups of any size.

Spark's ``percentile`` collects a group's values in one task, and both it and ``percentile_approx``
cast values to double, which loses precision on large amounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, all_not_null
from ledgermill.functions.numbers import safe_divide, integer_divide
from ledgermill.operators.joins import SkewedJoinSide, lookup_join
from ledgermill.settings import HOT_KEY_ROWS
from ledgermill.storage.scratch import MaterializedFrame, save, checkpoint

# Number of bins per factor of e in the first histogram, and of sub-bins per bin in later passes.
_HISTOGRAM_RESOLUTION = 1024


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float = 0.0,
) -> DataFrame:
    """Return the value at ascending rank ``ceil(pct * n / 100)`` for each group and percentile.

    A log-scale histogram, partially aggregated before the shuffle, locates the bin containing each
    rank. Only those bins are refined, until they are small enough to sort. ``rank_error`` allows a
    result's rank to be too low by up to that fraction of the group size, which can skip later
    passes. Values must be non-negative integers; rows with a null key or value are ignored.

    Columns: the keys, ``pct``, ``row_count`` and the column named by ``value_col``.
    """
    max_sort_rows = HOT_KEY_ROWS.of(df.sparkSession)
    log_bin = F.floor(F.log1p(F.col(value_col).cast("double")) * _HISTOGRAM_RESOLUTION)
    binned_rows = df.where(all_not_null(value_col, *keys)).select(
        *keys, F.col(value_col).alias("_value"), log_bin.alias("_band")
    )
    binned_side = SkewedJoinSide(binned_rows, [*keys, "_band"])

    bins = (
        _build_histogram(binned_rows, keys, "_band")
        .withColumn("row_count", F.sum("_rows").over(Window.partitionBy(*keys)))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .withColumn(
            "_rank", integer_divide(F.col("pct") * F.col("row_count") + 99, 100)
        )
    )
    target_bins = _find_bins_at_rank(bins, keys)

    low = F.col("_low")
    high = F.col("_high")
    value = F.col("_value")
    is_resolved = (low == high) | (
        F.col("_rank") - 1 <= F.col("row_count") * rank_error
    )
    sub_bin = F.when(F.col("_rows") <= max_sort_rows, value).otherwise(
        F.floor(safe_divide(value - low, high - low) * _HISTOGRAM_RESOLUTION)
    )
    while True:
        materialized = save(
            target_bins, largest=F.max(F.when(~is_resolved, F.col("_rows")))
        )
        target_bins = materialized.frame.where(is_resolved)
        if materialized.measures["largest"] is None:
            break
        candidates = binned_side.join(materialized.where(~is_resolved)).where(
            value.between(low, high)
        )
        target_keys = [*keys, "pct", "row_count", "_band", "_rank"]
        refined_bins = _build_histogram(candidates, target_keys, sub_bin.alias("_cell"))
        target_bins = target_bins.unionByName(_find_bins_at_rank(refined_bins, keys))
        if materialized.measures["largest"] <= max_sort_rows:
            break
    return target_bins.select(*keys, "pct", "row_count", low.alias(value_col))


def _build_histogram(
    df: DataFrame, keys: Sequence[str], bin_col: ColumnOrName
) -> DataFrame:
    """Return each bin's row count, value range and count of its group's lower rows (``_below``)."""
    bins = df.groupBy(*keys, bin_col).agg(
        F.count("*").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_low"))
    return bins.withColumn("_below", cumulative_count - F.col("_rows"))


def _find_bins_at_rank(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bins that contain ``_rank``, with the rank made relative to the bin."""
    rank_in_bin = F.col("_rank") - F.col("_below")
    return bins.where(rank_in_bin.between(1, F.col("_rows"))).select(
        *keys,
        "pct",
        "row_count",
        "_band",
        "_low",
        "_high",
        "_rows",
        rank_in_bin.alias("_rank"),
    )


def with_group_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    hot_keys: MaterializedFrame,
) -> DataFrame:
    """Add the group's lower median of ``value_col`` to each row. Keys and values must not be null.

    Designed for many small groups, which are handled by a single window. Groups in ``hot_keys``, as
    returned by ``find_hot_keys``, use ``compute_percentiles`` instead.
    """
    group_window = Window.partitionBy(*keys)
    row_number = F.row_number().over(group_window.orderBy(value_col))
    is_median = row_number == integer_divide(F.count("*").over(group_window) + 1, 2)

    def with_window_median(rows: DataFrame) -> DataFrame:
        marked = rows.withColumn(output_col, F.when(is_median, F.col(value_col)))
        return marked.withColumn(output_col, F.max(output_col).over(group_window))

    if not hot_keys.rows:
        return with_window_median(df)
    hot_keys_df = F.broadcast(hot_keys.frame)
    df = checkpoint(df)
    regular_rows = df.join(hot_keys_df, list(keys), "left_anti")
    hot_rows = df.join(hot_keys_df, list(keys), "left_semi")
    medians = compute_percentiles(hot_rows, keys, value_col, [50]).select(
        *keys, F.col(value_col).alias(output_col)
    )
    return with_window_median(regular_rows).unionByName(
        lookup_join(hot_rows, medians, keys)
    )
