"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.operators.joins import find_hot_keys, lookup_join
from ledgermill.storage.scratch import as_table


def with_exclusive_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add ``total_before``: the sum of ``value_col`` over the preceding rows in the group, or 0.

    Keys must not be null, and ``order_col`` must be unique within a group. ``df`` is read several
    times, so it should be materialized. Groups too large for one task are range-partitioned by
    ``order_col``; each range is summed separately and offset by the total of the preceding ranges.
    """
    hot_keys = find_hot_keys(df, keys).select(*keys)
    if not hot_keys.rows:
        return df.withColumn(
            "total_before", _sum_preceding_rows(value_col, keys, order_col)
        )

    regular_rows = lookup_join(df, hot_keys, keys, "left_anti")
    hot_rows = lookup_join(df, hot_keys, keys, "left_semi").repartitionByRange(
        *keys, order_col
    )
    # Spark resamples range boundaries for every job, so materialize the ranges to keep them stable.
    ranges = as_table(hot_rows.withColumn("_range", F.spark_partition_id()))
    range_keys = [*keys, "_range"]
    offsets = (
        ranges.groupBy(*range_keys)
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *range_keys, _sum_preceding_rows("_total", keys, "_range").alias("_start")
        )
    )
    running_total = F.col("_start") + _sum_preceding_rows(
        value_col, range_keys, order_col
    )
    return regular_rows.withColumn(
        "total_before", _sum_preceding_rows(value_col, keys, order_col)
    ).unionByName(
        lookup_join(ranges, offsets, range_keys).select(
            *df.columns, running_total.alias("total_before")
        )
    )


def _sum_preceding_rows(value_col: str, keys: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))
