"""Sessionization of time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.numbers import sum_or_zero


def merge_session_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, measure_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` seconds apart and sum their measures.

    Input and output both use ``session_start`` and ``session_end``. A single event is a zero-length
    interval, so stored sessions can be merged with new events.

    Intervals that start in the same ``max_gap``-second bucket always share a session, so they are
    aggregated before the shuffle. Even for a hot key, the window sees one row per bucket, whereas
    ``session_window`` would sort all of the key's events in one task.
    """
    start = F.col("session_start")
    end = F.col("session_end")
    aggregations = [
        F.min(start).alias("session_start"),
        F.max(end).alias("session_end"),
        *(sum_or_zero(name).alias(name) for name in measure_cols),
    ]
    buckets = intervals.groupBy(*keys, F.floor(start / max_gap).alias("_slot")).agg(
        *aggregations
    )

    key_window = Window.partitionBy(*keys).orderBy("_slot")
    previous_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_opens", start - previous_end > max_gap)
        .withColumn("_session", F.count_if("_opens").over(key_window))
        .groupBy(*keys, "_session")
        .agg(*aggregations)
        .drop("_session")
    )
