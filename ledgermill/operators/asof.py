"""Forward as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.operators.frames import union_all
from ledgermill.operators.joins import lookup_join

_SPAN_BITS = 16


def with_next_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    detail_cols: Sequence[str],
) -> DataFrame:
    """Join each probe to the first event with the same key at or after its ``time_col`` (seconds).

    Adds ``next_event``, a struct of ``time_col`` and ``detail_cols``, or null if there is no match.
    Ties are broken by ``detail_cols`` in ascending order.

    To avoid a many-to-many join, both sides are aggregated to one row per key and second. One
    window searches within time buckets of about 18 hours, and another backfills events across
    buckets. Even for a hot key, a window sees at most one row per second of a bucket, or one row
    per bucket.
    """
    timeline = union_all(
        [
            probes.select(*keys, time_col, F.lit(True).alias("_asked")),
            events.select(
                *keys, time_col, F.struct(time_col, *detail_cols).alias("_event")
            ),
        ]
    ).withColumn("_span", F.shiftright(time_col, _SPAN_BITS))
    first_event = F.min("_event")

    key_window = Window.partitionBy(*keys).orderBy(F.desc("_span"))
    later_buckets_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        timeline.groupBy(*keys, "_span")
        .agg(first_event.alias("_event"))
        .select(
            *keys, "_span", first_event.over(later_buckets_window).alias("_after_span")
        )
    )
    bucket_window = Window.partitionBy(*keys, "_span").orderBy(F.desc(time_col))
    next_events = (
        timeline.groupBy(*keys, "_span", time_col)
        .agg(first_event.alias("_event"), F.bool_or("_asked").alias("_asked"))
        .join(buckets, [*keys, "_span"])
        .withColumn(
            "next_event", F.coalesce(first_event.over(bucket_window), "_after_span")
        )
        .where("_asked")
        .select(*keys, time_col, "next_event")
    )
    return lookup_join(probes, next_events, [*keys, time_col], "left")
