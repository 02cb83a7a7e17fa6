"""Forward as-of join with a tolerance on the amount.

Events are bucketed by key and amount band. A probe's tolerance range is wider than a band, so at
most one of its bounds falls inside any band. A set of events from one band therefore contains a
matching amount if and only if its minimum or maximum amount is within tolerance.

Buckets of up to 64 events are scanned directly. Larger buckets are sorted by time and indexed as a
tree with a fanout of 64, which each probe descends. The cost per probe is logarithmic in the
bucket size, and no candidates are missed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.numbers import WEI, quotient_digits
from ledgermill.operators.joins import SkewedJoinSide, lookup_join
from ledgermill.operators.numbering import add_row_index
from ledgermill.storage.scratch import checkpoint, save

_NODE_BITS = 6
_MAX_AMOUNT = Decimal(10**38 - 1)


@dataclass(frozen=True)
class MatchTolerance:
    """Match limits: a delay of ``max_delay`` seconds and a relative difference of ``1 / parts``."""

    max_delay: int
    parts: int

    def band(self, amount: Column) -> Column:
        return F.floor(F.ln(amount.cast("double")) / math.log1p(2 / self.parts))

    def bands_near(self, amount: Column) -> Column:
        # Pad the tolerance slightly so that floating-point error can't exclude a band.
        rel_tol = 1 / self.parts + 1e-9
        amount = amount.cast("double")
        return F.sequence(
            self.band(amount * (1 - rel_tol)), self.band(amount * (1 + rel_tol))
        )

    def bounds(self, amount: Column) -> dict[str, Column]:
        """Return the exact lower (``_least``) and upper (``_most``) amount bounds as sort keys."""
        # Decimal division is fast, but overflows beyond 32 digits.
        abs_tol = F.coalesce(
            F.floor(F.try_divide(amount, F.lit(self.parts))),
            quotient_digits(amount, self.parts, fraction=False).cast(WEI),
        )
        upper = F.coalesce(F.try_add(amount, abs_tol), F.lit(_MAX_AMOUNT))
        return {
            "_least": _amount_sort_key(amount - abs_tol),
            "_most": _amount_sort_key(upper),
        }


def find_first_near_match(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], tolerance: MatchTolerance
) -> DataFrame:
    """Find each probe's earliest event with the same key and a time and amount within tolerance.

    Both sides need the keys, a unique ``id``, a ``time`` and a positive ``amount``. Returns only
    matched probes, with ``match_time`` and ``match_id`` added. Ties are broken by the lowest id.
    """
    bucket_keys = [*keys, "_band"]
    amount = F.col("amount")
    root = F.lit(0).cast("bigint")
    bucketed_events = events.withColumns(
        {
            "_band": tolerance.band(amount),
            "_node": root,
            "amount": _amount_sort_key(amount),
        }
    )
    bucketed_probes = probes.withColumns(
        {
            **tolerance.bounds(amount),
            "_until": F.col("time") + tolerance.max_delay,
            "_node": root,
        }
    ).withColumn("_band", F.explode(tolerance.bands_near(amount)))

    bucket_sizes = bucketed_events.groupBy(*bucket_keys).count()
    large_buckets = save(
        bucket_sizes.where(F.col("count") > 2**_NODE_BITS), largest=F.max("count")
    )
    if large_buckets.rows:
        event_side = SkewedJoinSide(bucketed_events, bucket_keys)
        probe_side = SkewedJoinSide(bucketed_probes, bucket_keys)
        ranked_events = add_row_index(
            event_side.join(large_buckets, "left_semi"),
            [*bucket_keys, "time", "id"],
            "_rank",
        )
        height = (
            (large_buckets.measures["largest"] - 1).bit_length() - 1
        ) // _NODE_BITS
        leaf_probes = _descend_to_leaves(
            probe_side.join(large_buckets, "left_semi"),
            ranked_events,
            bucket_keys,
            height,
        )
        leaf_events = ranked_events.withColumn(
            "_node", F.shiftright("_rank", _NODE_BITS)
        ).drop("_rank")
        bucketed_events = event_side.join(large_buckets, "left_anti").unionByName(
            leaf_events
        )
        bucketed_probes = probe_side.join(large_buckets, "left_anti").unionByName(
            leaf_probes
        )

    time = F.col("time")
    leaf_entries = bucketed_events.select(
        *bucket_keys, "_node", _index_entry(time, F.col("id"), time, amount, amount)
    )
    first_match = F.min("_match")
    return (
        _match_index_entries(bucketed_probes, leaf_entries, bucket_keys)
        .groupBy(*probes.columns)
        .agg(
            first_match["first"].alias("match_time"),
            first_match["name"].alias("match_id"),
        )
    )


def _descend_to_leaves(
    probes: DataFrame, ranked_events: DataFrame, bucket_keys: Sequence[str], height: int
) -> DataFrame:
    """Route each probe from its bucket's root to the few leaves that may contain its match."""
    child = F.col("_child")
    for level in range(height, 0, -1):
        parent = (
            F.lit(0).cast("bigint")
            if level == height
            else F.shiftright(child, _NODE_BITS)
        )
        children = (
            ranked_events.groupBy(
                *bucket_keys, F.shiftright("_rank", _NODE_BITS * level).alias("_child")
            )
            .agg(
                _index_entry(
                    F.min("time"),
                    child,
                    F.max("time"),
                    F.min("amount"),
                    F.max("amount"),
                )
            )
            .withColumn("_node", parent)
        )
        matches = _match_index_entries(probes, children, bucket_keys)
        probes = checkpoint(
            matches.withColumn("_node", F.col("_match.name")).drop("_match")
        )
    return probes


def _amount_sort_key(amount: Column) -> Column:
    """Format an amount as a zero-padded string, which compares much faster than a wide decimal."""
    return F.lpad(amount.cast("string"), 38, "0")


def _index_entry(
    min_time: Column,
    entry_id: Column,
    max_time: Column,
    min_amount: Column,
    max_amount: Column,
) -> Column:
    """Build an entry with the time and amount ranges of a node or event. Entries sort by time."""
    fields = {
        "first": min_time,
        "name": entry_id,
        "last": max_time,
        "least": min_amount,
        "most": max_amount,
    }
    return F.struct(*(column.alias(name) for name, column in fields.items())).alias(
        "_entry"
    )


def _match_index_entries(
    probes: DataFrame, entries: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    """Join each probe to the first entry in its node that is within tolerance, as ``_match``.

    If that entry starts before the probe, its matching amount may come from an event that is too
    early. In that case, the next matching entry is returned as well.
    """
    node_keys = [*bucket_keys, "_node"]
    nodes = entries.groupBy(*node_keys).agg(
        F.sort_array(F.collect_list("_entry")).alias("_entries")
    )
    time = F.col("time")
    lower = F.col("_least")
    upper = F.col("_most")

    def is_within_tolerance(entry: Column) -> Column:
        overlaps_in_time = (entry["last"] >= time) & (entry["first"] <= F.col("_until"))
        return overlaps_in_time & (
            entry["least"].between(lower, upper) | entry["most"].between(lower, upper)
        )

    num_candidates = F.when(F.get("_near", 0)["first"] < time, 2).otherwise(1)
    return (
        lookup_join(probes, nodes, node_keys)
        .withColumn("_near", F.filter("_entries", is_within_tolerance))
        .select(
            *probes.columns,
            F.explode(F.slice("_near", 1, num_candidates)).alias("_match"),
        )
    )
