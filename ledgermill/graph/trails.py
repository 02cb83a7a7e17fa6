"""Temporal reachability along paths with non-decreasing edge times."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.graph.forest import build_jump_tables
from ledgermill.operators.asof import with_next_event
from ledgermill.operators.frames import union_all
from ledgermill.operators.joins import SkewedJoinSide, lookup_join
from ledgermill.storage.scratch import checkpoint, save, save_step

# Most traversals finish within this many steps. Longer ones justify the cost of path compression.
_SINGLE_HOP_STEPS = 8
# Each step saves its arrivals as a separate table. Compact them once there are this many.
_MAX_TABLES = 16


def traverse_temporal_paths(first_hops: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable vertex with its minimum ``hops`` and earliest ``reached_at``.

    Paths start with ``first_hops`` (``dst``, ``time``) and continue along ``edges`` (``src``,
    ``dst``, ``time``), which must be distinct and should be materialized, as every step reads them.
    Paths are never enumerated. Each step saves and expands only the arrivals that are
    Pareto-optimal in hops and time.

    Columns: ``id``, ``hops`` and ``reached_at``.
    """
    single_hop_edges = edges.selectExpr(
        "src", "dst", "time AS leaves", "time", "1 AS length"
    )
    edges_by_src = SkewedJoinSide(single_hop_edges, "src")
    initial_arrivals = first_hops.selectExpr(
        "dst", "1 AS hops", "time", "true AS is_new"
    )
    frontier = save(_prune_dominated_arrivals(initial_arrivals).drop("is_new"))
    visited = [frontier.frame]
    for step in count(1):
        if not frontier.rows:
            break
        if step == _SINGLE_HOP_STEPS:
            edges_by_src = SkewedJoinSide(
                _compress_relay_chains(first_hops, edges), "src"
            )
            frontier = save_step(union_all(visited))
            visited = [frontier.frame]
        elif len(visited) == _MAX_TABLES:
            visited = [save_step(union_all(visited)).frame]
        departures = frontier.select(
            F.col("dst").alias("src"), "hops", F.col("time").alias("since")
        )
        candidates = save(
            edges_by_src.join(departures)
            .where("leaves >= since")
            .groupBy("dst", F.expr("hops + length AS hops"))
            .agg(F.min("time").alias("time"), F.lit(True).alias("is_new"))
        )
        known_arrivals = lookup_join(
            union_all(visited), candidates.select("dst"), "dst", "left_semi"
        )
        arrivals = candidates.frame.union(
            known_arrivals.withColumn("is_new", F.lit(False))
        )
        frontier = save_step(
            _prune_dominated_arrivals(arrivals).where("is_new").drop("is_new")
        )
        visited.append(frontier.frame)
    return (
        union_all(visited)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.min("hops").alias("hops"), F.min("time").alias("reached_at"))
    )


def _prune_dominated_arrivals(arrivals: DataFrame) -> DataFrame:
    """Keep the earliest arrival per vertex and hop count, unless a shorter path is no later."""
    known_time = F.min(F.when(~F.col("is_new"), F.col("time")))
    fewer_hops_window = (
        Window.partitionBy("dst")
        .orderBy("hops")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        arrivals.groupBy("dst", "hops")
        .agg(
            F.min("time").alias("time"),
            (~known_time.eqNullSafe(F.min("time"))).alias("is_new"),
        )
        .withColumn("beaten", F.min("time").over(fewer_hops_window) <= F.col("time"))
        .where("beaten IS NOT TRUE")
        .drop("beaten")
    )


def _compress_relay_chains(first_hops: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace edges that leave a relay chain with shortcuts from its start, adding a ``length``.

    A relay is a vertex with a single sender, regardless of the number of payments. Money laundering
    chains can contain thousands of relays. The best predecessor of an edge out of a relay is the
    latest incoming edge at or before its time, so the edges form a forest. Pointer jumping then
    finds ``leaves``, the time each edge's path departs from the start of its chain. Relays that
    form a cycle are unreachable, and their edges are dropped.
    """
    relays = save(
        union_all([first_hops.select("dst"), edges])
        .groupBy(F.col("dst").alias("relay"))
        .agg(
            ((F.count("src") == F.count("*")) & (F.min("src") == F.max("src"))).alias(
                "single"
            )
        )
        .where("single")
    )
    edge = F.struct("src", "dst", "time")
    negated_time = (-F.col("time")).alias("before")
    out_edges = edges.select(
        edge.alias("id"), F.col("src").alias("relay"), negated_time
    )
    in_edges = edges.select(
        edge.alias("parent"), F.col("dst").alias("relay"), negated_time
    )
    relay_in_edges = lookup_join(in_edges, relays, "relay", "left_semi")
    chains = with_next_event(out_edges, relay_in_edges, ["relay"], "before", ["parent"])
    root_paths = build_jump_tables(chains.select("id", "next_event.parent"))[
        -1
    ].frame.where("arrived")
    shortcuts = root_paths.selectExpr(
        "target.src",
        "id.dst",
        "target.time AS leaves",
        "id.time",
        "int(distance + 1) AS length",
    )
    return checkpoint(shortcuts)
