"""Strongly connected components using simultaneous forward and backward label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.graph.edges import (
    add_reverse_edges,
    pick_random_label,
    with_endpoint_labels,
)
from ledgermill.operators.frames import union_all
from ledgermill.operators.joins import SkewedJoinSide, lookup_join
from ledgermill.storage.scratch import MaterializedFrame, save, save_step

# Stop trimming once a pass retains more than this fraction of the edges.
_TRIM_THRESHOLD = 0.7


def strongly_connected_components(edges: MaterializedFrame) -> DataFrame:
    """Assign vertices (``id``) a ``label`` identifying their strongly connected component.

    Every vertex on a cycle is labelled; others may be omitted or form singleton components.

    Each vertex finds its minimum ancestor and minimum descendant under a random ordering. If they
    are equal, it belongs to that vertex's component. Of the remaining edges, those whose endpoints
    have different labels cannot be on a cycle and are dropped, splitting the graph for the next
    pass.
    """
    components = [
        edges.frame.select(F.col("src").alias("id"), F.col("dst").alias("label")).limit(
            0
        )
    ]
    while (edges := _trim_sources_and_sinks(edges)).rows:
        labels = _propagate_reachability_labels(edges, seed=len(components))
        label = F.col("label")
        is_resolved = label["ancestor"] == label["descendant"]
        components.append(
            labels.frame.where(is_resolved).select(
                "id", label["ancestor"].alias("label")
            )
        )
        labelled = with_endpoint_labels(edges.frame, labels.where(~is_resolved))
        edges = save_step(labelled.where("src_label = dst_label").select("src", "dst"))
    return union_all(components)


def _trim_sources_and_sinks(edges: MaterializedFrame) -> MaterializedFrame:
    """Drop the edges of vertices with zero in-degree or zero out-degree."""
    while edges.rows:
        internal_vertices = (
            add_reverse_edges(edges.frame)
            .groupBy(F.col("src").alias("id"))
            .agg((F.min("reversed") < F.max("reversed")).alias("label"))
            .where("label")
        )
        prev_edge_count = edges.rows
        edges = save_step(
            with_endpoint_labels(edges.frame, save(internal_vertices)).select(
                "src", "dst"
            )
        )
        if edges.rows > _TRIM_THRESHOLD * prev_edge_count:
            break
    return edges


def _propagate_reachability_labels(
    edges: MaterializedFrame, seed: int
) -> MaterializedFrame:
    """Return a ``label`` struct with the minimum ``ancestor`` and ``descendant`` of each ``id``.

    Minimums use the random ordering given by ``seed`` and include the vertex itself. Labels
    propagate along edges and by pointer jumping, so a long cycle converges in O(log n) iterations.
    """
    join_keys = ["reversed", "src"]
    symmetric_edges = add_reverse_edges(edges.frame)
    edge_side = SkewedJoinSide(symmetric_edges, join_keys)
    vertices = symmetric_edges.select(
        "reversed", F.explode(F.array("src", "dst")).alias("src")
    ).distinct()
    state = save(vertices.withColumn("label", F.col("src")))
    while True:
        labels = state.select(*join_keys, "label")
        current = labels.frame.withColumnRenamed("src", "dst")
        jumps = lookup_join(
            current.withColumnRenamed("label", "src"), labels, join_keys
        )
        candidates = union_all(
            [current.withColumn("old", F.col("label")), jumps, edge_side.join(labels)]
        )
        state = save_step(
            candidates.groupBy("reversed", F.col("dst").alias("src")).agg(
                pick_random_label(seed), F.max("old").alias("old")
            ),
            changed=F.count_if(F.col("label") != F.col("old")),
        )
        if not state.measures["changed"]:
            break

    def get_label(direction: int) -> Column:
        return F.max(F.when(F.col("reversed") == direction, F.col("label")))

    label_pair = F.struct(
        get_label(0).alias("ancestor"), get_label(1).alias("descendant")
    )
    return save(
        state.frame.groupBy(F.col("src").alias("id")).agg(label_pair.alias("label"))
    )
