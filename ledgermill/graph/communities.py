"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008).

Plain label propagation would let a few exchanges pull every address into one community.
Modularity discounts the edge weight expected from a vertex's weighted degree alone.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.graph.edges import add_reverse_edges, compose_mappings
from ledgermill.graph.ties import BlockedGraph, list_members
from ledgermill.storage.scratch import MaterializedFrame, save, save_step

# A level has converged when the total modularity gain of all best moves is below this value.
_TOLERANCE = 1e-3
# Coarsen the graph once a level's potential gain falls below this fraction of its initial value.
# The remaining gain is reached faster on coarser levels, or otherwise on the next pass.
_COARSENING_THRESHOLD = 0.05


def find_communities(edges: MaterializedFrame) -> DataFrame:
    """Assign a community ``label`` to each vertex ``id``, using the edges' ``weight`` column.

    At each level, vertices move to the neighbouring community with the highest modularity gain.
    Each community is then contracted into one vertex of the next level. After the last level, the
    original vertices may move again to refine earlier assignments. Passes repeat until both
    vertex and community moves converge. Edge direction is ignored.
    """
    if not edges.rows:
        return edges.frame.selectExpr("src AS id", "src AS label")
    base_level = _GraphLevel(add_reverse_edges(edges.frame))
    members = base_level.alone()
    while (improved := base_level.improve(members)) is not None:
        level, mappings = base_level, []
        while improved is not None:
            mappings.append(save_step(list_members(improved)))
            level = _GraphLevel(
                level.ties.between_communities(improved), mappings[-1].frame
            )
            improved = level.improve(level.alone())
        members = save_step(
            base_level.vertices.frame.join(compose_mappings(mappings), "id")
        ).frame
    return members.select("id", "label")


class _GraphLevel:
    """One level of the Louvain hierarchy: an undirected graph with edges in both directions.

    Above the first level, a vertex's strength (weighted degree) is the total strength of the
    ``members`` whose ``label`` matches its id.
    """

    def __init__(self, edges: DataFrame, members: DataFrame | None = None) -> None:
        edge_weights = save_step(
            edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        if members is None:
            members = edge_weights.frame.selectExpr(
                "src AS label", "weight AS strength"
            )
        strength = F.sum("strength").cast("double").alias("strength")
        vertices = members.groupBy(F.col("label").alias("id")).agg(strength)
        self.vertices = save(vertices, total=F.sum("strength"))
        self.ties = BlockedGraph(
            edge_weights.where(F.col("src") != F.col("dst")), self.vertices
        )

    def alone(self) -> DataFrame:
        return self.vertices.frame.withColumn("label", F.col("id"))

    def improve(self, members: DataFrame) -> DataFrame | None:
        """Run the local moving phase on ``members`` (``id``, ``strength``, ``label``).

        Vertices move in parallel. To prevent swaps, sweeps alternate between moves to larger and
        to smaller communities. If moves still conflict, they are rolled back and fewer vertices
        move, so modularity never decreases.

        Return the improved assignments packed in blocks, or None if already converged.
        """
        total_strength = self.vertices.measures["total"]
        assignments = self.ties.place(members)
        best = None
        move_fraction = 1.0
        for sweep in count():
            # Up to a constant, modularity is the sum of each vertex's gain in its own community.
            candidate = save(
                self.ties.sweep(assignments, sweep - 1, move_fraction),
                modularity=F.round(F.sum("own_gain") / total_strength, 9),
                headroom=2 * F.sum("extra_gain") / total_strength,
            )
            if best is None:
                min_gain = max(
                    _TOLERANCE, _COARSENING_THRESHOLD * candidate.measures["headroom"]
                )
            modularity = candidate.measures["modularity"]
            if best is None or modularity > best.measures["modularity"]:
                best = candidate
            elif modularity < best.measures["modularity"]:
                move_fraction /= 2
            else:
                move_fraction = min(2 * move_fraction, 0.5)
            if best.measures["headroom"] < min_gain:
                return best.frame if sweep else None
            assignments = best.frame
