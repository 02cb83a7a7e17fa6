"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.graph.edges import (
    add_reverse_edges,
    compose_mappings,
    pick_random_label,
    relabel_edges,
)
from ledgermill.operators.joins import SkewedJoinSide
from ledgermill.storage.scratch import MaterializedFrame, save, save_step


def connected_components(edges: MaterializedFrame) -> DataFrame:
    """Assign each vertex ``id`` a ``label`` identifying its connected component.

    Each iteration draws a new random ordering and merges vertices that share the same minimum
    vertex within two hops. The graph shrinks by a constant factor each time, so even a long chain
    takes O(log n) iterations. A hub's neighbours are only aggregated, never joined pairwise.
    """
    mappings = []
    for seed in count():
        symmetric_edges = add_reverse_edges(edges.frame).select("src", "dst")
        one_hop = (
            symmetric_edges.select(
                "src", F.explode(F.array("src", "dst")).alias("label")
            )
            .groupBy("src")
            .agg(pick_random_label(seed))
        )
        two_hop = SkewedJoinSide(symmetric_edges, "src").join_sized(
            one_hop, 2 * edges.size
        )
        mappings.append(
            save(two_hop.groupBy(F.col("dst").alias("id")).agg(pick_random_label(seed)))
        )
        edges = save_step(
            relabel_edges(edges.frame, mappings[-1])
            .where(F.col("src") != F.col("dst"))
            .select(
                F.least("src", "dst").alias("src"),
                F.greatest("src", "dst").alias("dst"),
            )
            .distinct()
        )
        if not edges.rows:
            break
    return compose_mappings(mappings)
