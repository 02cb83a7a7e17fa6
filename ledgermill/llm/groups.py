"""Group near duplicates without materializing all pairs within a group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.graph.components import connected_components
from ledgermill.operators.joins import lookup_join
from ledgermill.storage.scratch import save


def explode_tiles(block: Column, n_partners: Column) -> Column:
    """Explode a row into tiles pairing its ``block`` with its group's first ``n_partners`` blocks.

    A ``tile`` is a pair of blocks, ``low`` and ``high``, so any two rows of a group can be compared
    while no task receives more than two blocks. ``n_partners`` must be at least 1.
    """
    block_id = block.cast("int")

    def make_tile(partner_id: Column) -> Column:
        return F.struct(
            F.least(block_id, partner_id).alias("low"),
            F.greatest(block_id, partner_id).alias("high"),
        )

    partner_ids = F.sequence(F.lit(0), n_partners.cast("int") - 1)
    return F.explode(F.transform(partner_ids, make_tile)).alias("tile")


class UnionFind:
    """Union-find over one task's rows, which reduces any number of links to one per row."""

    def __init__(self, size: int) -> None:
        self._parent = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self._find(left), self._find(right)
            disjoint = left != right
            left, right = (
                np.maximum(left, right)[disjoint],
                np.minimum(left, right)[disjoint],
            )
            self._parent[left] = right

    def roots(self) -> np.ndarray:
        """Return each row's root, which is the lowest row index in its component."""
        return self._find(np.arange(len(self._parent)))

    def _find(self, rows: np.ndarray) -> np.ndarray:
        parent = self._parent
        while (parent[rows] != rows).any():
            parent[rows] = parent[parent[rows]]
            rows = parent[rows]
        return rows


def min_per_component(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the minimum ``first`` in the connected component of each linked ``id``.

    ``nodes`` has ``id`` and ``first``; ``links`` has ``src`` and ``dst``. The result has ``id`` and
    ``reached`` (the component minimum).
    """
    labels = connected_components(save(links.distinct()))
    members = save(nodes.select("id", "first").join(labels, "id")).frame
    component_mins = members.groupBy("label").agg(F.min("first").alias("reached"))
    return lookup_join(members, component_mins, "label").select("id", "reached")
