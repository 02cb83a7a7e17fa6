"""Edge list utilities and vertex id assignment."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.joins import SkewedJoinSide, lookup_join
from ledgermill.operators.numbering import add_row_index
from ledgermill.storage.scratch import MaterializedFrame, checkpoint, save


@dataclass(frozen=True)
class Graph:
    """A directed graph with bigint vertex ids, which are far cheaper to shuffle than names.

    ``vertices`` has ``id``, ``name``, ``in_degree`` and ``out_degree``. ``edges`` has ``src``,
    ``dst`` and any additional input columns.
    """

    vertices: MaterializedFrame
    edges: MaterializedFrame

    @classmethod
    def from_pairs(cls, pairs: DataFrame, stable_ids: bool = False) -> Graph:
        """Build a graph from distinct pairs of names in ``src`` and ``dst``.

        With ``stable_ids``, ids are assigned in name order regardless of partitioning, at the
        cost of a sort. This is required for algorithms that break ties by id.
        """
        pairs = checkpoint(pairs)
        endpoints = pairs.select(
            F.posexplode(F.array("src", "dst")).alias("is_dst", "name")
        )
        degrees = endpoints.groupBy("name").agg(
            F.count_if(F.col("is_dst") == 1).alias("in_degree"),
            F.count_if(F.col("is_dst") == 0).alias("out_degree"),
        )
        if stable_ids:
            vertices = save(add_row_index(degrees, ["name"], "id"))
        else:
            vertices = save(degrees.withColumn("id", F.monotonically_increasing_id()))
        name_to_id = vertices.select(
            F.col("name").alias("id"), F.col("id").alias("label")
        )
        return cls(vertices, save(relabel_edges(pairs, name_to_id)))

    def name_groups(self, labels: DataFrame, **aggregates: Column) -> DataFrame:
        """Add vertex names and per-group aggregates to rows of ``id`` and ``label``.

        Each row gets its vertex ``name``, the smallest name in its group as ``group``, the
        ``group_size`` and the given ``aggregates``.
        """
        members = checkpoint(
            labels.join(self.vertices.frame.select("id", "name"), "id")
        )
        groups = members.groupBy("label").agg(
            F.min("name").alias("group"),
            F.count("*").alias("group_size"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        return lookup_join(members, groups, "label")


def with_endpoint_labels(edges: DataFrame, labels: MaterializedFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label``, dropping edges with an unlabelled endpoint."""
    labelled = edges
    for endpoint in ("src", "dst"):
        lookup = labels.select(
            F.col("id").alias(endpoint), F.col("label").alias(f"{endpoint}_label")
        )
        labelled = lookup_join(labelled, lookup, endpoint, counted_on=edges)
    return labelled


def relabel_edges(edges: DataFrame, labels: MaterializedFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    labelled = with_endpoint_labels(edges, labels).drop("src", "dst")
    return labelled.withColumnsRenamed({"src_label": "src", "dst_label": "dst"})


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with a ``reversed`` flag (0 or 1)."""
    reverse_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    exploded = F.posexplode(F.array(F.struct("src", "dst"), reverse_edge)).alias(
        "reversed", "_arc"
    )
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(exploded, *other_columns).select(
        "_arc.*", "reversed", *other_columns
    )


def pick_random_label(seed: int) -> Column:
    """Select a group's minimum ``label`` under the random ordering given by ``seed``.

    Without randomisation, labels that increase along a path would propagate one hop per iteration.
    """
    return F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label")


def compose_mappings(mappings: Sequence[MaterializedFrame]) -> DataFrame:
    """Compose ``id`` to ``label`` mappings in order, stopping at the first unmapped label."""
    composed = mappings[-1].frame.select("id", "label")
    size = mappings[-1].size
    for mapping in reversed(mappings[:-1]):
        next_mapping = composed.select(
            F.col("id").alias("label"), F.col("label").alias("_onward")
        )
        joined = SkewedJoinSide(mapping.frame, "label").join_sized(
            next_mapping, size, "left"
        )
        composed = joined.select("id", F.coalesce("_onward", "label").alias("label"))
        size = mapping.size
    return composed
