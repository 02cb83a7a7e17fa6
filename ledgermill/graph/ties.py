"""Aggregation of edge weights from each vertex to its neighbouring communities.

Each Louvain sweep visits every edge. As individual rows, edges would be joined, sorted and shuffled
several times per sweep, so they are packed into blocks of bounded size for Spark to group. Vertices
are partitioned into blocks by id. A hub is also spread over the subsequent blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.graph.packed import (
    PACKED_SCHEMA,
    RecordType,
    find_indices,
    run_starts,
    sum_by_pair,
    xxhash64,
)
from ledgermill.operators.joins import find_hot_keys
from ledgermill.settings import HOT_KEY_ROWS
from ledgermill.storage.scratch import MaterializedFrame, checkpoint
from ledgermill.storage.shipping import ship_package

# Packed records are cheap, so a block holds this many times the rows of a hot-key shard.
_SHARDS_PER_BLOCK = 2

_EDGE_RECORD = RecordType("tie", src="<i8", dst="<i8", weight="<f8", src_spread="<i8")
_MEMBER_RECORD = RecordType(
    "member",
    id="<i8",
    strength="<f8",
    label="<i8",
    best="<i8",
    spread="<i4",
    is_upward="<i4",
)
_VOLUME_RECORD = RecordType("volume", label="<i8", block="<i8", volume="<f8")
# A candidate community for a vertex, with the weight of the vertex's edges to that community.
_CANDIDATE_RECORD = RecordType(
    "option", id="<i8", label="<i8", volume="<f8", weight="<f8"
)


class BlockedGraph:
    """An undirected graph partitioned into blocks.

    ``arcs`` has ``src``, ``dst`` and ``weight``, in both directions and without self-loops.
    ``vertices`` must have a ``total`` measure, the sum of all vertex strengths.
    """

    def __init__(self, arcs: MaterializedFrame, vertices: MaterializedFrame) -> None:
        spark = arcs.frame.sparkSession
        ship_package(spark)
        block_size = _SHARDS_PER_BLOCK * HOT_KEY_ROWS.of(spark)
        self._total = vertices.measures["total"]
        self._blocks = 1 + (arcs.rows + vertices.rows) // block_size
        hubs = (
            find_hot_keys(arcs.frame, ["src"], block_size)
            if vertices.rows > block_size
            else None
        )
        self._hubs = hubs.frame if hubs and hubs.rows else None
        edges = self._with_spread(self._with_spread(arcs.frame, "src"), "dst")
        salted_key = F.col("dst") + F.pmod(F.xxhash64("src"), "dst_spread")
        edges = edges.select(
            self._block(salted_key), "src", "dst", "weight", "src_spread"
        )
        self._packed = checkpoint(_apply_per_block(edges, _pack_rows, _EDGE_RECORD))

    def place(self, members: DataFrame) -> DataFrame:
        """Pack the vertices (``id``, ``strength``, ``label``) into blocks, one row per block."""
        block = self._block(F.col("id"))
        best = F.col("label").alias("best")
        members = self._with_spread(members, "id").withColumnRenamed(
            "id_spread", "spread"
        )
        return _apply_per_block(
            members.select(block, "*", best), _pack_rows, _MEMBER_RECORD
        )

    def sweep(self, member_blocks: DataFrame, turn: int, share: float) -> DataFrame:
        """Move a sample of vertices to their best community, then recompute the best for each.

        ``share`` is the sampling fraction. Vertices move only to larger communities when ``turn``
        is even, and only to smaller ones when it is odd. Each block reports its vertices' total
        ``own_gain`` in their current communities and the total ``extra_gain`` from moving.
        """
        candidates = self._options(member_blocks, turn, share)
        if self._hubs is not None:
            candidates = _apply_per_block(
                candidates, _shortlist_candidates, self._total, self._blocks
            )
        schema = f"{PACKED_SCHEMA}, own_gain double, extra_gain double"
        return _apply_per_block(
            candidates, _select_best_communities, self._total, schema=schema
        )

    def between_communities(self, member_blocks: DataFrame) -> DataFrame:
        """Replace arc endpoints with their community labels and sum weights within each block."""
        candidates = self._options(member_blocks, turn=0, share=0.0)
        return _apply_per_block(
            candidates, _contract_edges, schema="src bigint, dst bigint, weight double"
        )

    def _options(self, member_blocks: DataFrame, turn: int, share: float) -> DataFrame:
        blocks = self._blocks

        def apply_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _iter_single_row_batches(batches):
                members = _MEMBER_RECORD.unpack(row)
                is_sampled = (
                    xxhash64(members["id"], row["seed"][0].as_py()) % 2**32
                    < share * 2**32
                )
                should_move = is_sampled & (members["is_upward"] == (turn % 2 == 0))
                members["label"][should_move] = members["best"][should_move]
                yield from _replicate_members(members, blocks).to_batches()

        moved = member_blocks.withColumn("seed", F.xxhash64(F.lit(turn))).mapInArrow(
            apply_moves, PACKED_SCHEMA
        )
        return _apply_per_block(
            _apply_per_block(moved, _sum_volumes).union(self._packed),
            _emit_candidates,
            blocks,
        )

    def _with_spread(self, df: DataFrame, vertex_col: str) -> DataFrame:
        """Add ``<vertex_col>_spread``, the number of blocks the vertex's edges are split across."""
        spread_col = f"{vertex_col}_spread"
        if self._hubs is None:
            return df.withColumn(spread_col, F.lit(1))
        hubs = F.broadcast(self._hubs.toDF(vertex_col, spread_col))
        return df.join(hubs, vertex_col, "left").fillna({spread_col: 1})

    def _block(self, key: Column) -> Column:
        return F.pmod(key.cast("bigint"), F.lit(self._blocks)).alias("block")


def list_members(member_blocks: DataFrame) -> DataFrame:
    """Unpack the blocks into one row per vertex, with ``id``, ``strength`` and ``label``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in map(_MEMBER_RECORD.unpack, _iter_single_row_batches(batches)):
            yield pa.record_batch(
                {name: members[name] for name in ("id", "strength", "label")}
            )

    return member_blocks.mapInArrow(unpack, "id bigint, strength double, label bigint")


def _apply_per_block(
    df: DataFrame,
    func: Callable[..., pa.Table],
    *args: object,
    schema: str = PACKED_SCHEMA,
) -> DataFrame:
    return df.groupBy("block").applyInArrow(lambda rows: func(rows, *args), schema)


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _pack_rows(rows: pa.Table, kind: RecordType) -> pa.Table:
    columns = {name: rows[name].to_numpy() for name in rows.column_names}
    block_ids = columns.pop("block")
    return kind.pack(kind.of(**columns), block_ids)


def _replicate_members(members: np.ndarray, blocks: int) -> pa.Table:
    """Replicate members to all their blocks and route partial volumes to each label's block."""
    replicas = members.repeat(members["spread"])
    offset = np.arange(len(replicas)) - run_starts(replicas["id"]).repeat(
        members["spread"]
    )
    block_ids = (replicas["id"] + offset) % blocks
    primary_strength = np.where(offset == 0, replicas["strength"], 0)
    volumes = _VOLUME_RECORD.of(
        label=replicas["label"], block=block_ids, volume=primary_strength
    )
    volumes = sum_by_pair(volumes, "label", "block", "volume")
    tables = [
        _MEMBER_RECORD.pack(replicas, block_ids),
        _VOLUME_RECORD.pack(volumes, volumes["label"] % blocks),
    ]
    return pa.concat_tables(tables)


def _sum_volumes(packed: pa.Table) -> pa.Table:
    """Sum each community's volume and route the total to every block that has a member of it."""
    volumes = sum_by_pair(_VOLUME_RECORD.unpack(packed), "label", "block", "volume")
    _, community_idx = np.unique(volumes["label"], return_inverse=True)
    volumes["volume"] = np.bincount(community_idx, volumes["volume"])[community_idx]
    return pa.concat_tables(
        [_MEMBER_RECORD.rows(packed), _VOLUME_RECORD.pack(volumes, volumes["block"])]
    )


def _emit_candidates(packed: pa.Table, blocks: int) -> pa.Table:
    """Emit each member's community as a candidate for the member itself and its neighbours."""
    members, volumes, edges = (
        kind.unpack(packed) for kind in (_MEMBER_RECORD, _VOLUME_RECORD, _EDGE_RECORD)
    )
    volume = volumes["volume"][find_indices(members["label"], volumes["label"])]
    member_idx = np.append(
        find_indices(edges["dst"], members["id"]), np.arange(len(members))
    )
    candidates = _CANDIDATE_RECORD.of(
        id=np.append(edges["src"], members["id"]),
        label=members["label"][member_idx],
        volume=volume[member_idx],
        weight=np.append(edges["weight"], np.zeros(len(members))),
    )
    # Salt a hub's candidates by label, so its edges to one community are still summed in one block.
    offset = xxhash64(members["label"])[member_idx[: len(edges)]] % edges["src_spread"]
    target_blocks = np.full(len(candidates), packed["block"][0].as_py())
    target_blocks[: len(edges)] = (edges["src"] + offset) % blocks
    return pa.concat_tables(
        [_MEMBER_RECORD.rows(packed), _CANDIDATE_RECORD.pack(candidates, target_blocks)]
    )


class _CandidateScores:
    """A block's candidate communities (``options``) and the modularity ``gain`` of each.

    ``own`` and ``best`` hold the indices of each member's current and best candidates.
    """

    def __init__(self, packed: pa.Table, total: float) -> None:
        self.options = candidates = sum_by_pair(
            _CANDIDATE_RECORD.unpack(packed), "id", "label", "weight"
        )
        group_starts = run_starts(candidates["id"])
        members = _MEMBER_RECORD.unpack(packed)
        self.members = members = members.take(
            find_indices(candidates["id"][group_starts], members["id"])
        )
        member_idx = np.arange(len(group_starts)).repeat(
            np.diff(group_starts, append=len(candidates))
        )
        is_current = candidates["label"] == members["label"][member_idx]
        strength = members["strength"][member_idx]
        self.gain = (
            candidates["weight"]
            - strength * (candidates["volume"] - is_current * strength) / total
        )
        self.rank = xxhash64(candidates["label"])
        self.own = np.flatnonzero(is_current)
        self.best = np.arange(len(candidates))
        for criterion in (self.gain, is_current, candidates["volume"], self.rank):
            values = criterion[self.best]
            group_idx = member_idx[self.best]
            self.best = self.best[
                values == np.maximum.reduceat(values, run_starts(group_idx))[group_idx]
            ]


def _shortlist_candidates(packed: pa.Table, total: float, blocks: int) -> pa.Table:
    """Route the current and best candidates from each of a vertex's blocks to its primary block."""
    scores = _CandidateScores(packed, total)
    shortlist = scores.options.take(
        np.append(scores.own, scores.best[scores.best != scores.own])
    )
    primaries = scores.members.compress(
        scores.members["id"] % blocks == packed["block"][0].as_py()
    )
    tables = [
        _MEMBER_RECORD.pack(primaries, primaries["id"] % blocks),
        _CANDIDATE_RECORD.pack(shortlist, shortlist["id"] % blocks),
    ]
    return pa.concat_tables(tables)


def _select_best_communities(packed: pa.Table, total: float) -> pa.Table:
    """Record each member's best community and sum the modularity gains for the block."""
    scores = _CandidateScores(packed, total)
    members = scores.members
    current = scores.own
    best = scores.best
    volume_delta = scores.options["volume"][best] - scores.options["volume"][current]
    members["best"] = scores.options["label"][best]
    members["is_upward"] = np.where(
        volume_delta == 0, scores.rank[best] > scores.rank[current], volume_delta > 0
    )
    return (
        _MEMBER_RECORD.pack(members, np.full(len(members), packed["block"][0].as_py()))
        .append_column("own_gain", [[scores.gain[current].sum()]])
        .append_column(
            "extra_gain", [[(scores.gain[best] - scores.gain[current]).sum()]]
        )
    )


def _contract_edges(packed: pa.Table) -> pa.Table:
    members = _MEMBER_RECORD.unpack(packed)
    candidates = _CANDIDATE_RECORD.unpack(packed)
    candidates["id"] = members["label"][find_indices(candidates["id"], members["id"])]
    arcs = sum_by_pair(candidates, "id", "label", "weight")
    return pa.table({"src": arcs["id"], "dst": arcs["label"], "weight": arcs["weight"]})
