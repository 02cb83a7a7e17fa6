"""Find near-duplicate vectors by range search over a robust-pruned proximity graph.

1. Deduplicate identical vectors into points, and partition the points into overlapping shards.
2. Build a graph per shard, and merge each point's adjacency lists across its shards.
3. Search the merged graph for each point, restricted to each shard that the point belongs to.
4. Verify candidate pairs in double precision, counting each pair in its first common shard.
5. Compute ground truth by brute force until enough sampled points have links. If recall is too
   low, retry with more overlap and a wider beam.

The first three steps shuffle only sketches (int8-quantized vectors). Links in the core of a dense
cluster are counted in aggregate: it is so tight that the triangle inequality guarantees them all.
"""

from __future__ import annotations

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgermill.llm.cluster_shards import (
    ShardPlan,
    cosine_to_euclidean,
    decode_sketches,
    scaled_vectors,
    quantize_vector,
)
from ledgermill.llm.groups import UnionFind, min_per_component, explode_tiles
from ledgermill.llm.pruned_graph import paired_dot_products, range_search, robust_prune
from ledgermill.llm.workers import map_slices
from ledgermill.operators.frames import union_all
from ledgermill.operators.joins import lookup_join
from ledgermill.storage.scratch import as_table, save

log = logging.getLogger(__name__)

_BEAM_WIDTH = 12
_OVERLAP = 2
# The search runs in single precision, so it keeps candidates within this margin of the threshold.
_ROUNDING_TOLERANCE = 1e-4
# Each block of probes is sent to every task, so blocks stop doubling once they reach this size.
_PROBE_BYTES = 4 * 2**20
_PROBES_PER_PRODUCT = 128


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    min_recall: float = 0.95,
    shard_size: int = 1024,
    audit_size: int = 1000,
    audit_linked: int = 200,
) -> DataFrame:
    """Link and group vectors with the same ``label`` and a cosine of at least ``min_cosine``.

    Each input row (``vec_id``, ``embedding``, ``label``) produces one output row: ``vec_id``,
    ``n_links`` (the number of other rows linked to it), ``component_id`` (the minimum ``vec_id`` in
    its connected component), ``kept`` (whether that is its own id), ``recall`` and
    ``audited_links``. No link is below the threshold.

    The recall audit compares at least ``audit_size`` vectors with all others, and continues until
    ``audit_linked`` of them have links and are outside dense clusters, or no vectors remain. The
    rarer links are, the closer this gets to an all-pairs comparison. ``audited_links`` counts the
    links from audited vectors to non-identical ones. ``recall`` is the fraction of those found, or
    the fraction found outside dense clusters if that is lower. It is at least ``min_recall``, or
    null if there were no links to find.

    A vector is never linked if its label is null, or if it is null, empty, zero or has a null or
    non-finite component. Vectors of different dimensions are not linked. Duplicate rows link to
    each other, and a row with a null id is never kept. Other columns are ignored, and empty input
    produces empty output.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = F.isnotnull("label") & is_finite & F.exists(vector, lambda x: x != 0)
    # Use two hashes to avoid key collisions, even across billions of vectors.
    key = F.struct(
        *(F.xxhash64(F.lit(n), "label", vector).alias(f"hash{n}") for n in range(2))
    )
    shard = F.to_json(F.struct("label", F.size(vector).alias("length")))
    rows = embeddings.select(
        "vec_id",
        shard.alias("shard"),
        vector.alias("vector"),
        F.when(is_valid, key).alias("key"),
    )
    valid_rows = rows.where(F.isnotnull("key"))
    points = as_table(
        valid_rows.groupBy("key")
        .agg(
            F.first("shard").alias("shard"),
            F.first(quantize_vector(F.col("vector"))).alias("sketch"),
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
        )
        .withColumns(
            {"id": F.monotonically_increasing_id(), "draw": F.col("key.hash0")}
        )
    )
    audit = _RecallAudit(
        points, valid_rows, min_cosine, audit_size, audit_linked, shard_size
    )

    effort, core_angle = 1, math.acos(min_cosine) / 2
    while True:
        radius = effort * cosine_to_euclidean(min_cosine - _ROUNDING_TOLERANCE)
        plan = ShardPlan(shard_size, radius, effort * _OVERLAP, core_angle)
        matches = _find_links(
            points, valid_rows, plan.assign(points), min_cosine, effort * _BEAM_WIDTH
        )
        aggregates = F.sum("rows").alias("rows"), F.max("in_core").alias("in_core")
        link_counts = save(matches.groupBy("id").agg(*aggregates)).frame
        recall, audited_links = audit.measure(link_counts)
        log.info(
            "Recall of the search at effort %d: %s of %d links",
            effort,
            recall,
            audited_links,
        )
        if recall is None or recall >= min_recall:
            break
        if plan.radius > cosine_to_euclidean(-1) and effort * _BEAM_WIDTH > shard_size:
            raise RuntimeError(
                f"The graph search reaches a recall of only {recall:.3f}."
            )
        effort *= 2

    links = matches.where("id != root").select(
        F.col("id").alias("src"), F.col("root").alias("dst")
    )
    linked_points = (
        points.join(link_counts, "id", "left")
        .where((F.col("copies") > 1) | F.isnotnull("rows"))
        .join(min_per_component(points, links), "id", "left")
        .select(
            "key",
            (F.col("copies") - 1 + F.coalesce("rows", F.lit(0))).alias("n_links"),
            F.coalesce("reached", "first").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    return lookup_join(
        rows.select("vec_id", "key"), linked_points, "key", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
        F.lit(recall).cast("double").alias("recall"),
        F.lit(audited_links).cast("long").alias("audited_links"),
    )


def _find_links(
    points: DataFrame, rows: DataFrame, members: DataFrame, min_cosine: float, beam: int
) -> DataFrame:
    """Count linked ``rows`` and find a connected ``root`` per ``id`` and tile or core.

    ``in_core`` marks the results that come from a core.
    """
    candidates = as_table(_search(points, _build_graph(members), min_cosine, beam))
    candidate_points = points.select("id", "key", "copies").join(
        candidates.select("id"), "id", "left_semi"
    )
    verified = (
        candidates.join(_with_vectors(candidate_points, rows), "id")
        .groupBy("shard", "low", "high")
        .applyInArrow(
            lambda tile: _verify_tile(tile, min_cosine), "id long, rows long, root long"
        )
    )
    core_links = _link_cores(points, members).withColumn("in_core", F.lit(True))
    return save(verified.withColumn("in_core", F.lit(False)).union(core_links)).frame


def _with_vectors(points: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace each point's ``key`` with its full-precision ``vector``."""
    joined = lookup_join(rows.select("key", "vector"), points, "key")
    return joined.drop("key").dropDuplicates(["id"])


def _link_cores(points: DataFrame, members: DataFrame) -> DataFrame:
    core_members = members.where(F.isnotnull("core")).select("id", "core").distinct()
    core_members = save(core_members.join(points.select("id", "copies"), "id")).frame
    cores = core_members.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("id").alias("root")
    )
    joined = lookup_join(core_members, cores, "core")
    return joined.select("id", (F.col("rows") - F.col("copies")).alias("rows"), "root")


def _build_graph(members: DataFrame) -> DataFrame:
    """Return each ``id`` with its merged ``neighbours``, ``core`` and shard list (``places``)."""
    return (
        members.groupBy("shard", "block")
        .applyInArrow(
            _prune_block,
            "shard string, id long, block long, partners long, core string, neighbours array<long>",
        )
        .groupBy("id")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            ),
            F.array_sort(F.collect_list(F.struct("shard", "block", "partners"))).alias(
                "places"
            ),
            F.max("core").alias("core"),
        )
    )


def _prune_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("draw")
    neighbours = robust_prune(decode_sketches(block["sketch"])[0].astype(np.float32))
    offsets = np.append(0, (neighbours >= 0).sum(axis=1).cumsum()).astype(np.int32)
    adjacency_lists = pa.ListArray.from_arrays(
        offsets, block["id"].to_numpy()[neighbours[neighbours >= 0]]
    )
    return block.drop_columns(["draw", "sketch"]).append_column(
        "neighbours", adjacency_lists
    )


def _search(
    points: DataFrame, graph: DataFrame, min_cosine: float, beam: int
) -> DataFrame:
    """Find candidate pairs, returning one row per tile and ``id`` that has candidates.

    ``seat`` is the point's row index in the tile, and ``met`` is a bitmap of candidate indices.
    """
    # Treat a core as a shard that precedes all others.
    earlier_shards = F.array_compact(
        F.array_append(F.slice("places.shard", 1, "rank"), F.col("core"))
    )
    return (
        points.select("id", "draw", "sketch")
        .join(graph, "id")
        .select("*", F.posexplode("places").alias("rank", "place"))
        .where("place.partners > 0")
        .select(
            *("id", "draw", "sketch", "neighbours", "place.shard", "place.block"),
            earlier_shards.alias("earlier_shards"),
            explode_tiles(F.col("place.block"), F.col("place.partners")),
        )
        .groupBy("shard", "tile")
        .applyInArrow(
            lambda tile: _search_tile(tile, min_cosine, beam),
            "shard string, low int, high int, id long, seat long, met binary",
        )
    )


def _search_tile(tile: pa.Table, min_cosine: float, beam: int) -> pa.Table:
    """Search the graph of the tile's high block, using the low block's points as queries."""
    tile = tile.sort_by(
        [("block", "ascending"), ("draw", "ascending")]
    ).combine_chunks()
    block_pair = tile["tile"][0].as_py()
    block_ids = tile["block"].to_numpy()
    query_rows, target_rows = (
        np.flatnonzero(block_ids == block_pair[side]) for side in ("low", "high")
    )
    is_candidate = np.zeros((len(tile),) * 2, bool)
    if len(query_rows) and len(target_rows):
        sketches, angle_error = decode_sketches(tile["sketch"])
        threshold = (
            math.cos(min(math.acos(min_cosine) + 2 * angle_error.max(), math.pi))
            - _ROUNDING_TOLERANCE
        )
        points = sketches[target_rows].astype(np.float32)
        queries = (
            points
            if block_pair["low"] == block_pair["high"]
            else sketches[query_rows].astype(np.float32)
        )
        query_idx, point_idx = range_search(
            points, _adjacency_matrix(tile.take(target_rows)), queries, threshold, beam
        )
        is_candidate[query_rows[query_idx], target_rows[point_idx]] = True
        is_candidate = np.triu(
            is_candidate | is_candidate.T, 1
        ) & ~_shares_earlier_shard(tile)
    row_idx = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    bitmaps = pa.array(
        map(bytes, np.packbits(is_candidate[row_idx], axis=1)), pa.binary()
    )
    candidates = tile.select(["shard", "tile", "id"]).take(row_idx).flatten()
    return pa.table(
        [*candidates.columns, row_idx, bitmaps],
        ["shard", "low", "high", "id", "seat", "met"],
    )


def _verify_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Filter candidate pairs by exact cosine similarity, and aggregate them into link counts."""
    bitmaps = np.frombuffer(b"".join(tile["met"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    left, right = np.nonzero(np.unpackbits(bitmaps, axis=1)[:, tile["seat"].to_numpy()])
    vectors = scaled_vectors(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    cosine = paired_dot_products(vectors, left, vectors, right) / (
        norms[left] * norms[right]
    )
    left = left[cosine >= min_cosine]
    right = right[cosine >= min_cosine]
    union_find = UnionFind(len(tile))
    union_find.join(left, right)
    src = np.append(left, right)
    dst = np.append(right, left)
    link_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    roots = tile["id"].take(union_find.roots())
    return pa.table({"id": tile["id"], "rows": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _adjacency_matrix(block: pa.Table) -> np.ndarray:
    """Build the symmetric adjacency matrix of the merged graph, restricted to a block's points."""
    src = pc.list_parent_indices(block["neighbours"]).to_numpy()
    dst = (
        pc.index_in(pc.list_flatten(block["neighbours"]), block["id"])
        .fill_null(-1)
        .to_numpy()
    )
    adjacency = np.zeros((len(block),) * 2, bool)
    adjacency[src[dst >= 0], dst[dst >= 0]] = True
    return adjacency | adjacency.T


def _shares_earlier_shard(tile: pa.Table) -> np.ndarray:
    """Return a boolean mask of the tile's point pairs that also share an earlier shard."""
    shards = (
        pc.list_flatten(tile["earlier_shards"]).combine_chunks().dictionary_encode()
    )
    membership = np.zeros((len(tile), len(shards.dictionary)), np.float32)
    point_idx = pc.list_parent_indices(tile["earlier_shards"])
    membership[point_idx.to_numpy(), shards.indices.to_numpy()] = 1
    return membership @ membership.T > 0


class _RecallAudit:
    """Estimates recall from brute-force link counts, sampling blocks of points by ``draw``."""

    def __init__(
        self,
        points: DataFrame,
        rows: DataFrame,
        min_cosine: float,
        block_size: int,
        min_linked: int,
        dense_cluster_size: int,
    ) -> None:
        self._waiting = points.select("id", "key", "draw", "shard")
        self._rows, self._min_cosine = rows, min_cosine
        self._block_size = block_size
        self._min_linked = min_linked
        self._mass_size = dense_cluster_size
        self._counts: list[DataFrame] = []
        self._count_block()

    def measure(self, link_counts: DataFrame) -> tuple[float | None, int]:
        """Return the search recall (None if there are no links) and the number of audited links."""
        while True:
            stats = self._compare(link_counts)
            if stats.ordinary >= self._min_linked or self._waiting is None:
                return stats.recall, stats.links or 0
            self._count_block()

    def _compare(self, link_counts: DataFrame) -> Row:
        """Compute the lowest micro or macro recall, of all probes or those outside dense clusters."""
        found = F.coalesce("rows", F.lit(0))
        expected = F.col("exact")
        # Dense clusters have many easily found links, which would mask poor recall elsewhere.
        is_sparse = ~F.coalesce("in_core", F.lit(False)) & (expected < self._mass_size)

        def compute_recalls(condition: Column) -> list[Column]:
            hits = F.when(condition, found)
            links = F.when(condition, expected)
            return [F.sum(hits) / F.sum(links), F.avg(hits / links)]

        joined = union_all(self._counts).join(link_counts, "id", "left")
        return joined.agg(
            F.least(*compute_recalls(F.lit(True)), *compute_recalls(is_sparse)).alias(
                "recall"
            ),
            F.sum(expected).alias("links"),
            F.count_if(is_sparse).alias("ordinary"),
        ).first()

    def _count_block(self) -> None:
        block = self._waiting.orderBy("draw").limit(self._block_size)
        probes = _with_vectors(block, self._rows).toArrow()
        count_links = partial(
            _count_exact_links, probes=probes, min_cosine=self._min_cosine
        )
        all_vectors = self._rows.select(
            F.col("key.hash0").alias("draw"), "shard", "vector"
        )
        counts = map_slices(all_vectors, count_links, "id long, exact long")
        self._counts.append(
            save(counts.groupBy("id").agg(F.sum("exact").alias("exact"))).frame
        )
        if len(probes) < max(self._block_size, 1):
            self._waiting = None
            return
        self._waiting = self._waiting.where(
            F.col("draw") > pc.max(probes["draw"]).as_py()
        )
        if probes.nbytes < _PROBE_BYTES:
            self._block_size *= 2


def _count_exact_links(
    batch: pa.RecordBatch, probes: pa.Table, min_cosine: float
) -> pa.RecordBatch:
    probe_hashes = probes["draw"].to_numpy()
    counts = np.zeros(len(probes), np.int64)
    for shard in set(probes["shard"].to_pylist()) & set(
        batch["shard"].unique().to_pylist()
    ):
        probe_idx = pc.indices_nonzero(pc.equal(probes["shard"], shard)).to_numpy()
        targets = batch.filter(pc.equal(batch["shard"], shard))
        vectors = scaled_vectors(targets["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        target_hashes = targets["draw"].to_numpy()
        for chunk in np.array_split(
            probe_idx, math.ceil(len(probe_idx) / _PROBES_PER_PRODUCT)
        ):
            queries = scaled_vectors(probes["vector"].take(chunk))
            cosine = (
                queries @ vectors.T / np.outer(np.linalg.norm(queries, axis=1), norms)
            )
            counts[chunk] = (
                (cosine >= min_cosine) & (target_hashes != probe_hashes[chunk, None])
            ).sum(axis=1)
    return pa.record_batch({"id": probes["id"].to_numpy(), "exact": counts}).filter(
        counts > 0
    )
