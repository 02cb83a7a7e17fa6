"""Partition vectors into overlapping, size-bounded shards that co-locate nearby vectors."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.frames import union_all
from ledgermill.operators.joins import lookup_join
from ledgermill.storage.scratch import as_table, save
from ledgermill.storage.shipping import ship_package

_MAX_CHILDREN = 256
_SAMPLES_PER_CHILD = 32
_LLOYD_STEPS = 5
# A shard with more than this fraction of its parent is a dense cluster that k-means can't split.
_SPLIT_PROGRESS_THRESHOLD = 0.8
_POINT_COLUMNS = ("id", "draw", "sketch")


def quantize_vector(vector: Column) -> Column:
    """Quantize a finite, non-zero vector's direction to int8, precise enough for routing."""
    max_abs = F.greatest(
        F.array_max(vector).cast("double"), -F.array_min(vector).cast("double")
    )
    scales = F.array_repeat(max_abs, F.size(vector))
    return F.zip_with(
        vector, scales, lambda x, scale: F.rint(x / scale * 127).cast("byte")
    )


def decode_sketches(sketches: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketches as unit vectors, with each one's maximum angular quantization error."""
    matrix = _as_matrix(sketches)
    norms = np.linalg.norm(matrix, axis=1)
    angle_error = np.arcsin(np.minimum(math.sqrt(matrix.shape[1]) / 2 / norms, 1))
    return matrix / norms[:, None], angle_error


def scaled_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert same-dimension vectors to float64, scaled by powers of two so no square overflows."""
    matrix = _as_matrix(vectors)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors and cast them to float32."""
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def fit_centroids(
    points: np.ndarray, max_centroids: int, min_distance: float
) -> np.ndarray:
    """Run spherical k-means, seeded with the first points that are ``min_distance`` apart.

    This gives a dense cluster of near duplicates a single centroid, so no boundary splits it.
    """
    seeds, is_far = [], np.ones(len(points), bool)
    while len(seeds) < max_centroids and is_far.any():
        seeds.append(is_far.argmax())
        is_far &= points @ points[seeds[-1]] < 1 - min_distance**2 / 2
        is_far[seeds[-1]] = False
    centroids = points[seeds]
    for _ in range(_LLOYD_STEPS):
        # A small weight on the previous centroid keeps an empty cluster in place.
        sums = centroids * 1e-3
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = normalize_vectors(sums)
    return centroids


@dataclass(frozen=True)
class ShardPlan:
    """Partitioning into shards of at most ``size`` vectors, for neighbour search within ``radius``.

    Oversized shards are split recursively with k-means. Each vector is assigned to its nearest
    centroid, and replicated to up to ``overlap - 1`` more if it is within ``radius`` of their
    boundary. A split fits at most 256 centroids on 32 to 64 samples each, then assigns all vectors.

    A dense cluster of near duplicates can't be split this way. Its vectors within ``core_angle`` of
    their centroid form a core, and are guaranteed to be within twice that angle of each other.
    """

    size: int
    radius: float
    overlap: int
    core_angle: float

    def assign(self, points: DataFrame) -> DataFrame:
        """Refine each point's ``shard``, returning one row per point and assigned shard.

        ``points`` has ``shard``, ``id``, ``draw`` (a hash) and ``sketch``. Shards that remain
        oversized are split into blocks. Each output row has its ``block``, which must be compared
        with the shard's first ``partners`` blocks, and the name of its ``core`` (usually null).
        """
        ship_package(points.sparkSession)
        defaults = {
            "parent_outer": F.lit(None).cast("long"),
            "is_central": F.lit(False),
        }
        members = points.withColumns(defaults)
        finished = []
        unsplittable = []
        n_outer = F.count_if(~F.col("is_central"))
        is_oversized = F.col("rows") > self.size
        has_shrunk = F.coalesce(
            n_outer <= _SPLIT_PROGRESS_THRESHOLD * F.max("parent_outer"), F.lit(True)
        )
        while True:
            shard_stats = save(
                members.groupBy("shard").agg(
                    F.count("*").alias("rows"),
                    n_outer.alias("outer"),
                    ((n_outer > self.size) & has_shrunk).alias("divide"),
                ),
                dividing=F.count_if("divide"),
                crowded=F.count_if(is_oversized & ~F.col("divide")),
            )
            with_stats = lookup_join(
                members.select("shard", "is_central", *_POINT_COLUMNS),
                shard_stats,
                "shard",
            )
            single_block = ("0L AS block", "1L AS partners", "string(NULL) AS core")
            finished.append(
                with_stats.where(~is_oversized).selectExpr(
                    "shard", *_POINT_COLUMNS, *single_block
                )
            )
            if shard_stats.measures["crowded"]:
                unsplittable.append(with_stats.where(is_oversized & ~F.col("divide")))
            if not shard_stats.measures["dividing"]:
                break
            members = as_table(self._divide(with_stats.where("divide")))
        if unsplittable:
            finished.append(self._cut_into_blocks(union_all(unsplittable)))
        return union_all(finished)

    def _cut_into_blocks(self, members: DataFrame) -> DataFrame:
        """Split oversized shards into blocks by hash.

        A shard's largest core fills its last blocks, which need not be compared with each other.
        """
        core_name = F.concat(F.min("shard"), F.lit("/core")).alias("core")
        cores = members.where("is_central").groupBy("id").agg(core_name)
        members = as_table(
            members.select("shard", "rows", *_POINT_COLUMNS).join(cores, "id", "left")
        )
        largest_cores = (
            members.groupBy("shard", "core")
            .agg(F.count("core").alias("rows"))
            .groupBy("shard")
            .agg(F.max(F.struct("rows", "core")).alias("largest"))
        )
        core_blocks = F.ceil(F.col("largest.rows") / self.size)
        outer_blocks = F.ceil((F.col("rows") - F.col("largest.rows")) / self.size)
        in_core = F.col("core") == F.col("largest.core")
        block = F.when(in_core, outer_blocks + F.pmod("draw", core_blocks)).otherwise(
            F.pmod("draw", outer_blocks)
        )
        n_partners = F.when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks)
        return lookup_join(members, largest_cores, "shard").select(
            "shard",
            *_POINT_COLUMNS,
            block.alias("block"),
            n_partners.alias("partners"),
            "core",
        )

    def _divide(self, members: DataFrame) -> DataFrame:
        target_children = F.ceil(2 * self.overlap * F.col("outer") / self.size)
        n_children = F.least(target_children, F.lit(_MAX_CHILDREN))
        # Hash each shard into sample-sized buckets, and use bucket 0 as the training sample.
        # Non-central vectors use fewer buckets, so that a dense core doesn't dominate the sample.
        n_buckets, n_outer_buckets = (
            F.ceil(F.col(count_col) / (_SAMPLES_PER_CHILD * n_children))
            for count_col in ("rows", "outer")
        )
        modulus = F.when(F.col("is_central"), n_buckets).otherwise(n_outer_buckets)
        bucket = F.pmod(F.xxhash64("shard", "draw"), modulus)
        members = members.withColumns(
            {"children": n_children, "lots": n_buckets, "lot": bucket}
        )
        centroids = (
            members.where("lot = 0")
            .select("shard", "children", "lots", "draw", "sketch")
            .groupBy("shard")
            .applyInArrow(
                lambda sample: self._fit(sample),
                "shard string, lots long, centers binary",
            )
            .withColumn(
                "lot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lots") - 1))
            )
        )
        return (
            members.select(
                "shard", "lot", F.col("outer").alias("parent_outer"), *_POINT_COLUMNS
            )
            .groupBy("shard", "lot")
            .cogroup(centroids.groupBy("shard", "lot"))
            .applyInArrow(
                lambda vectors, model: self._route(vectors, model),
                "shard string, parent_outer long, id long, draw long, sketch array<byte>, "
                "is_central boolean",
            )
        )

    def _fit(self, sample: pa.Table) -> pa.Table:
        points = normalize_vectors(scaled_vectors(sample.sort_by("draw")["sketch"]))
        centroids = fit_centroids(
            points, sample["children"][0].as_py(), 1.5 * self.radius
        )
        return sample.select(["shard", "lots"])[:1].append_column(
            "centers", [[centroids.tobytes()]]
        )

    def _route(self, bucket: pa.Table, model: pa.Table) -> pa.Table:
        routed = bucket.drop_columns("lot")
        if not len(bucket) or not len(model):
            return routed.append_column("is_central", [np.zeros(len(bucket), bool)])
        points, angle_error = decode_sketches(bucket["sketch"])
        centroids = np.frombuffer(model["centers"][0].as_py(), np.float32).astype(
            np.float64
        )
        centroids = centroids.reshape(-1, points.shape[1])
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        scores = points @ centroids.T
        nearest = np.argsort(-scores, axis=1, kind="stable")[:, : self.overlap]
        margins = scores.max(axis=1, keepdims=True) - np.take_along_axis(
            scores, nearest, axis=1
        )
        centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))[
            nearest, nearest[:, :1]
        ]
        rows, ranks = np.nonzero(margins <= self.radius * centroid_distances)
        children = nearest[rows, ranks]
        parent = bucket["shard"][0].as_py()
        max_angle = (
            np.arccos(np.clip(scores[rows, children], -1, 1)) + angle_error[rows]
        )
        return (
            routed.take(rows)
            .set_column(0, "shard", [[f"{parent}/{child}" for child in children]])
            .append_column("is_central", [max_angle < self.core_angle])
        )


def cosine_to_euclidean(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def _as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
