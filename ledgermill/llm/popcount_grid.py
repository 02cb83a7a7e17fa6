"""Exact Hamming range join of 64-bit fingerprints using per-segment popcounts.

Each fingerprint is embedded as a point with one coordinate per segment: that segment's popcount.
Flipping a bit changes one coordinate by one, so the Manhattan distance between points is a lower
bound on the Hamming distance. Segments are two bits wide. Wider segments loosen the bound so much
that a constant fraction of all pairs become candidates: 0.5% at eight bits.

A single grid over all 32 axes would have hundreds of thousands of cells in range of each point.
The join instead uses several coarser grids, each with unit cells along a subset of the axes. Points
within distance r differ on at most r axes, and for any r axes there is a grid that ignores them.
Such points therefore share a cell in some grid, so neighbouring cells never need to be probed.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.groups import UnionFind, explode_tiles
from ledgermill.llm.workers import map_slices
from ledgermill.operators.joins import lookup_join
from ledgermill.settings import HOT_KEY_ROWS
from ledgermill.storage.scratch import MaterializedFrame

NUM_AXES = 32
_LOW_BITS_MASK = 0x5555_5555_5555_5555
# Probability that two random segments have the same popcount.
_EQUAL_POPCOUNT_PROBABILITY = 3 / 8
# Shuffling one row costs about as much as this many distance computations.
_DISTANCES_PER_ROW = 100
_BLOCK_POINTS = 2048
_SAMPLES_PER_BLOCK = 64


def segment_counts(fingerprint: Column) -> Column:
    """Embed a fingerprint by replacing each two-bit segment with its unary popcount (00, 01 or 11).

    With unary encoding, the Manhattan distance between two points is the number of differing bits.
    """
    low_bits = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high_bits = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return low_bits.bitwiseOR(high_bits).bitwiseOR(
        F.shiftleft(low_bits.bitwiseAND(high_bits), 1)
    )


def plan_grids(num_points: int, radius: int) -> list[int]:
    """Return the cheapest set of grids that finds every pair, as signed bit masks of their axes.

    Axes are assigned round-robin to bands, with one grid for each way to omit ``radius`` bands.
    More bands mean more grids but fewer points per cell. The band count doesn't affect the result.
    """

    def estimate_cost(band_count: int) -> float:
        points_per_cell = num_points * _EQUAL_POPCOUNT_PROBABILITY ** (
            NUM_AXES * (band_count - radius) / band_count
        )
        return math.comb(band_count, radius) * (
            _DISTANCES_PER_ROW + points_per_cell / 2
        )

    num_bands = min(range(radius + 1, NUM_AXES + 1), key=estimate_cost)
    band_masks = [
        sum(3 << 2 * axis for axis in range(band, NUM_AXES, num_bands))
        for band in range(num_bands)
    ]
    grid_masks = (
        sum(subset) for subset in combinations(band_masks, num_bands - radius)
    )
    return [mask - 2**64 if mask >= 2**63 else mask for mask in grid_masks]


def link_fingerprints(fingerprints: MaterializedFrame, radius: int) -> DataFrame:
    """Return edges (``src``, ``dst``) spanning the connected components of matching fingerprints.

    Fingerprints are distinct bigints in ``id``, and match if they differ in at most ``radius``
    bits. Each tile emits at most one edge per point, regardless of how many of its pairs match.
    """
    if not 0 <= radius < NUM_AXES:
        raise ValueError(f"The bit distance must be from 0 to {NUM_AXES - 1}.")
    masks_sql = ", ".join(f"{mask}L" for mask in plan_grids(fingerprints.rows, radius))

    def assign_cells(df: DataFrame) -> DataFrame:
        exploded_df = df.select(
            "id", F.posexplode(F.expr(f"array({masks_sql})")).alias("grid", "mask")
        )
        cell = segment_counts(F.col("id")).bitwiseAND(F.col("mask"))
        return exploded_df.select("id", "grid", cell.alias("cell"))

    # Sampling only determines how many blocks each cell is split into. All points are joined.
    points_df = fingerprints.frame.select("id")
    block_size = min(_BLOCK_POINTS, HOT_KEY_ROWS.of(points_df.sparkSession))
    sample_fraction = min(1.0, _SAMPLES_PER_BLOCK / block_size)
    hot_cells_df = (
        assign_cells(points_df.sample(sample_fraction, seed=0))
        .groupBy("grid", "cell")
        .agg(F.ceil(F.count("*") / (sample_fraction * block_size)).alias("blocks"))
        .where("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    tiles_df = (
        lookup_join(assign_cells(points_df), hot_cells_df, ["grid", "cell"], "left")
        .select(
            "grid",
            "cell",
            "id",
            explode_tiles(F.pmod(F.xxhash64("id"), num_blocks), num_blocks),
        )
        .groupBy("grid", "cell", "tile")
        .agg(F.collect_list("id").alias("fingerprints"))
        .where(F.size("fingerprints") > 1)
        .select(
            "fingerprints", F.transform("fingerprints", segment_counts).alias("points")
        )
    )
    return map_slices(
        tiles_df, partial(_link_in_tiles, radius=radius), "src long, dst long"
    )


def _link_in_tiles(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Filter each tile's pairs by the lower bound, then verify them by exact Hamming distance."""
    fingerprints = batch["fingerprints"].flatten().to_numpy()
    points = batch["points"].flatten().to_numpy()
    tile_sizes = batch["points"].value_lengths().to_numpy()
    tile_end = np.repeat(tile_sizes.cumsum(), tile_sizes)

    def filter_by_radius(
        values: np.ndarray, rows: np.ndarray, offset: int
    ) -> np.ndarray:
        diff_bits = (values[rows] ^ values[offset:][rows]).view(np.uint64)
        return rows[np.bitwise_count(diff_bits) <= radius]

    union_find, rows = UnionFind(len(points)), np.arange(len(points))
    for offset in range(1, tile_sizes.max()):
        rows = rows[rows + offset < tile_end[rows]]
        matched_rows = filter_by_radius(
            fingerprints, filter_by_radius(points, rows, offset), offset
        )
        union_find.join(matched_rows, matched_rows + offset)
    root_fingerprints = fingerprints[union_find.roots()]
    is_non_root = root_fingerprints != fingerprints
    return pa.record_batch(
        {"src": fingerprints[is_non_root], "dst": root_fingerprints[is_non_root]}
    )
