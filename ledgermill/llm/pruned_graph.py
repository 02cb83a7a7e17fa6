"""Build and search one shard of a flat proximity graph (Subramanya et al., 2019).

Both operations take unit vectors and are vectorized over all of a shard's vertices or queries.
"""

from __future__ import annotations

import numpy as np

from ledgermill.llm.cluster_shards import fit_centroids

_MAX_DEGREE = 16
_NUM_CANDIDATES = 48
_ALPHA = 1.2
_NUM_MEDOIDS = 8
_MAX_BATCH_ELEMENTS = 2**18


def robust_prune(points: np.ndarray) -> np.ndarray:
    """Return each point's out-neighbours, padded with -1.

    Each step selects the nearest remaining candidate as a neighbour and prunes the candidates that
    are closer to it than to the point by a factor of alpha, which keeps edge directions diverse.
    One extra edge goes to the nearest preceding point, as in incremental insertion. This keeps the
    graph connected even when a dense cluster fills all of its members' candidate lists.
    """
    sq_dists = np.maximum(2 - 2 * points @ points.T, 0)
    np.fill_diagonal(sq_dists, np.inf)
    candidates = np.argsort(sq_dists, axis=1)[:, :_NUM_CANDIDATES]
    candidate_sq_dists = np.take_along_axis(sq_dists, candidates, axis=1)
    remaining = np.isfinite(candidate_sq_dists)
    point_idx = np.arange(len(points))
    neighbours = np.empty((len(points), _MAX_DEGREE), np.int64)
    for slot in range(_MAX_DEGREE):
        nearest_idx = remaining.argmax(axis=1)
        selected = candidates[point_idx, nearest_idx]
        neighbours[:, slot] = np.where(remaining[point_idx, nearest_idx], selected, -1)
        remaining[point_idx, nearest_idx] = False
        remaining &= (
            _ALPHA**2 * sq_dists[selected[:, None], candidates] >= candidate_sq_dists
        )
    nearest_preceding = np.where(
        point_idx < point_idx[:, None], sq_dists, np.inf
    ).argmin(axis=1)
    return np.column_stack([neighbours, np.append(-1, nearest_preceding[1:])])


def range_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    min_similarity: float,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the visited (query, point) index pairs with cosine similarity >= ``min_similarity``.

    Each query starts at the medoids of ``points``, and also at its own vertex if ``queries`` is
    ``points``. It greedily expands its best frontier vertex using the boolean ``adjacency`` matrix
    until no vertex would enter its top ``beam``. The beam then widens, without a size limit, to
    every vertex above or near the threshold, until expanding those reaches no new ones.
    """
    expansion_threshold = 1 - 2 * (1 - min_similarity)
    visited, matched = np.zeros((2, len(queries), len(points)), bool)
    frontier = np.full(visited.shape, -np.inf, np.float32)
    beam_scores = np.full((len(queries), beam), -np.inf, np.float32)
    adjacency_float = adjacency.astype(np.float32)

    medoids = (points @ fit_centroids(points, _NUM_MEDOIDS, 0).T).argmax(axis=0)
    reached = (
        np.eye(len(points), dtype=bool) if queries is points else np.zeros_like(visited)
    )
    reached[:, medoids] = True
    active = np.arange(len(queries))
    while len(active):
        rows, vertex = np.nonzero(reached & ~visited[active])
        query = active[rows]
        similarity = paired_dot_products(queries, query, points, vertex)
        visited[query, vertex], matched[query, vertex] = (
            True,
            similarity >= min_similarity,
        )
        frontier[query, vertex] = similarity

        vertex = frontier[active].argmax(axis=1)
        slot = beam_scores[active].argmin(axis=1)
        top_score = frontier[active, vertex]
        can_expand = (top_score > beam_scores[active, slot]) | (
            top_score >= expansion_threshold
        )
        active = active[can_expand]
        vertex = vertex[can_expand]
        slot = slot[can_expand]
        top_score = top_score[can_expand]
        widen_mask = top_score >= expansion_threshold
        beam_scores[active[~widen_mask], slot[~widen_mask]] = top_score[~widen_mask]

        reached = adjacency[vertex]
        in_range = frontier[active[widen_mask]] >= expansion_threshold
        reached[widen_mask] = in_range.astype(np.float32) @ adjacency_float > 0
        frontier[active[widen_mask]] = np.where(
            in_range, -np.inf, frontier[active[widen_mask]]
        )
        frontier[active, vertex] = -np.inf
    return np.nonzero(matched)


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the given row pairs in batches."""
    products = np.empty(len(left_rows), left.dtype)
    batch_size = max(_MAX_BATCH_ELEMENTS // left.shape[1], 1)
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_rows[batch]], right[right_rows[batch]]
        )
    return products
