"""Tests for near-duplicate vector detection against a brute-force pairwise baseline."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermill.llm import embedding_dedup
from ledgermill.llm.cluster_shards import (
    ShardPlan,
    cosine_to_euclidean,
    normalize_vectors,
    decode_sketches,
    quantize_vector,
)
from ledgermill.llm.embedding_dedup import group_similar_vectors
from ledgermill.llm.pruned_graph import range_search, robust_prune
from tests.comparing import assert_rows_equal
from tests.llm.corpus import min_per_component

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit_vector_with_cosine(cosine: float) -> list[float]:
    return [cosine, math.sqrt(1 - cosine**2)]


def add_near_duplicates(
    rng, num_originals: int, source_indices: list[int], noise: float
) -> np.ndarray:
    vectors = rng.normal(size=(num_originals, 32))
    return np.vstack(
        [
            vectors,
            vectors[source_indices] + rng.normal(0, noise, (len(source_indices), 32)),
        ]
    )


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def make_embeddings_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        [(*row, 0) for row in enumerate(vectors.tolist())], EMBEDDINGS_SCHEMA
    )


def test_handles_edge_case_vectors_labels_and_ids(spark):
    cases = [
        # Transitive chain: the endpoints are twice as far apart as the threshold allows.
        ((3, [1.0, 0.0], 1), (1, 1, False)),
        ((2, unit_vector_with_cosine(0.98 + 1e-12), 1), (2, 1, False)),
        ((1, unit_vector_with_cosine(0.93), 1), (1, 1, True)),
        ((4, [1.0, 0.0], 2), (0, 4, True)),
        ((5, unit_vector_with_cosine(0.98 - 1e-12), 2), (0, 5, True)),
        ((6, [1.0, 0.0, 0.0], 2), (0, 6, True)),
        *[((7, [1e300, 1e300], 3), (3, 7, True))] * 2,
        ((8, [1e-300, 1e-300], 3), (3, 7, False)),
        ((None, [2.0, 2.0], 3), (3, 7, False)),
        ((None, None, None), (0, None, False)),
        *(((n, [1.0, 0.0], None), (0, n, True)) for n in (9, 10)),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    cases += [
        ((n, vector, 1), (0, n, True)) for n, vector in enumerate(invalid_vectors, 20)
    ]
    df = spark.createDataFrame([row for row, _ in cases], EMBEDDINGS_SCHEMA)
    conflicting_df = df.withColumns(
        {name: F.lit("extra") for name in ("key", "id", "shard", "kept")}
    )
    # The chain has 4 links, and the three distinct vectors of label 3 have 2, 3 and 3.
    expected = [(row[0], *result, 1.0, 12) for row, result in cases]
    assert_rows_equal(group_similar_vectors(conflicting_df), expected)


def test_finds_links_across_shards_and_within_dense_cluster(spark, as_if_large):
    vectors = add_near_duplicates(
        np.random.default_rng(0), 400, [0] * 250 + [*range(1, 150)], 0.08
    )
    adjacency = exact_adjacency_matrix(vectors)
    ids = list(range(len(vectors)))
    components = min_per_component(ids, list(zip(*np.nonzero(adjacency))))
    actual = sorted(
        group_similar_vectors(
            make_embeddings_df(spark, vectors), shard_size=100
        ).collect()
    )
    assert all(row.n_links <= adjacency[row.vec_id].sum() for row in actual)
    assert actual[0].n_links == 250
    expected = zip(ids, adjacency.sum(axis=1), components, np.equal(ids, components))
    assert sum(
        row[:4] == expected_row for row, expected_row in zip(actual, expected)
    ) >= 0.99 * len(ids)


def test_dense_core_has_exact_link_counts_and_bounded_comparisons(spark, at_any_size):
    rng = np.random.default_rng(3)
    vectors = add_near_duplicates(rng, 200, [0] * 1500, 0.02)
    boundary_vectors = vectors[0] + rng.normal(0, 0.19, (40, 32))
    vectors = np.vstack([vectors, boundary_vectors, vectors[300:310]])
    df = make_embeddings_df(spark, vectors)
    expected_links = exact_adjacency_matrix(vectors).sum(axis=1)
    actual = sorted(group_similar_vectors(df, shard_size=100).collect())
    assert [row.n_links for row in actual] == expected_links.tolist()

    point_columns = {
        "id": F.col("vec_id"),
        "draw": F.xxhash64("vec_id"),
        "shard": F.lit("all"),
    }
    points = df.withColumns(
        {**point_columns, "sketch": quantize_vector(F.col("embedding"))}
    )
    assignments = ShardPlan(
        100, cosine_to_euclidean(0.98), 2, math.acos(0.98) / 2
    ).assign(points)
    assert assignments.agg(F.sum("partners")).first()[0] < 4 * len(vectors)


def test_quantization_angular_error_is_within_bound(spark):
    vectors = np.random.default_rng(4).standard_cauchy((200, 32))
    sketches = (
        make_embeddings_df(spark, vectors)
        .select(quantize_vector(F.col("embedding")))
        .toArrow()[0]
    )
    decoded, error_bounds = decode_sketches(sketches)
    cosines = (decoded * vectors).sum(axis=1) / np.linalg.norm(vectors, axis=1)
    assert (np.arccos(cosines) <= error_bounds).all() and error_bounds.max() < 0.023


def test_dense_clusters_within_threshold_are_connected():
    rng = np.random.default_rng(5)
    centroids = add_near_duplicates(rng, 1, [0] * 11, 0.03)
    points = normalize_vectors(
        np.repeat(centroids, 60, axis=0) + rng.normal(0, 1e-3, (720, 32))
    )
    neighbours = robust_prune(points)
    edges = np.zeros((720, 720), bool)
    edges[np.nonzero(neighbours >= 0)[0], neighbours[neighbours >= 0]] = True
    assert (
        len(range_search(points, edges | edges.T, points, 0.98, beam=12)[0]) == 720**2
    )


def test_failed_recall_audit_widens_search(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_OVERLAP", 1)
    vectors = add_near_duplicates(np.random.default_rng(1), 300, list(range(300)), 0.17)
    df = make_embeddings_df(spark, vectors)
    expected_links = exact_adjacency_matrix(vectors).sum()
    recalls = []
    for min_recall in (0, 0.999):
        actual = group_similar_vectors(
            df, min_recall=min_recall, shard_size=60
        ).collect()
        recalls.append(sum(row.n_links for row in actual) / expected_links)
        assert actual[0].recall == pytest.approx(recalls[-1])
    assert recalls[0] < 0.999 <= recalls[1]


def test_recall_audit_keeps_sampling_when_links_are_rare(spark):
    vectors = add_near_duplicates(np.random.default_rng(6), 120, [0, 1, 2], 0.05)
    row = group_similar_vectors(
        make_embeddings_df(spark, vectors), audit_size=20
    ).first()
    assert (row.recall, row.audited_links) == (
        1.0,
        exact_adjacency_matrix(vectors).sum(),
    )


def test_recall_is_null_without_links(spark):
    row = group_similar_vectors(make_embeddings_df(spark, np.eye(5))).first()
    assert row.recall is None and row.audited_links == 0


def test_dense_cluster_does_not_inflate_recall(spark, monkeypatch):
    original_search = embedding_dedup._search
    shard_filter = F.xxhash64("shard") % 2 == 0
    monkeypatch.setattr(
        embedding_dedup,
        "_search",
        lambda *args: original_search(*args).where(shard_filter),
    )
    rng = np.random.default_rng(1)
    pairs = add_near_duplicates(rng, 300, list(range(300)), 0.17)
    df = make_embeddings_df(
        spark, np.vstack([pairs, add_near_duplicates(rng, 1, [0] * 300, 0.02)])
    )
    actual = sorted(group_similar_vectors(df, min_recall=0, shard_size=60).collect())
    pair_recall = (
        sum(row.n_links for row in actual[: len(pairs)])
        / exact_adjacency_matrix(pairs).sum()
    )
    assert pair_recall < 1 and actual[0].recall == pytest.approx(pair_recall)


def test_pruning_keeps_nearest_neighbour_in_each_direction():
    angles = np.array([0, 0.1, 0.2, 0.3, -0.15, -0.25])
    neighbours = robust_prune(
        normalize_vectors(np.column_stack([np.cos(angles), np.sin(angles)]))
    )
    assert neighbours[0][neighbours[0] >= 0].tolist() == [1, 4]


def test_range_search_from_medoids_finds_neighbours_of_unindexed_queries():
    vectors = normalize_vectors(
        add_near_duplicates(np.random.default_rng(2), 1000, [*range(300)], 0.08)
    )
    points, queries = vectors[:1000], vectors[1000:]
    edges = np.zeros((1000, 1000), bool)
    edges[np.arange(1000)[:, None], robust_prune(points)] = True
    query_indices, point_indices = range_search(
        points, edges | edges.T, queries, 0.98, beam=12
    )
    assert (query_indices == point_indices).all() and len(query_indices) >= 0.97 * 300


def test_empty_input_returns_no_rows(spark):
    assert (
        group_similar_vectors(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect()
        == []
    )
