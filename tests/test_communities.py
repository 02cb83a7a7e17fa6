"""Tests for community detection sweeps, checked against pure-Python reference calculations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermill.graph import communities
from ledgermill.graph.packed import xxhash64
from ledgermill.graph.ties import BlockedGraph, list_members
from ledgermill.storage.scratch import save
from tests.comparing import assert_rows_equal
from tests.ledgers import make_dataframe

EDGE_SCHEMA = "src bigint, dst bigint, weight bigint"


def test_numpy_xxhash64_matches_spark_sql(spark):
    numbers_df = make_dataframe(
        spark, "n bigint", [(0,), (1,), (-5,), (2**63 - 1,), (-(2**63),)]
    )
    hashes_df = numbers_df.selectExpr(
        "n", "xxhash64(n)", "xxhash64(3)", "xxhash64(3, n)"
    )
    for number, default_hash, seed, seeded_hash in hashes_df.collect():
        assert xxhash64(np.array([number])).tolist() == [default_hash]
        assert xxhash64(np.array([number]), seed).tolist() == [seeded_hash]


def test_sweep_accounts_for_all_edges_of_high_degree_vertices(spark, at_any_size):
    rng = Random(0)
    pairs = [
        pair
        for pair in combinations(range(60), 2)
        if pair[0] < 2 or rng.random() < 0.05
    ]
    edges = [(src, dst, rng.randint(1, 4)) for src, dst in pairs]
    edges += [(dst, src, weight) for src, dst, weight in edges]
    labels = {vertex: rng.randrange(20) for vertex in range(61)}
    strength, volume = Counter({60: 6}), Counter()
    community_edge_weights = Counter()
    weight_to_community = defaultdict(Counter)
    for src, dst, weight in edges:
        strength[src] += weight
        weight_to_community[src][labels[dst]] += weight
        community_edge_weights[labels[src], labels[dst]] += weight
    for vertex in labels:
        volume[labels[vertex]] += strength[vertex]

    def compute_gain(vertex: int, community: int) -> float:
        volume_without_vertex = volume[community] - strength[vertex] * (
            community == labels[vertex]
        )
        return (
            weight_to_community[vertex][community]
            - strength[vertex] * volume_without_vertex / strength.total()
        )

    current_gains = {vertex: compute_gain(vertex, labels[vertex]) for vertex in labels}
    best_gains = {
        v: max(
            compute_gain(v, candidate)
            for candidate in [labels[v], *weight_to_community[v]]
        )
        for v in labels
    }

    rows = [(vertex, strength[vertex], labels[vertex]) for vertex in labels]
    members_df = make_dataframe(spark, "id bigint, strength bigint, label bigint", rows)
    graph = BlockedGraph(
        save(make_dataframe(spark, EDGE_SCHEMA, edges)),
        save(members_df, total=F.sum("strength")),
    )
    state_df = save(graph.sweep(graph.place(members_df), 0, 1.0)).frame
    gain_totals = state_df.agg(
        F.sum("own_gain"), F.sum(F.col("own_gain") + F.col("extra_gain"))
    ).first()
    assert tuple(gain_totals) == pytest.approx(
        (sum(current_gains.values()), sum(best_gains.values()))
    )

    sweep_results = [
        list_members(graph.sweep(state_df, iteration, 1.0)).collect()
        for iteration in (0, 1)
    ]
    moves = [
        (row.id, row.label)
        for rows in sweep_results
        for row in rows
        if row.label != labels[row.id]
    ]
    expected = [
        (vertex, best_gains[vertex])
        for vertex in labels
        if best_gains[vertex] > current_gains[vertex]
    ]
    assert (
        sorted((vertex, compute_gain(vertex, new_label)) for vertex, new_label in moves)
        == expected
    )

    contracted_df = graph.between_communities(state_df).where("weight > 0")
    expected = [
        (*endpoints, float(weight))
        for endpoints, weight in community_edge_weights.items()
    ]
    assert_rows_equal(contracted_df.groupBy("src", "dst").sum("weight"), expected)


def test_sweep_materializes_one_row_per_block_not_per_vertex(spark, monkeypatch):
    saved_row_counts = []

    def track_row_counts(save_fn):
        def save_and_count(frame, **metrics):
            saved = save_fn(frame, **metrics)
            if "modularity" in metrics:
                saved_row_counts.append(saved.rows)
            return saved

        return save_and_count

    for name in ("save", "save_step"):
        monkeypatch.setattr(
            communities, name, track_row_counts(getattr(communities, name))
        )
    cliques = [range(start, start + 4) for start in range(0, 2_000, 4)]
    edges = [(*pair, 1) for clique in cliques for pair in combinations(clique, 2)]
    labels = dict(
        communities.find_communities(
            save(make_dataframe(spark, EDGE_SCHEMA, edges))
        ).collect()
    )
    assert all(
        labels[vertex] == labels[clique[0]] in clique
        for clique in cliques
        for vertex in clique
    )
    assert set(saved_row_counts) == {1}
