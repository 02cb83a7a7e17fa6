"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgermill.llm.groups import UnionFind
from ledgermill.llm.popcount_grid import (
    NUM_AXES,
    link_fingerprints,
    plan_grids,
    segment_counts,
)
from ledgermill.llm.simhash import drop_near_duplicates, group_near_duplicates
from ledgermill.storage.scratch import save
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    min_per_component,
    make_empty_documents_df,
    make_edge_case_rows,
    prose,
)

UINT64_MASK = 2**64 - 1


def signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_hamming_pairs(
    fingerprints: list[int], radius: int = 4
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count() <= radius
    ]


def make_near_duplicate_rows() -> list[tuple]:
    original = prose(1, 1500)
    variants = [f"{original} {prose(seed, seed)}" for seed in range(1, 25)]
    return make_edge_case_rows(
        [original, original, original.title(), *variants, *map(prose, range(50, 70))]
    )


def test_near_duplicate_groups_match_brute_force(spark, at_any_size):
    rows = make_near_duplicate_rows()
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    component_ids = min_per_component(doc_ids, find_hamming_pairs(fingerprints))
    assert (
        len(
            {
                fingerprints[i]
                for i, component_id in enumerate(component_ids)
                if component_id == 0
            }
        )
        > 5
    )
    groups_df = group_near_duplicates(make_documents_df(spark, rows))
    expected = zip(doc_ids, map(signed, fingerprints), component_ids)
    assert_rows_equal(
        groups_df.select("doc_id", "fingerprint", "component_id"), expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, as_if_large):
    rows = make_near_duplicate_rows()
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    edges = find_hamming_pairs(fingerprints)
    group_by_fingerprint = dict(
        zip(fingerprints, min_per_component(list(range(len(rows))), edges))
    )
    expected = set(
        zip(
            map(group_by_fingerprint.get, fingerprints),
            min_per_component([row[0] for row in rows], edges),
        )
    )
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = [
        (group_by_fingerprint[plain_fingerprint(row.text)], row.doc_id)
        for row in deduplicated_df.collect()
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("radius", [0, 4, 6])
def test_grid_join_components_match_brute_force(spark, as_if_large, radius):
    rng = random.Random(radius)

    def flip_random_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centers = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(100))]
    boundary_cases = [
        flip_random_bits(center, radius + extra)
        for center in centers
        for extra in (0, 0, 1)
    ]
    dense_cluster = [flip_random_bits(centers[2], 2) for _ in range(80)]
    # These two fingerprints have the same popcount in every segment but differ in every bit.
    colliding_pair = [UINT64_MASK // 3, UINT64_MASK // 3 * 2]
    fingerprints = sorted(
        map(signed, {*centers, *boundary_cases, *dense_cluster, *colliding_pair})
    )
    table = save(spark.createDataFrame(zip(fingerprints), "id long"))
    edges = [
        tuple(map(fingerprints.index, edge))
        for edge in collect_rows(link_fingerprints(table, radius))
    ]
    assert min_per_component(fingerprints, edges) == min_per_component(
        fingerprints, find_hamming_pairs(fingerprints, radius)
    )


def test_dense_cluster_produces_linear_edge_count(spark):
    fingerprints = [signed(1 << a | 1 << b) for a, b in combinations(range(64), 2)]
    edges_df = link_fingerprints(
        save(spark.createDataFrame(zip(fingerprints), "id long")), 4
    )
    assert len(fingerprints) - 1 <= edges_df.count() <= 5 * len(fingerprints)


@pytest.mark.parametrize("points", [10, 10**6, 10**8, 10**11])
def test_any_four_axes_are_masked_out_by_at_least_one_grid(points):
    grid_masks = np.array(plan_grids(points, 4)).view(np.uint64)
    axis_masks = [
        sum(3 << 2 * axis for axis in axes) for axes in combinations(range(NUM_AXES), 4)
    ]
    assert (
        (np.array(axis_masks, np.uint64)[:, None] & grid_masks == 0).any(axis=1).all()
    )


def test_embedding_encodes_popcount_of_each_segment(spark):
    hash_col = F.xxhash64("id")
    for value, embedding in collect_rows(
        spark.range(50).select(hash_col, segment_counts(hash_col))
    ):
        for shift in range(0, 64, 2):
            assert embedding >> shift & 3 == 2 ** (value >> shift & 3).bit_count() - 1


def test_union_find_matches_reference_components():
    rng = np.random.default_rng(0)
    left = np.append(np.arange(2000), rng.integers(2001, 5000, 2000))
    right = np.append(np.arange(1, 2001), rng.integers(2001, 5000, 2000))
    union_find = UnionFind(5000)
    for batch in np.array_split(np.arange(4000), 3):
        union_find.join(left[batch], right[batch])
    assert union_find.roots().tolist() == min_per_component(
        list(range(5000)), list(zip(left, right))
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_empty_documents_df(spark)).count() == 0
