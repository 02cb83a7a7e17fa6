"""Test the generic operators against brute-force results on data with skew and ties."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgermill.functions.numbers import WEI
from ledgermill.operators import similarity, unions
from ledgermill.operators.asof import with_next_event
from ledgermill.operators.gaps import find_missing_ranges
from ledgermill.operators.joins import find_hot_keys, lookup_join
from ledgermill.operators.near_match import MatchTolerance, find_first_near_match
from ledgermill.operators.numbering import add_row_index
from ledgermill.operators.quantiles import compute_percentiles, with_group_median
from ledgermill.operators.ranking import preview_with_row_count, top_k_per_group
from ledgermill.operators.sessions import merge_session_intervals
from ledgermill.operators.similarity import find_similar_sets
from ledgermill.operators.unions import count_reachable_elements
from ledgermill.storage.scratch import save
from tests.comparing import assert_rows_equal, collect_rows
from tests.ledgers import make_dataframe


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, at_any_size, how):
    keys = ["hot"] * 100 + [None] * 40 + ["unknown"] * 30 + ["", "rare"]
    facts = make_dataframe(
        spark, "key string, n bigint", [(key, n % 60) for n, key in enumerate(keys)]
    )
    lookup = make_dataframe(
        spark, "key string, tag bigint", [("hot", 1), ("hot", 1), ("", 2), (None, 3)]
    )
    assert_rows_equal(
        lookup_join(facts, lookup, "key", how),
        collect_rows(facts.join(lookup, "key", how)),
    )


@pytest.mark.parametrize("key", ["hot", None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large, key):
    facts = make_dataframe(
        spark, "key string, n bigint", [(key, n) for n in range(900)]
    )
    joined = lookup_join(
        facts,
        make_dataframe(spark, "key string, tag bigint", [("hot", 1)]),
        "key",
        "left",
    )
    partition_sizes = Counter(
        row.task for row in joined.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 450


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="join type"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize("k", [2, 1_100])
def test_top_k_per_group(spark, k):
    df = spark.range(4_000).withColumn("group", F.col("id") % 7 == 0)
    expected = [
        (n, group, rank)
        for group, ids in group_by_key(
            (n % 7 == 0, n) for n in reversed(range(4_000))
        ).items()
        for rank, n in enumerate(ids[:k], start=1)
    ]
    assert_rows_equal(top_k_per_group(df, ["group"], k, F.desc("id")), expected)


def test_smaller_preview_is_prefix_of_larger_preview(spark):
    small, large = (
        collect_rows(preview_with_row_count(spark.range(9), limit, F.desc("id")))
        for limit in (2, 20)
    )
    assert small == [(8, 9), (7, 9)] and large[:2] == small and len(large) == 9


def test_row_index_is_consecutive_across_partitions(spark, as_if_large):
    unsorted_df = make_dataframe(
        spark, "n bigint", [(3 * n,) for n in Random(0).sample(range(500), 500)]
    )
    assert_rows_equal(
        add_row_index(unsorted_df, ["n"], "at"), [(3 * n, n) for n in range(500)]
    )


def test_finds_missing_ranges_at_bucket_boundaries(spark):
    boundaries = [
        2**bits + offset for bits in range(2, 63) for offset in (-2, -1, 0, 1)
    ] + [0, 2**63 - 1]
    rows = [(key, n) for key in "ab" for n in Random(key).choices(boundaries, k=200)]
    expected = [
        (key, low + 1, high - 1, high - low - 1)
        for key, values in group_by_key(rows).items()
        for low, high in pairwise(sorted(set(values)))
        if high - low > 1
    ]
    df = make_dataframe(
        spark, "key string, n bigint", [*rows, ("a", None), (None, 1), (None, 9)]
    )
    assert_rows_equal(find_missing_ranges(df, "n", ["key"]), expected)


def make_edge_case_values() -> list[tuple[str, int]]:
    """Build single-row, constant and wide-range groups, plus one that exceeds double precision."""
    rng = Random(0)
    return [
        ("single", 0),
        *[("constant", 5)] * 50,
        *(("wide", rng.randrange(10 ** rng.randrange(1, 39))) for _ in range(200)),
        *(
            ("close", 10**37 + rng.randrange(10 ** rng.randrange(1, 9)))
            for _ in range(400)
        ),
    ]


def test_percentiles_are_exact(spark, at_any_size):
    percentiles = [1, 50, 99, 100]
    expected = [
        (key, pct, len(values), sorted(values)[-(-pct * len(values) // 100) - 1])
        for key, values in group_by_key(make_edge_case_values()).items()
        for pct in percentiles
    ]
    df = make_dataframe(
        spark,
        f"key string, x {WEI}",
        [*make_edge_case_values(), ("wide", None), (None, 1)],
    )
    assert_rows_equal(compute_percentiles(df, ["key"], "x", percentiles), expected)


def test_group_medians_are_exact(spark, at_any_size):
    rows = make_edge_case_values()
    medians = {
        key: sorted(values)[(len(values) - 1) // 2]
        for key, values in group_by_key(rows).items()
    }
    df = make_dataframe(spark, f"key string, x {WEI}", rows)
    result = with_group_median(df, ["key"], "x", "median", find_hot_keys(df, ["key"]))
    assert_rows_equal(result, [(key, x, medians[key]) for key, x in rows])


def test_finds_next_event_across_time_buckets(spark, at_any_size):
    rng = Random(0)

    def make_events(keys: str, count: int) -> list[tuple]:
        times = [
            2**16 * rng.randrange(1, 30) + rng.randrange(-1, 2) for _ in range(count)
        ]
        return [(rng.choice(keys), time, n) for n, time in enumerate(times)]

    probes = make_events("aabc", 300)
    events = make_events("aab", 50)
    expected = [
        (
            n,
            *min(
                ((t, e) for k, t, e in events if k == key and t >= time),
                default=(None, None),
            ),
        )
        for key, time, n in probes
    ]
    schema = "key string, time bigint, n bigint"
    matched = with_next_event(
        make_dataframe(spark, schema, probes),
        make_dataframe(spark, schema, events),
        ["key"],
        "time",
        ["n"],
    )
    assert_rows_equal(matched.select("n", "next_event.*"), expected)


@pytest.mark.parametrize("event_count", [40, 500, 9_000])
def test_finds_first_near_match_at_any_tree_height(spark, event_count):
    rng = Random(event_count)

    def make_payments(count: int, amount_fn) -> list[tuple]:
        return [
            (rng.choice("aaaab"), f"{n:x}", rng.randrange(900), amount_fn())
            for n in range(count)
        ]

    # Most events share the same amount, so a probe for a rare amount must skip many non-matches.
    events = make_payments(
        event_count, lambda: 1_000 if rng.random() < 0.9 else rng.randrange(940, 1_060)
    )
    probes = make_payments(400, lambda: rng.randrange(880, 1_130))
    boundary_amounts = (1, 19, 20, 21, 10**38 - 1, 95 * 10**36 - 1, 95 * 10**36)
    events += [(f"edge{a}", f"e{a}", 50, a) for a in boundary_amounts]
    probes += [
        (f"edge{a}", f"p{a}-{b}", 0, b)
        for a in boundary_amounts
        for b in boundary_amounts
    ]

    expected = []
    for key, probe_id, time, amount in probes:
        matches = [
            (t, i)
            for k, i, t, a in events
            if k == key and 0 <= t - time <= 50 and 20 * abs(a - amount) <= amount
        ]
        expected += [(probe_id, *min(matches))] if matches else []
    schema = f"key string, id string, time bigint, amount {WEI}"
    matched = find_first_near_match(
        make_dataframe(spark, schema, probes),
        make_dataframe(spark, schema, events),
        ["key"],
        MatchTolerance(50, 20),
    )
    assert_rows_equal(matched.select("id", "match_time", "match_id"), expected)


def test_session_intervals_merge_within_inclusive_max_gap(spark):
    intervals = [
        ("a", 0, 100, 1),
        ("a", 20, 20, 1),
        ("a", 110, 110, None),
        ("a", 121, 121, 1),
        ("b", 9, 9, 1),
    ]
    df = make_dataframe(
        spark,
        "key string, session_start bigint, session_end bigint, n bigint",
        intervals,
    )
    expected = [("a", 0, 110, 2), ("a", 121, 121, 1), ("b", 9, 9, 1)]
    assert_rows_equal(merge_session_intervals(df, ["key"], 10, ["n"]), expected)


@pytest.mark.parametrize("shared_by", [1, 80])
def test_counts_reachable_elements_with_shared_set(spark, at_any_size, shared_by):
    rng = Random(0)
    links = {(owner, 0) for owner in range(shared_by)}
    links |= {(rng.randrange(100), rng.randrange(1, 30)) for _ in range(60)}
    members = {(0, element) for element in range(200)}
    members |= {(rng.randrange(1, 25), rng.randrange(300)) for _ in range(100)}
    reachable = group_by_key(
        (owner, element)
        for owner, via in links
        for set_id, element in members
        if set_id == via
    )
    counts = count_reachable_elements(
        save(make_dataframe(spark, "owner bigint, via bigint", links)),
        save(make_dataframe(spark, "via bigint, element bigint", members)),
        "reached",
    )
    assert_rows_equal(
        counts, [(owner, len(set(elements))) for owner, elements in reachable.items()]
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_finds_all_set_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = Random(0)
    sets = [
        frozenset(rng.sample(range(8), rng.randrange(5, 9)))
        | frozenset(rng.sample(range(8, 40), rng.randrange(4)))
        for _ in range(300)
    ]
    sets += [frozenset(range(size)) for size in (1, 1_000, 1_250, 1_251, 30_000)]
    owner_by_set = {
        members: owner for owner, members in reversed(list(enumerate(sets)))
    }
    expected = [
        (
            *sorted((owner_by_set[a], owner_by_set[b])),
            len(a & b),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(owner_by_set, 2)
        if len(a & b) >= threshold * (len(a) + len(b) - len(a & b))
    ]
    members = [
        (owner, element) for owner, elements in enumerate(sets) for element in elements
    ]
    pairs = find_similar_sets(
        make_dataframe(spark, "owner bigint, element bigint", members), threshold
    )
    assert_rows_equal(pairs, expected)


def test_sets_shared_by_all_owners_do_not_cause_join_explosion(spark, monkeypatch):
    size, join_row_counts = 20_000, []

    def lookup_join_spy(*args):
        joined = lookup_join(*args)
        join_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(unions, "lookup_join", lookup_join_spy)
    base_df = spark.range(size).withColumn("via", F.explode(F.lit([0, 1])))
    links = save(base_df.selectExpr("id AS owner", "via"))
    members = save(base_df.selectExpr("via", f"id + via * {size // 2} AS element"))
    counts = count_reachable_elements(links, members, "reached")
    assert_rows_equal(counts.groupBy("reached").count(), [(size * 3 // 2, size)])
    assert max(join_row_counts) <= 2 * size


def test_sets_of_frequent_elements_generate_few_candidate_pairs(spark, monkeypatch):
    rng, candidates = Random(0), []
    sets = [rng.sample(range(60), 12) for _ in range(4_000)]
    sets += [sets[0][:10], [*sets[1][1:], 60]]
    monkeypatch.setattr(
        similarity, "checkpoint", lambda pairs: candidates.append(pairs) or pairs
    )
    members = [
        (owner, element) for owner, elements in enumerate(sets) for element in elements
    ]
    pairs = find_similar_sets(
        make_dataframe(spark, "owner bigint, element bigint", members), Fraction(4, 5)
    )
    assert_rows_equal(pairs, [(0, 4_000, 10, 10 / 12), (1, 4_001, 11, 11 / 13)])
    assert candidates[0].count() < 0.01 * len(sets) ** 2 / 2
