"""Tests for graph reports, checked against single-machine reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from ledgermill.functions.numbers import ETHER
from ledgermill.reports import blocks, network, scam_network
from ledgermill.sources.tables import TXS
from ledgermill.statements import load_statement
from ledgermill.storage import scratch
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    fetch_sql_rows,
    collect_rows,
)
from tests.ledgers import make_tx, write_ledger
from tests.settings import session_settings

DISTINCT_EDGES_SQL = "SELECT DISTINCT from_address, to_address FROM ledger_txs WHERE from_address <> to_address"


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_ledger(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_ledger")


@pytest.fixture
def saved_steps(monkeypatch) -> list:
    """Record the columns of each intermediate DataFrame that a job materialises."""
    calls = []

    def make_spy(save_fn):
        def record_and_save(df, **options):
            calls.append(df.columns)
            assert len(calls) < 200, "the job doesn't converge"
            return save_fn(df, **options)

        return record_and_save

    for name in ("checkpoint", "as_table"):
        monkeypatch.setattr(scratch, name, make_spy(getattr(scratch, name)))
    return calls


def fetch_addresses(ledger: str, table: str) -> set[str]:
    return {
        address for (address,) in fetch_sql_rows(ledger, f"SELECT address FROM {table}")
    } - {None}


def test_pagerank_matches_exact_solution(spark, any_ledger):
    edges = fetch_sql_rows(any_ledger, DISTINCT_EDGES_SQL)
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: n for n, node in enumerate(nodes)}
    out_degree, in_degree = (Counter(edge[end] for edge in edges) for end in (0, 1))
    transition_matrix = np.array(
        [[0.0 if out_degree[node] else 1 / len(nodes) for node in nodes]] * len(nodes)
    )
    for src, dst in edges:
        transition_matrix[node_index[dst], node_index[src]] = 1 / out_degree[src]

    rows = network.address_pagerank(spark, any_ledger).collect()
    degrees = [(row.address, row.in_degree, row.out_degree) for row in rows]
    assert_rows_equal(
        degrees, [(node, in_degree[node], out_degree[node]) for node in nodes]
    )
    if nodes:
        exact = np.linalg.solve(
            np.eye(len(nodes)) - 0.85 * transition_matrix,
            [0.15 / len(nodes)] * len(nodes),
        )
        assert (
            max(abs(row.score / exact[node_index[row.address]] - 1) for row in rows)
            <= 1e-3
        )


def test_pagerank_handles_hub_with_sharded_edges(spark, tmp_path, as_if_large):
    spokes = [f"s{n}" for n in range(60)]
    txs = [
        make_tx(*pair) for spoke in spokes for pair in (("hub", spoke), (spoke, "hub"))
    ]
    txs_df = TXS.read(spark, write_ledger(tmp_path, ledger_txs=txs))
    scores = dict(
        network.compute_address_pagerank(txs_df, damping=0.5)
        .select("address", "score")
        .collect()
    )
    hub_score = (0.5 / 61 + 0.5) / 1.5
    assert scores == pytest.approx(
        {"hub": hub_score, **dict.fromkeys(spokes, (1 - hub_score) / 60)}, rel=1e-3
    )


def compute_expected_components(ledger: str) -> list[tuple]:
    contracts = fetch_addresses(ledger, "ledger_contracts")
    neighbours = defaultdict(set)
    for src, dst in fetch_sql_rows(ledger, DISTINCT_EDGES_SQL + " AND value > 0"):
        if not {src, dst} & contracts:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        unvisited -= component
        rows += [(node, min(component), len(component)) for node in component]
    return rows


def test_connected_components_match_bfs(spark, any_ledger):
    assert_rows_equal(
        network.address_components(spark, any_ledger),
        compute_expected_components(any_ledger),
    )


def test_connected_components_converge_quickly_on_long_chain_and_hub(
    spark, tmp_path, saved_steps
):
    chain_txs = [make_tx(f"c{n:04}", f"c{n + 1:04}") for n in range(2_000)]
    hub_txs = [make_tx(f"s{n}", "hub") for n in range(1_000)]
    ledger = write_ledger(tmp_path, ledger_txs=chain_txs + hub_txs)
    assert_rows_equal(
        network.address_components(spark, ledger), compute_expected_components(ledger)
    )
    assert len(saved_steps) < 30


def test_payment_rings_include_long_cycles_and_exclude_one_way_bridges(
    spark, tmp_path, saved_steps
):
    def make_path_txs(*addresses: str) -> list[dict]:
        return [make_tx(src, dst, 10 * ETHER) for src, dst in pairwise(addresses)]

    long_cycle = [f"a{n:03}" for n in range(600)]
    txs = (
        make_path_txs(*long_cycle, "a000")
        + make_path_txs("a007", "x", "y", "b1", "b2", "b1")
        + make_path_txs("b2", "z", "z")
    )
    below_threshold_tx = make_tx("b1", "a000", 10 * ETHER - 1)
    ledger = write_ledger(
        tmp_path, ledger_txs=[*txs, below_threshold_tx, below_threshold_tx]
    )
    expected = [(address, "a000", 600, 600) for address in long_cycle]
    expected += [("b1", "b1", 2, 2), ("b2", "b1", 2, 2)]
    assert_rows_equal(network.payment_rings(spark, ledger), expected)
    assert len(saved_steps) < 60


def test_main_chain_converges_quickly_on_deep_chain_with_long_fork(
    spark, tmp_path, saved_steps
):
    def make_branch(
        prefix: str, parent: str | None, start: int, length: int
    ) -> list[dict]:
        hashes = [parent, *(f"{prefix}{n}" for n in range(length))]
        return [
            {
                "block_hash": block_hash,
                "parent_hash": parent_hash,
                "block_number": start + n,
            }
            for n, (parent_hash, block_hash) in enumerate(pairwise(hashes))
        ]

    chain = (
        make_branch("m", None, 0, 700)
        + make_branch("a", "m399", 400, 300)
        + make_branch("z", "m9", 10, 100)
    )
    ledger = write_ledger(tmp_path, ledger_blocks=chain)
    assert_matches_sql(
        blocks.main_chain_blocks(spark, ledger),
        ledger,
        load_statement("main_chain_blocks"),
    )
    assert len(saved_steps) < 20


def compute_expected_trails(ledger: str, service_senders: int) -> list[tuple]:
    """Compute expected fund-tracing rows by breadth-first search, with payments as the nodes."""
    payments = set(
        fetch_sql_rows(
            ledger,
            "SELECT from_address, to_address, block_timestamp FROM ledger_txs"
            " WHERE from_address <> to_address AND value > 0 AND block_timestamp IS NOT NULL",
        )
    )
    sources = fetch_addresses(ledger, "scam_listings")
    sender_counts = Counter(dst for _, dst in {payment[:2] for payment in payments})
    services = {
        address for address, count in sender_counts.items() if count > service_senders
    }
    terminals = (services | fetch_addresses(ledger, "ledger_contracts")) - sources

    arrivals_by_address, hops = defaultdict(list), 0
    frontier = {payment for payment in payments if payment[0] in sources}
    while frontier:
        hops += 1
        payments -= frontier
        for _, dst, time in frontier:
            arrivals_by_address[dst].append((hops, time))
        frontier = {
            (src, dst, time)
            for src, dst, time in payments
            if src not in terminals
            and any(
                arrived_at <= time for _, arrived_at in arrivals_by_address.get(src, ())
            )
        }
    return [
        (
            address,
            min(hops for hops, _ in arrivals),
            min(time for _, time in arrivals),
            address in terminals,
        )
        for address, arrivals in arrivals_by_address.items()
        if address not in sources
    ]


def test_fund_tracing_matches_bfs(spark, any_ledger):
    assert_rows_equal(
        scam_network.scam_fund_tracing(spark, any_ledger),
        compute_expected_trails(any_ledger, 50),
    )


def test_fund_tracing_minimises_hops_and_arrival_time_independently(spark, tmp_path):
    payments = [
        *(
            ("scam", "a", 90),
            ("scam", "b", 10),
            ("b", "a", 10),
            ("a", "c", 50),
            ("a", "early", 9),
        ),
        *(
            ("c", "shop", 60),
            ("u", "shop", 1),
            ("v", "shop", 1),
            ("shop", "beyond", 70),
        ),
    ]
    ledger = write_ledger(
        tmp_path,
        ledger_txs=[make_tx(src, dst, time=time) for src, dst, time in payments],
        scam_listings=[{"scam_id": "1", "address": "scam"}],
        ledger_contracts=[{"address": "scam"}],
    )
    expected = [
        ("a", 1, 10, False),
        ("b", 1, 10, False),
        ("c", 3, 50, False),
        ("shop", 4, 60, True),
    ]
    assert_rows_equal(
        scam_network.scam_fund_tracing(spark, ledger, service_senders=2), expected
    )


def test_fund_tracing_converges_quickly_on_long_peel_chain(
    spark, tmp_path, saved_steps
):
    chain = [
        make_tx(f"r{n}", f"r{n + 1}", time=n if n != 900 else 0) for n in range(1_000)
    ]
    peels = [
        make_tx(f"r{n}", f"p{n % 3}", time=2_000 - n) for n in range(50, 1_000, 50)
    ]
    branches = [
        make_tx("r5", "r300", time=350),
        make_tx("p1", "q", time=1_500),
        make_tx("r40", "early", time=38),
    ]
    cycle = [
        make_tx("x", "y", time=7),
        make_tx("y", "x", time=7),
        make_tx("y", "z", time=8),
    ]
    txs = chain + peels + branches + cycle
    listings = [{"scam_id": "1", "address": "r0"}]
    ledger = write_ledger(tmp_path, ledger_txs=txs, scam_listings=listings)
    assert_rows_equal(
        scam_network.scam_fund_tracing(spark, ledger),
        compute_expected_trails(ledger, 50),
    )
    assert len(saved_steps) < 40


def test_fund_tracing_converges_quickly_with_multiple_payments_per_hop(
    spark, tmp_path, saved_steps
):
    txs = [
        make_tx(f"r{n}", f"r{n + 1}", time=3 * n + delay)
        for n in range(1_000)
        for delay in (n % 5, 6)
    ]
    listings = [{"scam_id": "1", "address": "r0"}]
    ledger = write_ledger(tmp_path, ledger_txs=txs, scam_listings=listings)
    expected = compute_expected_trails(ledger, 50)
    assert_rows_equal(scam_network.scam_fund_tracing(spark, ledger), expected)
    assert len(expected) == 1_000 and len(saved_steps) < 40


def test_communities_do_not_depend_on_partitioning(spark, awkward_ledger):
    def detect_communities(num_partitions: str) -> list[tuple]:
        settings = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with session_settings(spark, settings):
            return collect_rows(network.address_communities(spark, awkward_ledger))

    assert_rows_equal(detect_communities("1"), detect_communities("4"))


def test_detects_planted_communities_connected_by_hub(spark, tmp_path, at_any_size):
    rng = Random(0)
    groups = [[f"{letter}{n:02}" for n in range(12)] for letter in "abcde"]
    txs = [
        make_tx(*pair)
        for group in groups
        for pair in combinations(group, 2)
        if rng.random() < 0.8
    ]
    txs += [make_tx(address, "hub") for group in groups for address in group]
    txs += [
        make_tx("a01", "scam", 5),
        make_tx("a02", "scam", 7),
        make_tx("b01", "scam", 0),
        make_tx("b01", None),
    ]
    ledger = write_ledger(
        tmp_path, ledger_txs=txs, scam_listings=[{"scam_id": "1", "address": "scam"}]
    )

    rows = {
        row.address: row for row in network.address_communities(spark, ledger).collect()
    }
    assert all(
        rows[address].community_id == group[0] for group in groups for address in group
    )
    assert [address for address, row in rows.items() if row.is_scam] == ["scam"]
    exposure = {
        row.community_id: (row.scam_addresses, row.victims, row.lost_to_scams)
        for row in rows.values()
    }
    assert exposure.pop("a00") == (1, 2, 12)
    assert set(exposure.values()) == {(0, 0, 0)}


@pytest.mark.parametrize(
    ("ledger", "least"), [("sample_ledger", 0.35), ("awkward_ledger", 0.05)]
)
def test_communities_cover_all_nodes_and_meet_minimum_modularity(
    spark, request, ledger, least
):
    ledger = request.getfixturevalue(ledger)
    payments = fetch_sql_rows(
        ledger,
        f"SELECT from_address, to_address FROM ({load_statement('latest_txs')})"
        " WHERE value > 0 AND from_address <> to_address",
    )
    rows = network.address_communities(spark, ledger).collect()
    labels = {row.address: row.community_id for row in rows}
    sizes = Counter(labels.values())
    assert len(rows) == len(labels) and set(labels) == set().union(*payments)
    assert all(row.community_size == sizes[row.community_id] for row in rows)
    assert all(labels[label] == label <= address for address, label in labels.items())

    volumes = Counter(labels[address] for payment in payments for address in payment)
    intra_community_fraction = np.mean(
        [labels[src] == labels[dst] for src, dst in payments]
    )
    null_model_fraction = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert intra_community_fraction - null_model_fraction >= least


def test_empty_ledger_has_no_communities(spark, empty_ledger):
    assert collect_rows(network.address_communities(spark, empty_ledger)) == []
