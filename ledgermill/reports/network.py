"""Transaction graph reports: PageRank, connected components, payment rings and communities."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.numbers import ETHER, safe_divide, sum_or_zero
from ledgermill.graph.communities import find_communities
from ledgermill.graph.components import connected_components
from ledgermill.graph.cycles import strongly_connected_components
from ledgermill.graph.edges import Graph, with_endpoint_labels
from ledgermill.graph.pagerank import pagerank
from ledgermill.operators.joins import lookup_join
from ledgermill.sources.feed import (
    has_distinct_parties,
    distinct_addresses,
    get_latest_transactions,
)
from ledgermill.sources.tables import CONTRACTS, LISTINGS, TXS
from ledgermill.storage.scratch import checkpoint, save


def _build_transfer_edges(txs: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and ``value`` for transactions between two different addresses."""
    return txs.where(has_distinct_parties()).selectExpr(
        "from_address AS src", "to_address AS dst", "value"
    )


def compute_address_pagerank(
    txs: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank and degrees per address, with one edge per sender-recipient pair."""
    graph = Graph.from_pairs(_build_transfer_edges(txs).select("src", "dst").distinct())
    return pagerank(graph, damping, tolerance).select(
        F.col("name").alias("address"), "score", "in_degree", "out_degree"
    )


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score addresses by centrality in the payment graph rather than by value received."""
    return compute_address_pagerank(TXS.read(spark, data_dir))


def find_account_components(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Find connected components in the graph of payments between non-contract accounts.

    Each component is identified by its smallest address. Contracts are excluded because a popular
    one would merge all its users into a single component.
    """
    account_edges = all_edges = checkpoint(
        _build_transfer_edges(txs)
        .where(F.col("value") > 0)
        .select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .distinct()
    )
    known_contracts = save(distinct_addresses(contracts))
    for endpoint in ("src", "dst"):
        contract_keys = known_contracts.select(F.col("address").alias(endpoint))
        account_edges = lookup_join(
            account_edges, contract_keys, endpoint, "left_anti", counted_on=all_edges
        )
    graph = Graph.from_pairs(account_edges)
    return graph.name_groups(connected_components(graph.edges)).selectExpr(
        "name AS address", "group AS component_id", "group_size AS component_size"
    )


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report connected components of accounts to separate isolated groups from the main network."""
    return find_account_components(
        TXS.read(spark, data_dir), CONTRACTS.read(spark, data_dir)
    )


def find_payment_rings(txs: DataFrame, min_value: int = 10 * ETHER) -> DataFrame:
    """Find strongly connected components (rings) among payments of at least ``min_value`` Wei.

    Each ring is identified by its smallest address. ``edge_count`` is the number of distinct
    sender-recipient pairs within it.
    """
    large_transfers = _build_transfer_edges(txs).where(
        F.col("value") >= Decimal(min_value)
    )
    graph = Graph.from_pairs(large_transfers.select("src", "dst").distinct())
    # A vertex is in a ring if and only if it has an outgoing edge within its own component.
    members = (
        with_endpoint_labels(
            graph.edges.frame, save(strongly_connected_components(graph.edges))
        )
        .where(F.col("src_label") == F.col("dst_label"))
        .groupBy(F.col("src").alias("id"), F.col("src_label").alias("label"))
        .count()
    )
    return graph.name_groups(members, edge_count=F.sum("count")).selectExpr(
        "name AS address", "group AS ring_id", "group_size AS ring_size", "edge_count"
    )


def payment_rings(
    spark: SparkSession, data_dir: str, min_value: int = 10 * ETHER
) -> DataFrame:
    """Report groups of addresses linked by cycles of large payments, a sign of wash trading."""
    return find_payment_rings(TXS.read(spark, data_dir), min_value)


def detect_address_communities(txs: DataFrame, listings: DataFrame) -> DataFrame:
    """Assign each payer and payee to a community and compute the community's scam exposure.

    Edges are weighted by payment count, using the latest version of each transaction. Returns
    ``address``, ``community_id`` (the smallest member address), ``community_size`` and a
    per-address ``is_scam`` flag. The community-level metrics are ``scam_addresses`` (listed
    members), ``victims`` (unlisted members that paid any listed address), ``victim_share``
    (victims as a fraction of all members) and ``lost_to_scams`` (in Wei).
    """
    weighted_edges = checkpoint(
        _build_transfer_edges(
            get_latest_transactions(txs, "from_address", "to_address", "value")
        )
        .where(F.col("value") > 0)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"), F.sum("value").alias("value"))
    )
    graph = Graph.from_pairs(weighted_edges, stable_ids=True)
    scam_vertices = save(
        graph.vertices.frame.join(distinct_addresses(listings, "name"), "name").select(
            "id", F.lit(True).alias("listed")
        )
    )
    scam_payment_totals = (
        lookup_join(
            graph.edges.frame,
            scam_vertices.select(F.col("id").alias("dst")),
            "dst",
            "left_semi",
        )
        .groupBy(F.col("src").alias("id"))
        .agg(F.sum("value").alias("paid"))
    )
    members = (
        find_communities(graph.edges.select("src", "dst", "weight"))
        .join(scam_vertices.frame, "id", "left")
        .join(scam_payment_totals, "id", "left")
    )
    victim_loss = F.when(F.isnull("listed"), F.col("paid"))
    members_with_stats = graph.name_groups(
        members,
        scam_addresses=F.count("listed"),
        victims=F.count(victim_loss),
        lost_to_scams=sum_or_zero(victim_loss),
    )
    return members_with_stats.select(
        F.col("name").alias("address"),
        F.col("group").alias("community_id"),
        F.col("group_size").alias("community_size"),
        all_not_null("listed").alias("is_scam"),
        "scam_addresses",
        "victims",
        safe_divide("victims", "group_size").alias("victim_share"),
        "lost_to_scams",
    )


def address_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report densely connected address communities and their exposure to scams."""
    return detect_address_communities(
        TXS.read(spark, data_dir), LISTINGS.read(spark, data_dir)
    )
