"""Scam campaign clustering and fund tracing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.numbers import sum_or_zero
from ledgermill.functions.text import url_host
from ledgermill.graph.components import connected_components
from ledgermill.graph.trails import traverse_temporal_paths
from ledgermill.operators.frames import union_all
from ledgermill.operators.joins import lookup_join
from ledgermill.reports.addresses import total_by_recipient
from ledgermill.sources.feed import is_payment
from ledgermill.sources.tables import CONTRACTS, LISTINGS, TXS
from ledgermill.storage.scratch import checkpoint, save


def cluster_campaigns(listings: DataFrame, txs: DataFrame) -> DataFrame:
    """Assign each scam to a campaign: its connected component over shared addresses or URL hosts.

    The campaign ID is the smallest scam ID in the component. ``campaign_value`` counts each address
    once, even if several scams in the campaign use it.
    """
    labels = connected_components(save(_build_scam_edges(listings))).toDF(
        "scam_id", "label"
    )
    scams = save(
        listings.select("scam_id")
        .distinct()
        .join(labels, "scam_id", "left")
        .select("scam_id", F.coalesce("label", "scam_id").alias("label"))
    )
    addresses = lookup_join(listings.select("scam_id", "address"), scams, "scam_id")
    inflows = lookup_join(
        addresses.select("label", "address").distinct(),
        total_by_recipient(txs, among=listings),
        "address",
    )
    campaigns = (
        union_all([scams.frame, inflows])
        .groupBy("label")
        .agg(
            F.min("scam_id").alias("campaign_id"),
            F.count("scam_id").alias("scam_count"),
            sum_or_zero("total_value").alias("campaign_value"),
        )
    )
    return lookup_join(scams.frame, campaigns, "label").drop("label")


def _build_scam_edges(listings: DataFrame) -> DataFrame:
    """Link scams that share an address or host to their smallest scam ID rather than pairwise."""
    attributes = F.posexplode(F.array("address", url_host("url"))).alias(
        "kind", "trait"
    )
    scam_attributes = listings.select("scam_id", attributes).where(F.col("trait") != "")
    shared_attributes = (
        scam_attributes.groupBy("kind", "trait")
        .agg(F.min("scam_id").alias("dst"), F.max("scam_id").alias("last"))
        .where(F.col("dst") != F.col("last"))
    )
    edges = lookup_join(
        scam_attributes, shared_attributes, ["kind", "trait"]
    ).selectExpr("scam_id AS src", "dst")
    return edges.where(F.col("src") != F.col("dst")).distinct()


def scam_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster scams into campaigns by shared address or host and report each campaign's inflow."""
    return cluster_campaigns(LISTINGS.read(spark, data_dir), TXS.read(spark, data_dir))


def trace_funds(
    txs: DataFrame, listings: DataFrame, contracts: DataFrame, service_senders: int = 50
) -> DataFrame:
    """Find the addresses reachable from scam addresses through time-ordered payments.

    Traversal stops where funds are commingled: at a contract, or at a service with more than
    ``service_senders`` distinct senders. ``hops`` is the shortest path length and ``reached_at``
    is the earliest arrival time.
    """
    payments = checkpoint(
        txs.where(is_payment())
        .selectExpr(
            "from_address AS src", "to_address AS dst", "block_timestamp AS time"
        )
        .distinct()
    )
    services = (
        payments.groupBy(F.col("dst").alias("address"))
        .agg(F.count_distinct("src").alias("senders"))
        .where(F.col("senders") > service_senders)
    )
    sources = listings.select("address", F.lit(True).alias("is_source"))
    # Classify sources and stops. A listed address is a source even if it is a contract or service.
    roles = save(
        union_all([sources, contracts.select("address"), services])
        .where(all_not_null("address"))
        .groupBy("address")
        .agg((F.count("is_source") > 0).alias("is_source"))
    )
    is_source = F.col("is_source")
    sender_roles = roles.select(F.col("address").alias("src"), is_source)
    candidates = lookup_join(payments, sender_roles, "src", "left").where(
        is_source.isNull() | is_source
    )
    # A source can send at any time, so edges into a source are redundant.
    source_dsts = roles.where(is_source).select(F.col("address").alias("dst"))
    edges = checkpoint(
        lookup_join(candidates, source_dsts, "dst", "left_anti", counted_on=payments)
    )
    reachable = traverse_temporal_paths(
        edges.where(is_source), edges.where(is_source.isNull())
    )
    return (
        reachable.withColumnRenamed("id", "address")
        .join(roles.frame, "address", "left")
        .select("address", "hops", "reached_at", is_source.isNotNull().alias("is_stop"))
    )


def scam_fund_tracing(
    spark: SparkSession, data_dir: str, service_senders: int = 50
) -> DataFrame:
    """Trace funds from scam addresses until they reach a contract or a high-traffic service."""
    txs = TXS.read(spark, data_dir)
    listings = LISTINGS.read(spark, data_dir)
    return trace_funds(txs, listings, CONTRACTS.read(spark, data_dir), service_senders)
