"""Approximate reports with known error bounds, for metrics that need a large shuffle to be exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import enclosing_periods, utc_month
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.quantiles import compute_percentiles
from ledgermill.operators.ranking import top_k
from ledgermill.operators.sketches import (
    distinct_sketch,
    find_frequent_values,
    merge_salt,
    merge_sketches,
    overlap,
)
from ledgermill.sources.feed import distinct_addresses
from ledgermill.sources.tables import CONTRACTS, TXS
from ledgermill.storage.scratch import checkpoint


def estimate_active_addresses(txs: DataFrame) -> DataFrame:
    """Estimate distinct ``senders`` and ``recipients`` per month, per year and overall.

    The relative error is about 1%. Monthly sketches are merged into the longer periods, so an
    address is counted once per period.
    """
    return (
        txs.where(all_not_null("block_timestamp"))
        .groupBy(utc_month().alias("month"), merge_salt())
        .agg(
            F.count("*").alias("tx_count"),
            distinct_sketch("from_address").alias("senders"),
            distinct_sketch("to_address").alias("recipients"),
        )
        .withColumn("period", F.explode(enclosing_periods("month")))
        .groupBy("period")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.theta_sketch_estimate(merge_sketches("senders")).alias("senders"),
            F.theta_sketch_estimate(merge_sketches("recipients")).alias("recipients"),
        )
    )


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct sender and recipient counts per month, per year and overall."""
    return estimate_active_addresses(TXS.read(spark, data_dir))


def estimate_value_quantiles(
    txs: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate transaction value quantiles, returning one row per month and ``pct``.

    Each quantile is an observed value whose relative rank error is at most ``rank_error``.
    """
    values = txs.where(all_not_null("block_timestamp")).select(
        utc_month().alias("month"), "value"
    )
    quantiles = compute_percentiles(values, ["month"], "value", percents, rank_error)
    return quantiles.toDF("month", "pct", "tx_count", "value_at")


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.005
) -> DataFrame:
    """Report approximate monthly value quantiles, since a few large payments skew the mean."""
    return estimate_value_quantiles(TXS.read(spark, data_dir), rank_error=rank_error)


def find_heavy_recipients(txs: DataFrame, share: float = 0.005) -> DataFrame:
    """Find all addresses receiving at least ``share`` of the transactions with a recipient.

    Counts may be overestimated by up to a tenth of that share, so addresses just below the
    threshold can appear as false positives.
    """
    recipients = txs.select(F.col("to_address").alias("address"))
    return find_frequent_values(recipients, "address", share, error=share / 10)


def heavy_recipients(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Report heavy hitters: addresses that receive a large share of all transactions."""
    return find_heavy_recipients(TXS.read(spark, data_dir), share)


def estimate_caller_overlap(
    txs: DataFrame, contracts: DataFrame, k: int = 20
) -> DataFrame:
    """Estimate pairwise sender intersection and union sizes for the ``k`` most called contracts.

    Senders are aggregated into one sketch per contract, which avoids a self-join on sender.
    """
    calls = txs.where(all_not_null("from_address", "to_address")).select(
        "from_address", F.col("to_address").alias("address")
    )
    call_counts = calls.groupBy("address").count()
    contract_call_counts = call_counts.join(
        distinct_addresses(contracts), "address", "left_semi"
    )
    top_contracts = top_k(contract_call_counts, k, F.desc("count"), "address").drop(
        "count"
    )
    sketches = checkpoint(
        lookup_join(calls, top_contracts, "address")
        .groupBy("place", "address", merge_salt())
        .agg(distinct_sketch("from_address").alias("senders"))
        .groupBy("place", "address")
        .agg(merge_sketches("senders").alias("senders"))
    )
    rank = F.col("place")
    intersection_size, union_size = overlap("senders", "rival_senders")
    return (
        sketches.where(rank > 1)
        .withColumn("rival_place", F.explode(F.sequence(F.lit(1), rank - 1)))
        .join(sketches.toDF("rival_place", "rival", "rival_senders"), "rival_place")
        .select(
            F.least("address", "rival").alias("address_a"),
            F.greatest("address", "rival").alias("address_b"),
            intersection_size.alias("shared_senders"),
            union_size.alias("either_senders"),
        )
    )


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Report the approximate sender overlap for each pair of the most called contracts."""
    return estimate_caller_overlap(
        TXS.read(spark, data_dir), CONTRACTS.read(spark, data_dir), k
    )
