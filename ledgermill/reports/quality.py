"""Data quality reports on the validity, completeness and timeliness of the exports and feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import DAY_SECONDS, HOUR_SECONDS, utc_day, utc_month
from ledgermill.operators.frames import union_all
from ledgermill.operators.gaps import find_missing_ranges
from ledgermill.sources.exports import read_lines
from ledgermill.sources.feed import deduplicate_blocks
from ledgermill.sources.layouts import LAYOUTS, TRANSACTION
from ledgermill.sources.records import (
    RULES,
    TX_TIME,
    ValidationRule,
    has_expected_field_count,
    split_valid_and_rejected,
    typed_fields,
    with_fields,
)
from ledgermill.sources.tables import BLOCKS, TXS


def check_rules(lines: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Count the lines that pass, have the wrong field count or have an invalid number, per rule.

    All rules are evaluated in a single scan. Header lines are not filtered out, so they pass
    rules that check only the field count.
    """

    def build_rule_metrics(rule: ValidationRule) -> Column:
        total_count = F.count("*")
        passed_count = F.count_if(rule.passes())
        well_formed_count = F.count_if(has_expected_field_count(rule.layout))
        return F.struct(
            F.lit(rule.name).alias("rule_name"),
            total_count.alias("total_lines"),
            (total_count - well_formed_count).alias("wrong_width"),
            (well_formed_count - passed_count).alias("bad_number"),
            passed_count.alias("passed"),
        )

    metrics = with_fields(lines).agg(
        F.array(*map(build_rule_metrics, rules)).alias("outcomes")
    )
    return metrics.select(F.inline("outcomes"))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many export lines each of the seven rules accepts and rejects, and why."""
    return union_all(
        check_rules(
            read_lines(spark, data_dir, layout),
            [rule for rule in RULES if rule.layout is layout],
        )
        for layout in LAYOUTS
    )


def reconcile_blocks(blocks: DataFrame, txs: DataFrame) -> DataFrame:
    """Find blocks whose declared transaction count differs from the ingested count.

    ``finding`` is 'no_block' if only the block's transactions were ingested, 'undeclared' if the
    declared count is null, and otherwise 'short' or 'excess'.
    """
    declared_count = F.col("declared_txs")
    actual_count = F.coalesce("found", F.lit(0))
    finding = (
        F.when(F.isnull("delivered"), "no_block")
        .when(declared_count.isNull(), "undeclared")
        .when(actual_count < declared_count, "short")
        .when(actual_count > declared_count, "excess")
    )
    tx_counts = txs.groupBy("block_hash").agg(
        F.count_distinct("tx_hash").alias("found")
    )
    return (
        deduplicate_blocks(blocks, "declared_txs")
        .withColumn("delivered", F.lit(True))
        .join(tx_counts, "block_hash", "full")
        .select(
            "block_hash",
            finding.alias("finding"),
            declared_count,
            actual_count.alias("found_txs"),
        )
        .where(all_not_null("finding"))
    )


def block_tx_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blocks with more or fewer transactions in the feed than they declare."""
    return reconcile_blocks(BLOCKS.read(spark, data_dir), TXS.read(spark, data_dir))


def reconcile_sources(export_txs: DataFrame, feed_txs: DataFrame) -> DataFrame:
    """Count export-only, feed-only, matching and mismatched transactions per month.

    A transaction in both sources is ``agreed`` if any export record matches any feed record on
    sender, recipient, value, gas, gas price and timestamp, and ``disputed`` otherwise. Each
    transaction is counted in the month of its earliest block timestamp.
    """
    compared_fields = F.struct(
        "from_address", "to_address", *TRANSACTION.checked_fields
    )

    def hash_records(df: DataFrame, source_flag: str) -> DataFrame:
        return df.where(all_not_null("tx_hash", "block_timestamp")).select(
            "tx_hash",
            F.xxhash64(F.to_json(compared_fields)).alias("version"),
            "block_timestamp",
            F.lit(True).alias(source_flag),
        )

    in_export = F.col("in_export")
    in_feed = F.col("in_feed")
    agg_exprs = [
        F.bool_or(in_export).alias("in_export"),
        F.bool_or(in_feed).alias("in_feed"),
        F.min("block_timestamp").alias("block_timestamp"),
    ]
    return (
        union_all(
            [hash_records(export_txs, "in_export"), hash_records(feed_txs, "in_feed")]
        )
        .fillna(False)
        .groupBy("tx_hash", "version")
        .agg(*agg_exprs)
        .groupBy("tx_hash")
        .agg(*agg_exprs, F.bool_or(in_export & in_feed).alias("agrees"))
        .groupBy(utc_month().alias("month"))
        .agg(
            F.count_if(~in_feed).alias("export_only"),
            F.count_if(~in_export).alias("feed_only"),
            F.count_if("agrees").alias("agreed"),
            F.count_if(in_export & in_feed & ~F.col("agrees")).alias("disputed"),
        )
    )


def export_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the text export with the feed, as a check before backfilling one from the other."""
    valid_lines, _ = split_valid_and_rejected(
        read_lines(spark, data_dir, TRANSACTION), TX_TIME
    )
    export_txs = valid_lines.select(*typed_fields(TRANSACTION, empty_as_null=True))
    return reconcile_sources(export_txs, TXS.read(spark, data_dir))


def missing_block_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report block number ranges that are missing from the feed and need to be re-exported."""
    return find_missing_ranges(BLOCKS.read(spark, data_dir), "block_number")


def sender_nonce_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each sender's nonces, which indicate transactions missing from the feed.

    Nonces below a sender's minimum are not reported, since the feed starts mid-history.
    """
    return find_missing_ranges(TXS.read(spark, data_dir), "nonce", ["from_address"])


def compute_ingestion_lag(txs: DataFrame) -> DataFrame:
    """Summarise the lag in seconds from block timestamp to first ingestion, by block month."""
    first_arrivals = (
        txs.where(all_not_null("block_timestamp"))
        .groupBy("tx_hash")
        .agg(
            F.min_by("block_timestamp", "loaded_at").alias("block_timestamp"),
            F.unix_seconds(F.min("loaded_at")).alias("loaded"),
        )
    )
    lag = F.col("loaded") - F.col("block_timestamp")
    return first_arrivals.groupBy(utc_month().alias("month")).agg(
        F.count("*").alias("tx_count"),
        F.count_if(lag > HOUR_SECONDS).alias("over_hour"),
        F.count_if(lag > DAY_SECONDS).alias("over_day"),
        F.count_if(utc_day("loaded") > F.last_day(utc_day())).alias("after_month_end"),
        F.max(lag).alias("max_lag"),
        F.avg(lag).alias("avg_lag"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly transaction ingestion lag to determine when a month's metrics are final."""
    return compute_ingestion_lag(TXS.read(spark, data_dir))
