"""Monthly and daily ledger activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import enclosing_periods, utc_day, utc_month
from ledgermill.functions.numbers import safe_divide, sum_or_zero
from ledgermill.operators.frames import union_all
from ledgermill.operators.ranking import preview_with_row_count, top_k_per_group
from ledgermill.reports.tallies import read_tallies, sum_measures, to_tallies
from ledgermill.sources.feed import get_latest_transactions
from ledgermill.sources.tables import CONTRACTS, LISTINGS, TXS
from ledgermill.storage.scratch import checkpoint

_DAYS_PER_WEEK = 7


def summarise_months(tallies: DataFrame) -> DataFrame:
    """Compute ``tx_count`` and ``avg_value`` in Wei for each UTC month with transactions.

    The average includes zero values. Unparseable values count only towards ``tx_count``.
    """
    avg_value = safe_divide(F.sum("total_value"), F.sum("value_count")).alias(
        "avg_value"
    )
    return tallies.groupBy("month").agg(*sum_measures("tx_count"), avg_value)


def select_monthly_counts(monthly_stats: DataFrame) -> DataFrame:
    """Select the transaction counts from ``summarise_months``, ordered by month."""
    return monthly_stats.select("month", "tx_count").orderBy("month")


def select_monthly_averages(monthly_stats: DataFrame) -> DataFrame:
    """Select the non-null average values from ``summarise_months``, ordered by month."""
    return (
        monthly_stats.where(all_not_null("avg_value"))
        .select("month", "avg_value")
        .orderBy("month")
    )


def monthly_tx_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of exported transactions per month."""
    return select_monthly_counts(summarise_months(read_tallies(spark, data_dir)))


def monthly_avg_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average value of exported transactions per month."""
    return select_monthly_averages(summarise_months(read_tallies(spark, data_dir)))


def aggregate_by_recipient_kind(
    txs: DataFrame, contracts: DataFrame, listings: DataFrame
) -> DataFrame:
    """Roll up transaction count and value by recipient kind per month, per year and overall.

    The kind is the first match among 'creation' (no recipient), 'scam', 'contract' and
    'account'. Each period also has an 'all' row, whose count is the denominator of ``tx_share``.
    """
    known_addresses = union_all(
        [
            listings.select("address", F.lit(True).alias("is_scam")),
            contracts.select("address", F.lit(False).alias("is_scam")),
        ]
    )
    kind = (
        F.when(F.isnull("address"), "creation")
        .when(F.col("is_scam"), "scam")
        .when(all_not_null("is_scam"), "contract")
        .otherwise("account")
    )
    # The 'all' row has the highest count in its period, so the max is the period total.
    period_count = F.max("tx_count").over(Window.partitionBy("period"))
    return (
        to_tallies(txs)
        .groupBy("address", "month")
        .agg(*sum_measures("tx_count", "total_value"))
        .join(
            known_addresses.groupBy("address").agg(F.max("is_scam").alias("is_scam")),
            "address",
            "left",
        )
        .groupBy("month", kind.alias("kind"))
        .agg(*sum_measures("tx_count", "total_value"))
        .withColumn("period", F.explode(enclosing_periods("month")))
        .withColumn("recipient_kind", F.explode(F.array("kind", F.lit("all"))))
        .groupBy("period", "recipient_kind")
        .agg(*sum_measures("tx_count"), sum_or_zero("total_value").alias("total_value"))
        .withColumn("tx_share", safe_divide("tx_count", period_count))
    )


def recipient_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity by recipient kind: scam, contract, account or creation."""
    return aggregate_by_recipient_kind(
        TXS.read(spark, data_dir),
        CONTRACTS.read(spark, data_dir),
        LISTINGS.read(spark, data_dir),
    )


def summarise_days(txs: DataFrame) -> DataFrame:
    """Compute daily totals and trailing seven-day metrics for every UTC day in the data's range.

    Days without transactions are zero-filled. ``week_avg_gas_price`` is averaged over
    transactions, not days.
    """
    daily_totals = (
        txs.where(all_not_null("block_timestamp"))
        .groupBy(utc_day().alias("day"))
        .agg(
            F.count("*").alias("tx_count"),
            F.sum("value").alias("total_value"),
            F.count("gas_price").alias("price_count"),
            F.sum("gas_price").alias("total_gas_price"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per day.
    day = F.col("day")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead(day).over(Window.orderBy(day)), 1), day
    )
    day_metrics = F.when(
        F.unix_date(day) == F.col("date"), F.struct(*daily_totals.columns)
    )
    date_spine = (
        daily_totals.withColumn("until", fill_end_date)
        .withColumn(
            "date", F.explode(F.sequence(F.unix_date(day), F.unix_date("until")))
        )
        .select("date", day_metrics.alias("own"))
    )
    week_window = Window.orderBy("date").rangeBetween(1 - _DAYS_PER_WEEK, 0)
    week_avg_price = safe_divide(
        F.sum("own.total_gas_price").over(week_window),
        F.sum("own.price_count").over(week_window),
    )
    return date_spine.select(
        F.date_from_unix_date("date").alias("day"),
        F.coalesce("own.tx_count", F.lit(0)).alias("tx_count"),
        F.coalesce("own.total_value", F.lit(0)).alias("total_value"),
        F.coalesce(F.sum("own.tx_count").over(week_window), F.lit(0)).alias(
            "week_tx_count"
        ),
        week_avg_price.alias("week_avg_gas_price"),
    )


def daily_activity_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily activity with trailing seven-day metrics."""
    return summarise_days(TXS.read(spark, data_dir))


def total_gas_by_recipient(txs: DataFrame) -> DataFrame:
    """Compute total gas offered and transaction count per recipient address and month."""
    return (
        txs.where(all_not_null("to_address", "gas", "block_timestamp"))
        .groupBy(F.col("to_address").alias("address"), utc_month().alias("month"))
        .agg(F.sum("gas").alias("total_gas"), F.count("*").alias("tx_count"))
    )


def capped_result_preview(
    spark: SparkSession, data_dir: str, cap: int = 1000
) -> DataFrame:
    """Preview the first ``cap`` rows of gas by recipient and month, with the total row count."""
    return preview_with_row_count(
        total_gas_by_recipient(TXS.read(spark, data_dir)), cap, "address", "month"
    )


def sample_months(txs: DataFrame, per_month: int = 200, seed: int = 0) -> DataFrame:
    """Sample transactions uniformly within each month and add a sampling ``weight``.

    Transactions are ranked by a seeded hash, so the sample is deterministic regardless of row
    order or retries.
    """
    dated_txs = checkpoint(
        get_latest_transactions(txs, "to_address", "value", "block_timestamp")
        .where(all_not_null("block_timestamp"))
        .select("tx_hash", utc_month().alias("month"), "to_address", "value")
    )
    sample_hash = F.xxhash64(F.lit(seed), "tx_hash")
    sampled = top_k_per_group(dated_txs, ["month"], per_month, sample_hash, "tx_hash")
    weight = safe_divide("count", F.least("count", F.lit(per_month))).alias("weight")
    return sampled.join(dated_txs.groupBy("month").count(), "month").select(
        *dated_txs.columns, weight
    )


def monthly_audit_sample(
    spark: SparkSession, data_dir: str, per_month: int = 200, seed: int = 0
) -> DataFrame:
    """Return a reproducible transaction sample, stratified by month, with sampling weights."""
    return sample_months(TXS.read(spark, data_dir), per_month, seed)
