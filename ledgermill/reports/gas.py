"""Reports on transaction gas prices, gas limits and offered fees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import utc_month
from ledgermill.functions.numbers import safe_divide, sum_or_zero
from ledgermill.operators.joins import find_hot_keys, lookup_join
from ledgermill.operators.quantiles import compute_percentiles, with_group_median
from ledgermill.reports.contracts import count_listings, read_exported_contracts
from ledgermill.reports.tallies import read_tallies, sum_measures
from ledgermill.sources.feed import deduplicate_blocks, get_latest_transactions
from ledgermill.sources.tables import BLOCKS, TXS

_PERCENTS = (10, 50, 90, 99)


def summarise_gas_prices(tx_aggregates: DataFrame) -> DataFrame:
    """Compute the monthly sum, count and unweighted mean of the parseable gas prices."""
    total = F.sum("total_gas_price")
    count = F.sum("price_count")
    return (
        tx_aggregates.groupBy("month")
        .agg(
            total.cast("double").alias("total_gas_price"),
            count.alias("tx_count"),
            safe_divide(total, count).alias("avg_gas_price"),
        )
        .where(F.col("tx_count") > 0)
        .orderBy("month")
    )


def monthly_gas_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly total and mean gas price of exported transactions."""
    return summarise_gas_prices(read_tallies(spark, data_dir))


def aggregate_contract_calls(
    tx_aggregates: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Aggregate gas prices for all transactions, and gas for contract calls, by month.

    A call is counted once per matching row in ``contracts``, including duplicates. Transactions
    are pre-aggregated by recipient, so even a hot key contributes one row per month to the join.
    """
    listing_count = F.col("listings")
    return (
        tx_aggregates.groupBy("address", "month")
        .agg(*sum_measures("price_count", "total_gas_price", "gas_count", "total_gas"))
        .join(count_listings(contracts), "address", "left")
        .groupBy("month")
        .agg(
            *sum_measures("price_count", "total_gas_price"),
            sum_or_zero(F.col("gas_count") * listing_count).alias("call_count"),
            sum_or_zero(F.col("total_gas") * listing_count).alias("call_gas"),
        )
    )


def select_contract_gas(monthly_calls: DataFrame) -> DataFrame:
    """Select total and mean gas from ``aggregate_contract_calls`` output, for months with calls."""
    return (
        monthly_calls.where(F.col("call_count") > 0)
        .select(
            "month",
            F.col("call_gas").alias("total_gas"),
            F.col("call_count").alias("tx_count"),
            safe_divide("call_gas", "call_count").alias("avg_gas"),
        )
        .orderBy("month")
    )


def monthly_contract_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly total and mean gas of exported transactions sent to contracts."""
    contracts = read_exported_contracts(spark, data_dir)
    return select_contract_gas(
        aggregate_contract_calls(read_tallies(spark, data_dir), contracts)
    )


def compute_gas_price_percentiles(txs: DataFrame) -> DataFrame:
    """Compute exact gas price percentiles and the gas-weighted mean price per month.

    Percentiles are not interpolated, so each is a price observed in that month.
    """
    priced_txs = txs.where(all_not_null("block_timestamp", "gas_price")).select(
        utc_month().alias("month"), "gas", "gas_price"
    )
    price = F.col("gas_price")
    percentiles = (
        compute_percentiles(priced_txs, ["month"], "gas_price", _PERCENTS)
        .groupBy("month")
        .agg(
            F.max("row_count").alias("tx_count"),
            *(
                F.max(F.when(F.col("pct") == pct, price)).alias(f"p{pct}")
                for pct in _PERCENTS
            ),
        )
    )
    weighted_price = safe_divide(F.sum(F.col("gas") * price), F.sum("gas")).alias(
        "weighted_price"
    )
    return percentiles.join(priced_txs.groupBy("month").agg(weighted_price), "month")


def gas_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly gas price percentiles, which are more robust to outliers than the mean."""
    return compute_gas_price_percentiles(TXS.read(spark, data_dir))


def find_overpayments(txs: DataFrame, factor: int = 10) -> DataFrame:
    """Find transactions whose gas price is at least ``factor`` times their block's median.

    Only blocks with a positive median are considered. ``excess_fee`` is the gas limit times the
    amount by which the price exceeds the median.
    """
    priced_txs = get_latest_transactions(
        txs, "block_hash", "from_address", "gas", "gas_price"
    ).where(all_not_null("gas_price"))
    price = F.col("gas_price")
    median = F.col("median_price")
    hot_keys = find_hot_keys(txs, ["block_hash"])
    return (
        with_group_median(
            priced_txs, ["block_hash"], "gas_price", "median_price", hot_keys
        )
        .where((median > 0) & (price >= F.try_multiply(median, F.lit(factor))))
        .select(
            "tx_hash",
            "block_hash",
            "from_address",
            price,
            median,
            (F.col("gas") * (price - median)).alias("excess_fee"),
        )
    )


def gas_overpayments(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Report transactions with a gas price far above their block's median."""
    return find_overpayments(TXS.read(spark, data_dir), factor)


def split_fees(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Split offered fees into base fees and tips, grouped by block month.

    The base fee is burned and only the tip goes to the miner, so gas price alone overstates miner
    revenue. A null base fee is treated as zero, and the burned amount is capped at the offered
    fee. Uses the latest version of each transaction, excluding those without a gas limit, a gas
    price or a matching block with a timestamp.
    """
    latest_txs = get_latest_transactions(txs, "block_hash", "gas", "gas_price")
    base_fees = deduplicate_blocks(blocks, "block_timestamp", "base_fee").where(
        all_not_null("block_timestamp")
    )
    gas, price = F.col("gas"), F.col("gas_price")
    burned_fees = F.sum(gas * F.least(price, F.coalesce("base_fee", F.lit(0))))
    offered_fees = F.sum(gas * price)
    return (
        lookup_join(
            latest_txs.where(all_not_null(gas, price)),
            base_fees,
            "block_hash",
            counted_on=txs,
        )
        .groupBy(utc_month().alias("month"))
        .agg(
            F.count("*").alias("tx_count"),
            burned_fees.alias("burned"),
            (offered_fees - burned_fees).alias("tips"),
            safe_divide(burned_fees, offered_fees).alias("burned_share"),
        )
    )


def monthly_fee_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly offered fees, split into burned base fees and miner tips."""
    return split_fees(TXS.read(spark, data_dir), BLOCKS.read(spark, data_dir))
