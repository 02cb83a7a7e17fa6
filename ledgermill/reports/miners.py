"""Reports on block production and offered fees by miner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import utc_month
from ledgermill.functions.numbers import safe_divide, sum_or_zero, integer_divide
from ledgermill.operators.ranking import top_k
from ledgermill.reports.blocks import mark_main_chain
from ledgermill.sources.exports import read_records
from ledgermill.sources.feed import deduplicate_blocks, get_latest_transactions
from ledgermill.sources.records import BLOCK_SIZE
from ledgermill.sources.tables import BLOCKS, TXS


def rank_miners(blocks: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` miners by total block size, breaking ties by miner address."""
    by_miner = blocks.where(all_not_null("miner", "size")).groupBy("miner")
    return top_k(
        by_miner.agg(F.sum("size").alias("total_size")),
        k,
        F.desc("total_size"),
        "miner",
    )


def top_miners(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Report the top miners in the block export by total block size."""
    return rank_miners(read_records(spark, data_dir, BLOCK_SIZE, "miner", "size"), k)


def compute_miner_concentration(blocks: DataFrame) -> DataFrame:
    """Compute monthly miner concentration by block size, including orphaned blocks.

    ``concentration`` is the Herfindahl-Hirschman index (sum of squared shares), and
    ``majority_miners`` is the fewest miners whose combined share exceeds 50%.
    """
    size, miner_count = F.col("size"), F.col("miners")
    # Group miners with equal total size into one tier. Since n distinct sizes sum to at least
    # n^2 / 2, a month's window partition has O(sqrt(bytes)) rows, regardless of the miner count.
    size_tiers = (
        deduplicate_blocks(blocks, "miner", "block_timestamp", "size")
        .where(all_not_null("miner", "block_timestamp") & (size > 0))
        .groupBy(utc_month().alias("month"), "miner")
        .agg(F.sum(size).alias("size"))
        .groupBy("month", size)
        .agg(F.count("*").alias("miners"), F.min("miner").alias("miner"))
    )
    month_window = Window.partitionBy("month")
    tier_size = size * miner_count
    total = F.col("total")
    preceding_size = (
        F.sum(tier_size).over(month_window.orderBy(size.desc())) - tier_size
    )
    gap_to_half = integer_divide(total, 2) - F.col("larger_tiers")
    miners_needed = F.when(
        gap_to_half >= 0, F.least(miner_count, integer_divide(gap_to_half, size) + 1)
    )
    return (
        size_tiers.withColumns(
            {
                "total": F.sum(tier_size).over(month_window),
                "larger_tiers": preceding_size,
            }
        )
        .groupBy("month")
        .agg(
            F.sum(miner_count).alias("miner_count"),
            F.max(total).alias("total_size"),
            F.max_by("miner", size).alias("top_miner"),
            F.max(safe_divide(size, total)).alias("top_share"),
            F.sum(miner_count * safe_divide(size, total) ** 2).alias("concentration"),
            F.sum(miners_needed).alias("majority_miners"),
        )
    )


def miner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly concentration of block production among miners."""
    return compute_miner_concentration(BLOCKS.read(spark, data_dir))


def count_orphaned_blocks(blocks: DataFrame) -> DataFrame:
    """Return the count and total size of main-chain and orphaned blocks for each miner."""
    is_main_chain = F.col("on_main")
    size = F.col("size")
    return (
        deduplicate_blocks(blocks, "miner", "size")
        .where(all_not_null("miner"))
        .join(mark_main_chain(blocks), "block_hash")
        .groupBy("miner")
        .agg(
            F.count_if(is_main_chain).alias("main_blocks"),
            sum_or_zero(F.when(is_main_chain, size)).alias("main_size"),
            F.count_if(~is_main_chain).alias("abandoned_blocks"),
            sum_or_zero(F.when(~is_main_chain, size)).alias("abandoned_size"),
            F.avg((~is_main_chain).cast("int")).alias("abandoned_share"),
        )
    )


def miner_abandoned_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each miner's main-chain totals, orphaned block totals and orphan rate."""
    return count_orphaned_blocks(BLOCKS.read(spark, data_dir))


def sum_offered_fees(blocks: DataFrame, txs: DataFrame) -> DataFrame:
    """Aggregate block count, transaction count and offered fees by miner and block month.

    Each transaction is attributed to the block in its latest version. Its offered fee is gas
    limit times gas price, an upper bound on the fee actually paid.
    """
    block_totals = (
        get_latest_transactions(txs, "block_hash", "gas", "gas_price")
        .groupBy("block_hash")
        .agg(
            F.count("*").alias("txs"),
            F.sum(F.col("gas") * F.col("gas_price")).alias("fees"),
        )
    )
    return (
        deduplicate_blocks(blocks, "miner", "block_timestamp")
        .where(all_not_null("miner", "block_timestamp"))
        .join(block_totals, "block_hash", "left")
        .groupBy("miner", utc_month().alias("month"))
        .agg(
            F.count("*").alias("block_count"),
            sum_or_zero("txs").alias("tx_count"),
            sum_or_zero("fees").alias("offered_fees"),
        )
    )


def miner_fee_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly offered fees per miner, an upper bound on its fee revenue."""
    return sum_offered_fees(BLOCKS.read(spark, data_dir), TXS.read(spark, data_dir))
