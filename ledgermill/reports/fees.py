"""Lower and upper bounds on the gas fees actually paid, derived without receipts.

Transactions record only their gas limit, and blocks record only the total gas used by all their
transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.numbers import WEI
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.running_totals import with_exclusive_running_total
from ledgermill.sources.feed import deduplicate_blocks, get_latest_transactions
from ledgermill.sources.tables import BLOCKS, TXS
from ledgermill.storage.scratch import as_table, checkpoint

# Intrinsic gas cost of a simple transfer.
MINIMUM_GAS = 21_000


def compute_fee_bounds(
    blocks: DataFrame, txs: DataFrame, minimum_gas: int = MINIMUM_GAS
) -> DataFrame:
    """Compute each block's minimum and maximum total fee in Wei, given its ``gas_used``.

    Each transaction uses between ``minimum_gas`` and its gas limit. The lower bound allocates gas
    above those minimums to the lowest gas prices first, and the upper bound to the highest.
    ``status`` is 'incomplete' if a required value is null or the transaction count differs from
    the declared count, 'inconsistent' if no such allocation exists, and 'bounded' otherwise. Fees
    are null unless the status is 'bounded'.
    """
    if minimum_gas < 0:
        raise ValueError("The minimum gas can't be negative.")
    price_levels = as_table(
        get_latest_transactions(txs, "block_hash", "gas", "gas_price")
        .groupBy("block_hash", "gas_price")
        .agg(
            F.count("*").alias("tx_count"),
            F.sum(F.col("gas") - minimum_gas).alias("room"),
            F.bool_and(all_not_null("gas", "gas_price")).alias("all_known"),
            F.bool_and(F.col("gas") >= minimum_gas).alias("all_enough"),
        ),
        compression="snappy",
    )
    classified_blocks = checkpoint(_classify_blocks(blocks, price_levels, minimum_gas))
    is_bounded = F.col("status") == "bounded"
    bounded_blocks = classified_blocks.where(is_bounded).select(
        "block_hash", "spare", "block_room"
    )

    def sum_fees(prior_capacity: Column) -> Column:
        extra_gas = F.greatest(
            F.least(F.col("spare") - prior_capacity, F.col("room")), F.lit(0)
        )
        return F.sum((F.col("tx_count") * minimum_gas + extra_gas) * F.col("gas_price"))

    running_totals = with_exclusive_running_total(
        price_levels, ["block_hash"], "gas_price", "room"
    )
    capacity_below = F.col("total_before")
    capacity_above = F.col("block_room") - capacity_below - F.col("room")
    fees = (
        lookup_join(
            running_totals, bounded_blocks, "block_hash", counted_on=price_levels
        )
        .groupBy("block_hash")
        .agg(
            sum_fees(capacity_below).alias("least_fee"),
            sum_fees(capacity_above).alias("greatest_fee"),
        )
    )
    bounds = (
        F.when(is_bounded, F.coalesce(name, F.lit(0))).cast(WEI).alias(name)
        for name in ("least_fee", "greatest_fee")
    )
    return classified_blocks.join(fees, "block_hash", "left").select(
        "block_hash", "status", "tx_count", *bounds
    )


def paid_fee_bounds(
    spark: SparkSession, data_dir: str, minimum_gas: int = MINIMUM_GAS
) -> DataFrame:
    """Report lower and upper bounds on the transaction fees paid in each block."""
    return compute_fee_bounds(
        BLOCKS.read(spark, data_dir), TXS.read(spark, data_dir), minimum_gas
    )


def _classify_blocks(
    blocks: DataFrame, price_levels: DataFrame, minimum_gas: int
) -> DataFrame:
    """Return each block's ``status`` and its gas above the per-transaction minimums.

    ``spare`` is the extra gas used, and ``block_room`` is the extra gas the limits allow.
    """
    block_totals = price_levels.groupBy("block_hash").agg(
        F.sum("tx_count").alias("tx_count"),
        F.sum("room").alias("block_room"),
        F.bool_and("all_known").alias("all_known"),
        F.bool_and("all_enough").alias("all_enough"),
    )
    tx_count_matches = F.col("tx_count").eqNullSafe(F.col("declared_txs"))
    is_complete = all_not_null("gas_used") & tx_count_matches & F.col("all_known")
    is_consistent = F.col("all_enough") & F.col("spare").between(0, F.col("block_room"))
    status = F.when(~is_complete, "incomplete").when(~is_consistent, "inconsistent")
    return (
        deduplicate_blocks(blocks, "gas_used", "declared_txs")
        .join(block_totals, "block_hash", "left")
        .fillna({"tx_count": 0, "block_room": 0, "all_known": True, "all_enough": True})
        .withColumn("spare", F.col("gas_used") - F.col("tx_count") * minimum_gas)
        .withColumn("status", status.otherwise("bounded"))
        .select("block_hash", "status", "tx_count", "spare", "block_room")
    )
