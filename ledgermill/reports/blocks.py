"""Block utilization and chain structure reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import utc_day
from ledgermill.functions.numbers import exact_mean, safe_divide
from ledgermill.graph.forest import longest_paths
from ledgermill.operators.joins import lookup_join
from ledgermill.sources.feed import deduplicate_blocks
from ledgermill.sources.tables import BLOCKS
from ledgermill.storage.scratch import save


def with_parent(blocks: DataFrame, *columns: str) -> DataFrame:
    """Self-join deduplicated blocks to add a ``parent`` struct of the parent's ``columns``."""
    materialized = save(blocks)
    parent = F.struct(*columns).alias("parent")
    parents = materialized.select(F.col("block_hash").alias("parent_hash"), parent)
    return lookup_join(materialized.frame, parents, "parent_hash", "left")


def compute_daily_utilization(blocks: DataFrame) -> DataFrame:
    """Compute block counts, average size, utilization and average block interval per UTC day.

    Orphaned blocks are included. ``utilization`` is gas used divided by the gas limit, over blocks
    where both are non-null. The interval is the number of seconds since the parent block.
    """
    columns = (
        "parent_hash",
        "block_timestamp",
        "declared_txs",
        "size",
        "gas_used",
        "gas_limit",
    )
    dated_blocks = deduplicate_blocks(blocks, *columns).where(
        all_not_null("block_timestamp")
    )
    has_gas_data = all_not_null("gas_used", "gas_limit")
    gas_used, gas_limit = (
        F.sum(F.when(has_gas_data, F.col(name))) for name in ("gas_used", "gas_limit")
    )
    return (
        with_parent(dated_blocks, "block_timestamp")
        .groupBy(utc_day().alias("day"))
        .agg(
            F.count("*").alias("block_count"),
            F.count_if(F.col("declared_txs") == 0).alias("empty_blocks"),
            exact_mean("size").alias("avg_size"),
            safe_divide(gas_used, gas_limit).alias("utilization"),
            F.avg(F.col("block_timestamp") - F.col("parent.block_timestamp")).alias(
                "avg_interval"
            ),
        )
    )


def block_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily block utilization and average block interval."""
    return compute_daily_utilization(BLOCKS.read(spark, data_dir))


def mark_main_chain(blocks: DataFrame) -> DataFrame:
    """Compute each block's ``root_hash``, ``depth`` and ``on_main`` flag.

    A parent must exist and have a lower block number, so a missing block starts a new tree. A
    tree's main chain is the path to its deepest block, with ties broken by the smallest hash.
    """
    blocks_with_id = deduplicate_blocks(
        blocks, "parent_hash", "block_number"
    ).withColumn("id", F.monotonically_increasing_id())
    parent_id = F.when(
        F.col("parent.block_number") < F.col("block_number"), F.col("parent.id")
    )
    nodes = with_parent(blocks_with_id, "id", "block_number").select(
        "id", F.col("block_hash").alias("name"), parent_id.alias("parent")
    )
    return longest_paths(nodes).toDF("block_hash", "root_hash", "depth", "on_main")


def main_chain_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish main-chain blocks from orphaned ones, which shouldn't be credited to miners."""
    return mark_main_chain(BLOCKS.read(spark, data_dir))
