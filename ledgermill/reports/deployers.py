"""Identify the deployer of each contract.

A creation transaction doesn't include the new contract's address, so the two are joined on block
number and bytecode hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.unions import count_reachable_elements
from ledgermill.sources.feed import distinct_addresses, drop_superseded
from ledgermill.sources.tables import CONTRACTS, LISTINGS, TXS
from ledgermill.storage.scratch import checkpoint, save


def find_deployers(
    contracts: DataFrame, txs: DataFrame, listings: DataFrame
) -> DataFrame:
    """Match each contract ``address`` to the senders that deployed its bytecode in its block.

    ``candidates`` counts those senders. If there is exactly one, it is the ``deployer``, returned
    with the matching ``code_hash`` (SHA-256, the smallest if several match), its
    ``deployer_contracts`` count and a ``scam_linked`` flag (a listed scam address, or ever paid by
    one). Otherwise those four columns are null.
    """
    is_creation = (
        F.isnull("to_address") & all_not_null("from_address") & _has_code("input_data")
    )
    creation_txs = txs.where(is_creation).select(
        "tx_hash",
        "loaded_at",
        _deployment_key("input_data"),
        F.col("from_address").alias("deployer"),
    )
    creations = save(
        drop_superseded(creation_txs, txs).select("origin", "deployer").distinct()
    )
    contract_keys = save(
        contracts.where(_has_code("bytecode"))
        .select("address", _deployment_key("bytecode"))
        .distinct()
    )
    # Many senders may deploy the same code in one block, so aggregate to avoid a many-to-many join.
    min_deployers = creations.frame.groupBy("origin").agg(
        F.min("deployer").alias("deployer")
    )
    matches = checkpoint(
        lookup_join(contract_keys.frame, min_deployers, "origin")
        .groupBy("address")
        .agg(
            F.min("deployer").alias("deployer"),
            F.min("origin.code_hash").alias("code_hash"),
        )
        .join(
            count_reachable_elements(contract_keys, creations, "candidates"), "address"
        )
    )
    is_unique_match = F.col("candidates") == 1
    scam_linked = _find_scam_linked_addresses(txs, listings).withColumn(
        "scam_linked", F.lit(True)
    )
    deployers = (
        matches.where(is_unique_match)
        .groupBy("deployer")
        .agg(F.count("*").alias("deployer_contracts"))
        .join(scam_linked, "deployer", "left")
        .fillna({"scam_linked": False})
    )
    enriched = lookup_join(
        matches.where(is_unique_match), deployers, "deployer"
    ).unionByName(
        matches.where(~is_unique_match).select("address", "candidates"),
        allowMissingColumns=True,
    )
    return (
        distinct_addresses(contracts)
        .join(enriched, "address", "left")
        .fillna({"candidates": 0})
        .select(
            "address",
            "candidates",
            "deployer",
            "code_hash",
            "deployer_contracts",
            "scam_linked",
        )
    )


def contract_deployers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each contract's deployer, with its contract count and whether it is scam-linked."""
    return find_deployers(
        *(table.read(spark, data_dir) for table in (CONTRACTS, TXS, LISTINGS))
    )


def _has_code(code_col: str) -> Column:
    return all_not_null("block_number") & ~F.col(code_col).isin("", "0x")


def _deployment_key(code_col: str) -> Column:
    """Build a join key from block number and code hash, as raw bytecode is too large to shuffle."""
    return F.struct("block_number", F.sha2(code_col, 256).alias("code_hash")).alias(
        "origin"
    )


def _find_scam_linked_addresses(txs: DataFrame, listings: DataFrame) -> DataFrame:
    """Return listed scam addresses and the addresses they paid, deduplicated, as ``deployer``."""
    scam_addresses = save(distinct_addresses(listings, "from_address"))
    payments = txs.where((F.col("value") > 0) & all_not_null("to_address")).select(
        "tx_hash", "loaded_at", "from_address", "to_address"
    )
    scam_payments = drop_superseded(
        lookup_join(payments, scam_addresses, "from_address", "left_semi"), txs
    )
    return (
        scam_addresses.frame.union(scam_payments.select("to_address"))
        .toDF("deployer")
        .distinct()
    )
