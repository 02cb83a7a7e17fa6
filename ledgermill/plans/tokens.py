"""Decode token transfers, which move no Wei and appear only in calldata sent to token contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.wide_numbers import hex_to_decimal, wide_sum
from ledgermill.operators.joins import lookup_join
from ledgermill.sources.feed import distinct_addresses, drop_superseded
from ledgermill.sources.tables import CONTRACTS, TXS
from ledgermill.storage.scratch import as_table
from ledgermill.storage.versions import open_output

TRANSFER_SELECTOR = "0x7c3e91d4"

# A transfer has two arguments of 64 hex digits each: the zero-padded payee and the quantity.
_ARGUMENT_DIGITS = 64
_ADDRESS_DIGITS = 40
_PADDING = "0" * (_ARGUMENT_DIGITS - _ADDRESS_DIGITS)


def decode_transfer_calls(
    txs: DataFrame, contracts: DataFrame, selector: str = TRANSFER_SELECTOR
) -> DataFrame:
    """Return one row per transaction whose latest version calls a token's transfer method.

    Columns: ``tx_hash``, ``token``, ``sender``, ``payee``, ``quantity`` (decimal string),
    ``block_timestamp`` and ``reason`` (null if valid). Invalid calls have a null payee and
    quantity; their reason is the first failed check: 'no_sender', 'length', 'not_hex' or 'padding'.
    """
    calls = txs.where(F.col("input_data").startswith(selector)).select(
        "tx_hash",
        "loaded_at",
        F.col("to_address").alias("token"),
        F.col("from_address").alias("sender"),
        F.substr("input_data", F.lit(len(selector) + 1)).alias("arguments"),
        "block_timestamp",
    )
    tokens = distinct_addresses(contracts.where("is_token"), "token")
    recipients = txs.select(F.col("to_address").alias("token"))
    arguments = F.col("arguments")
    reason = (
        F.when(F.isnull("sender"), "no_sender")
        .when(F.length(arguments) != 2 * _ARGUMENT_DIGITS, "length")
        .when(arguments.rlike("[^0-9a-f]"), "not_hex")
        .when(~arguments.startswith(_PADDING), "padding")
    )
    # Invalid arguments can be very long, so null them out before anything is materialized.
    validated = (
        lookup_join(calls, tokens, "token", "left_semi", counted_on=recipients)
        .withColumn("reason", reason)
        .withColumn("arguments", F.when(F.isnull("reason"), arguments))
    )
    payee = F.substring(arguments, len(_PADDING) + 1, _ADDRESS_DIGITS)
    quantity = F.substring(arguments, _ARGUMENT_DIGITS + 1, _ARGUMENT_DIGITS)
    return drop_superseded(validated, txs).select(
        "tx_hash",
        "token",
        "sender",
        F.concat(F.lit("0x"), payee).alias("payee"),
        hex_to_decimal(quantity).alias("quantity"),
        "block_timestamp",
        "reason",
    )


def compute_net_balances(transfers: DataFrame) -> DataFrame:
    """Compute transfer counts and net ``balance`` (decimal string) per ``token`` and ``holder``.

    A self-transfer counts as both sent and received. Each token's balances sum to 0, so a balance
    can be negative if the holder acquired tokens other than by transfer.
    """
    legs = transfers.selectExpr(
        "token", "quantity", "stack(2, sender, -1, payee, 1) AS (holder, direction)"
    )
    return legs.groupBy("token", "holder").agg(
        F.count_if(F.col("direction") < 0).alias("sent_count"),
        F.count_if(F.col("direction") > 0).alias("received_count"),
        wide_sum("quantity", "direction").alias("balance"),
    )


def token_balances_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selector: str = TRANSFER_SELECTOR,
) -> DataFrame:
    """Decode and write token transfers, and return each holder's exact net balance.

    The tables ``transfers``, ``rejected`` and ``balances`` are published together as one version of
    ``<output_dir>/tokens``, so a rerun replaces them. The feed has no receipts, so every transfer
    is assumed to have succeeded.
    """
    txs = TXS.read(spark, data_dir)
    contracts = CONTRACTS.read(spark, data_dir)
    calls = as_table(
        decode_transfer_calls(txs, contracts, selector), compression="snappy"
    )
    transfers = calls.where(F.isnull("reason")).drop("reason")
    tables = {
        "transfers": transfers,
        "rejected": calls.where(F.isnotnull("reason")).drop("payee", "quantity"),
        "balances": compute_net_balances(transfers),
    }
    return open_output(spark, output_dir, "tokens").publish(tables)["balances"]
