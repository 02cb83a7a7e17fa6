"""Contract reports: value received, call activity and code similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import DAY_SECONDS, utc_month
from ledgermill.functions.numbers import (
    exact_mean,
    safe_divide,
    sum_or_zero,
    integer_divide,
)
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.ranking import top_k, top_k_per_group
from ledgermill.operators.similarity import find_similar_sets
from ledgermill.reports.addresses import total_by_recipient, total_by_recipient_month
from ledgermill.reports.tallies import read_tallies, sum_measures
from ledgermill.sources.exports import read_lines, read_records
from ledgermill.sources.feed import distinct_addresses
from ledgermill.sources.layouts import CONTRACT
from ledgermill.sources.records import (
    CONTRACT_WIDTH,
    needs_quoting,
    split_valid_and_rejected,
    typed_fields,
)
from ledgermill.sources.tables import CONTRACTS, TXS
from ledgermill.storage.scratch import checkpoint, save

# Calldata starts with 0x followed by the method selector's eight hex digits.
_SELECTOR_LENGTH = 10


def read_exported_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``address`` from every line of the contract export that has six fields."""
    return read_records(spark, data_dir, CONTRACT_WIDTH, "address")


def count_listings(contracts: DataFrame) -> DataFrame:
    """Count rows per address as ``listings``, so duplicate addresses don't fan out in a join."""
    return contracts.groupBy("address").agg(F.count("*").alias("listings"))


def rank_contracts(tallies: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` contract rows by Wei received, with ties broken by address.

    An address listed twice occupies two ranks. Totals are compared exactly before being cast
    to double.
    """
    sort_keys = (F.desc("wei"), "address")
    top_totals = (
        tallies.groupBy("address")
        .agg(F.sum("total_value").alias("wei"))
        .where(all_not_null("wei"))
        .join(count_listings(contracts), "address")
        .orderBy(*sort_keys)
        .limit(k)
        .withColumn(
            "listing", F.explode(F.sequence(F.lit(1), F.least("listings", F.lit(k))))
        )
    )
    total_value = F.col("wei").cast("double").alias("total_value")
    return top_k(top_totals, k, *sort_keys).select("place", "address", total_value)


def top_contracts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Report the top exported contracts by value received."""
    contracts = read_exported_contracts(spark, data_dir)
    return rank_contracts(read_tallies(spark, data_dir), contracts, k)


def top_contracts_recovered(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Report the top exported contracts using quote-aware parsing and deduplicated addresses.

    Naive comma splitting drops every contract that lists several methods. Contracts that
    ``top_contracts`` can never return for this reason are flagged as ``recovered``.
    """
    valid, _ = split_valid_and_rejected(
        read_lines(spark, data_dir, CONTRACT), CONTRACT_WIDTH, quoted=True
    )
    contracts = checkpoint(
        valid.groupBy(*typed_fields(CONTRACT, ["address"])).agg(
            F.bool_and(needs_quoting(CONTRACT)).alias("recovered")
        )
    )
    ranking = rank_contracts(read_tallies(spark, data_dir), contracts, k)
    return (
        ranking.join(contracts, "address")
        .select(*ranking.columns, "recovered")
        .orderBy("place")
    )


def rank_contracts_by_month(
    txs: DataFrame, contracts: DataFrame, k: int = 10
) -> DataFrame:
    """Return each month's top ``k`` contracts by value, with their share of all contract inflow."""
    received = checkpoint(
        total_by_recipient_month(txs).join(
            distinct_addresses(contracts), "address", "left_semi"
        )
    )
    month_totals = received.groupBy("month").agg(
        F.sum("total_value").alias("month_value")
    )
    value_share = safe_divide("total_value", "month_value").alias("value_share")
    return (
        top_k_per_group(received, ["month"], k, F.desc("total_value"), "address")
        .join(month_totals, "month")
        .select("month", "place", "address", "total_value", "tx_count", value_share)
    )


def top_contracts_per_month(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Report the top contracts by value received in each month."""
    return rank_contracts_by_month(
        TXS.read(spark, data_dir), CONTRACTS.read(spark, data_dir), k
    )


def compare_gas_by_tier(txs: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Aggregate monthly call gas for the 'top' ``k`` contracts by all-time value and the 'rest'."""
    monthly_calls = checkpoint(
        txs.groupBy(F.col("to_address").alias("address"), utc_month().alias("month"))
        .agg(
            F.sum("value").alias("value"),
            F.count("gas").alias("tx_count"),
            F.sum("gas").alias("total_gas"),
        )
        .join(distinct_addresses(contracts), "address", "left_semi")
    )
    totals = monthly_calls.groupBy("address").agg(sum_or_zero("value").alias("wei"))
    top_totals = totals.orderBy(F.desc("wei"), "address").limit(k)
    return (
        monthly_calls.where(all_not_null("month") & (F.col("tx_count") > 0))
        .join(top_totals, "address", "left")
        .groupBy(
            "month", F.when(all_not_null("wei"), "top").otherwise("rest").alias("tier")
        )
        .agg(
            F.count("*").alias("contract_count"), *sum_measures("tx_count", "total_gas")
        )
        .withColumn("avg_gas", safe_divide("total_gas", "tx_count"))
    )


def top_contract_gas_vs_rest(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Report monthly call gas for the top contracts by value received versus all others."""
    return compare_gas_by_tier(
        TXS.read(spark, data_dir), CONTRACTS.read(spark, data_dir), k
    )


def find_dormant_contracts(
    txs: DataFrame, contracts: DataFrame, idle_days: int = 180
) -> DataFrame:
    """Find contracts never called, or idle for over ``idle_days`` as of the latest transaction."""
    by_recipient = txs.groupBy(F.col("to_address").alias("address"))
    last_call = F.max("block_timestamp").alias("last_call")
    last_calls = save(by_recipient.agg(last_call), now=F.max("last_call"))
    idle_seconds = F.lit(last_calls.measures["now"]).cast("bigint") - F.col("last_call")
    return (
        distinct_addresses(contracts)
        .join(last_calls.frame, "address", "left")
        .where(F.isnull("last_call") | (idle_seconds > idle_days * DAY_SECONDS))
        .select(
            "address",
            "last_call",
            integer_divide(idle_seconds, DAY_SECONDS).alias("idle_days"),
        )
    )


def dormant_contracts(
    spark: SparkSession, data_dir: str, idle_days: int = 180
) -> DataFrame:
    """Report contracts that were never called or have been idle for over ``idle_days``."""
    return find_dormant_contracts(
        TXS.read(spark, data_dir), CONTRACTS.read(spark, data_dir), idle_days
    )


def group_by_bytecode(contracts: DataFrame, txs: DataFrame) -> DataFrame:
    """Aggregate received totals for each group of two or more contracts with identical bytecode.

    Bytecode is hashed on read, so only its SHA-256 is shuffled. Destroyed contracts ('0x') are
    excluded.
    """
    code_hashes = (
        contracts.where(~F.col("bytecode").isin("", "0x"))
        .select(F.sha2("bytecode", 256).alias("code_hash"), "address")
        .distinct()
    )
    received = total_by_recipient(txs, among=contracts)
    return (
        lookup_join(checkpoint(code_hashes), received, "address", "left")
        .groupBy("code_hash")
        .agg(
            F.count("*").alias("contract_count"),
            F.min("address").alias("first_address"),
            sum_or_zero("tx_count").alias("tx_count"),
            sum_or_zero("total_value").alias("total_value"),
        )
        .where(F.col("contract_count") > 1)
    )


def contract_clone_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contract clones and their combined value received, which per-address rankings hide."""
    return group_by_bytecode(CONTRACTS.read(spark, data_dir), TXS.read(spark, data_dir))


def list_methods(contracts: DataFrame) -> DataFrame:
    """Return the distinct pairs of contract ``address`` and declared method ``selector``."""
    methods = contracts.select("address", F.explode("selectors").alias("selector"))
    return methods.where(all_not_null("selector")).distinct()


def count_method_calls(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute calls, distinct callers, average gas and a ``declared`` flag per contract method.

    Calldata too short to contain a selector is grouped under 'none'.
    """
    prefix = F.substring("input_data", 1, _SELECTOR_LENGTH)
    selector = F.when(F.length(prefix) == _SELECTOR_LENGTH, prefix).otherwise("none")
    calls = txs.where(all_not_null("input_data", "to_address")).select(
        F.col("to_address").alias("address"),
        selector.alias("selector"),
        "from_address",
        "gas",
    )
    declared = list_methods(contracts).withColumn("declared", F.lit(True))
    return (
        lookup_join(calls, distinct_addresses(contracts), "address", "left_semi")
        .groupBy("address", "selector")
        .agg(
            F.count("*").alias("call_count"),
            F.count_distinct("from_address").alias("caller_count"),
            exact_mean("gas").alias("avg_gas"),
        )
        .join(declared, ["address", "selector"], "left")
        .fillna({"declared": False})
    )


def contract_method_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call count, distinct callers and average gas for each called contract method."""
    return count_method_calls(
        TXS.read(spark, data_dir), CONTRACTS.read(spark, data_dir)
    )


def find_similar_interfaces(contracts: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Find all pairs of interfaces whose fraction of shared methods is at least ``similarity``.

    An interface is a set of methods, identified by the smallest address with exactly that set.
    """
    methods = list_methods(contracts).toDF("owner", "element")
    pairs = find_similar_sets(methods, Fraction(similarity).limit_denominator(10_000))
    return pairs.toDF("design_a", "design_b", "shared_methods", "similarity")


def similar_contracts(
    spark: SparkSession, data_dir: str, similarity: float = 0.8
) -> DataFrame:
    """Report contracts with similar method sets to detect near-duplicates."""
    return find_similar_interfaces(CONTRACTS.read(spark, data_dir), similarity)
