"""Per-address reports on sent and received transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import DAY_SECONDS, utc_day, utc_month
from ledgermill.functions.numbers import safe_divide, sum_or_zero
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.near_match import MatchTolerance, find_first_near_match
from ledgermill.operators.short_keys import FingerprintedTable
from ledgermill.sources.feed import (
    PAYMENT_COLUMNS,
    distinct_addresses,
    drop_superseded,
    is_payment,
    get_latest_transactions,
)
from ledgermill.sources.tables import TXS
from ledgermill.storage.scratch import checkpoint

# A round trip is a payment returned within a week, with a value that differs by at most 5%.
ROUND_TRIP_TOLERANCE = MatchTolerance(max_delay=7 * DAY_SECONDS, parts=20)


def total_by_recipient(txs: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Compute ``tx_count`` and exact ``total_value`` per recipient ``address``.

    ``among`` restricts the result to that table's addresses. Catalyst pushes the semi join below
    the aggregation if they can be broadcast. Otherwise it runs afterwards, when no skew remains.
    """
    totals = (
        txs.where(all_not_null("to_address"))
        .groupBy(F.col("to_address").alias("address"))
        .agg(F.count("*").alias("tx_count"), sum_or_zero("value").alias("total_value"))
    )
    if among is None:
        return totals
    return totals.join(distinct_addresses(among), "address", "left_semi")


def total_by_recipient_month(txs: DataFrame) -> DataFrame:
    """Compute exact Wei received and transaction count per address and month."""
    return (
        txs.where(all_not_null("to_address", "value", "block_timestamp"))
        .groupBy(F.col("to_address").alias("address"), utc_month().alias("month"))
        .agg(F.sum("value").alias("total_value"), F.count("*").alias("tx_count"))
    )


def explode_parties(txs: DataFrame) -> DataFrame:
    """Explode to one row per non-null party, adding ``address``, ``other`` and ``is_sender``."""

    def build_party(address: Column, counterparty: Column, is_sender: bool) -> Column:
        sender_flag = F.lit(is_sender).alias("is_sender")
        return F.struct(
            address.alias("address"), counterparty.alias("other"), sender_flag
        )

    sender = F.col("from_address")
    recipient = F.col("to_address")
    parties = F.array(
        build_party(sender, recipient, True), build_party(recipient, sender, False)
    )
    return txs.select("*", F.inline(parties)).where(all_not_null("address"))


def profile_addresses(txs: DataFrame) -> DataFrame:
    """Compute sent and received totals, counterparty count and first/last activity per address.

    Transactions are deduplicated to their latest version. A self-payment counts as both sent and
    received. Pre-aggregating to one row per address pair avoids a distinct count of counterparties.
    """

    def sum_by_role(sender_col: str, recipient_col: str) -> Column:
        measure = F.when(F.col("is_sender"), F.col(sender_col)).otherwise(
            F.col(recipient_col)
        )
        return sum_or_zero(measure)

    return (
        explode_parties(_total_by_pair(get_latest_transactions(txs, *PAYMENT_COLUMNS)))
        .groupBy("address")
        .agg(
            sum_by_role("forth_count", "back_count").alias("sent_count"),
            sum_by_role("back_count", "forth_count").alias("received_count"),
            sum_by_role("forth_value", "back_value").alias("sent_value"),
            sum_by_role("back_value", "forth_value").alias("received_value"),
            F.count_if(F.col("other") != F.col("address")).alias("counterparties"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _total_by_pair(txs: DataFrame) -> DataFrame:
    """Aggregate forward (``from_address`` to ``to_address``) and reverse totals per address pair.

    The smaller address becomes ``from_address``. If either is null, the original order is kept.
    """
    sender = F.col("from_address")
    recipient = F.col("to_address")
    value = F.col("value")
    is_reversed = F.coalesce(sender > recipient, F.lit(False))
    return txs.groupBy(
        F.when(is_reversed, recipient).otherwise(sender).alias("from_address"),
        F.when(is_reversed, sender).otherwise(recipient).alias("to_address"),
    ).agg(
        F.count_if(~is_reversed).alias("forth_count"),
        F.count_if(is_reversed).alias("back_count"),
        F.sum(F.when(~is_reversed, value)).alias("forth_value"),
        F.sum(F.when(is_reversed, value)).alias("back_value"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
    )


def address_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an activity summary for every address."""
    return profile_addresses(TXS.read(spark, data_dir))


def compute_running_balances(txs: DataFrame) -> DataFrame:
    """Compute exact ``net_flow`` and running ``balance`` per address and active UTC day.

    Balances start at 0 and exclude fees and rewards, so they may be negative. The running sum
    is computed over daily totals, which limits even a hot address to one row per day.
    """
    fingerprinted = FingerprintedTable(txs, ["from_address", "to_address"])
    transfers = get_latest_transactions(fingerprinted.rows, *PAYMENT_COLUMNS).where(
        all_not_null(*PAYMENT_COLUMNS)
    )
    signed_value = F.when(F.col("is_sender"), -1).otherwise(1) * F.col("value")
    balances = (
        explode_parties(transfers)
        .groupBy("address", utc_day().alias("day"))
        .agg(F.sum(signed_value).alias("net_flow"))
        .withColumn(
            "balance",
            F.sum("net_flow").over(Window.partitionBy("address").orderBy("day")),
        )
    )
    return fingerprinted.restore(balances, "address")


def address_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily net inflow and running balance per address."""
    return compute_running_balances(TXS.read(spark, data_dir))


def compute_cohort_retention(txs: DataFrame) -> DataFrame:
    """Compute monthly retention for sender cohorts defined by their first active month."""
    month, cohort = F.col("month"), F.col("cohort")
    months_since = (
        (F.year(month) - F.year(cohort)) * 12 + F.month(month) - F.month(cohort)
    )
    # Every sender is active in its first month, so that month's count is the cohort size.
    cohort_size = F.max("active_senders").over(Window.partitionBy("cohort_month"))
    return (
        txs.where(all_not_null("from_address", "block_timestamp"))
        .select("from_address", F.trunc(utc_day(), "month").alias("month"))
        .distinct()
        .withColumn("cohort", F.min(month).over(Window.partitionBy("from_address")))
        .groupBy(
            F.substring(cohort.cast("string"), 1, 7).alias("cohort_month"),
            months_since.alias("months_since"),
        )
        .agg(F.count("*").alias("active_senders"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_senders", "cohort_size"))
    )


def sender_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each month's new senders are still active in later months."""
    return compute_cohort_retention(TXS.read(spark, data_dir))


def find_round_trips(
    txs: DataFrame, tolerance: MatchTolerance = ROUND_TRIP_TOLERANCE
) -> DataFrame:
    """Match payments to their first return payment within the time and value ``tolerance``.

    One return may match several payments. Two addresses may transact any number of times, so
    matching uses a search instead of a pairwise join of their payments.
    """
    payments = checkpoint(
        drop_superseded(_filter_bidirectional_payments(txs), txs)
    ).withColumnsRenamed(
        {"tx_hash": "id", "value": "amount", "block_timestamp": "time"}
    )
    reversed_payments = payments.selectExpr(
        "id",
        "to_address AS from_address",
        "from_address AS to_address",
        "amount",
        "time",
    )
    return find_first_near_match(
        payments, reversed_payments, ["from_address", "to_address"], tolerance
    ).select(
        F.col("id").alias("tx_hash"),
        "from_address",
        "to_address",
        F.col("amount").alias("value"),
        F.col("match_id").alias("return_hash"),
        (F.col("match_time") - F.col("time")).alias("delay_seconds"),
    )


def _filter_bidirectional_payments(txs: DataFrame) -> DataFrame:
    """Keep all versions of payments between the few address pairs that have paid each other.

    Pairs are keyed by hash. A collision only adds a few false positives that later match nothing.
    """
    sender = F.col("from_address")
    recipient = F.col("to_address")
    pair_hash = F.xxhash64(
        F.least(sender, recipient), F.greatest(sender, recipient)
    ).alias("pair")
    payments = txs.where(is_payment()).select(
        "tx_hash", "loaded_at", *PAYMENT_COLUMNS, pair_hash
    )
    is_bidirectional = F.bool_or(sender < recipient) & F.bool_or(sender > recipient)
    pairs = (
        payments.groupBy("pair")
        .agg(is_bidirectional.alias("both_ways"))
        .where("both_ways")
    )
    return lookup_join(payments, pairs.select("pair"), "pair", "left_semi").drop("pair")


def round_trip_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments quickly returned at nearly the same value, which inflate volume."""
    return find_round_trips(TXS.read(spark, data_dir))
