"""Reports on individual scams, their victims and their cash-outs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import utc_month
from ledgermill.functions.numbers import sum_or_zero
from ledgermill.functions.text import normalize_address
from ledgermill.operators.asof import with_next_event
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.unions import count_reachable_elements
from ledgermill.reports.addresses import explode_parties, total_by_recipient
from ledgermill.reports.tallies import sum_measures
from ledgermill.sources.feed import distinct_addresses, drop_superseded, is_payment
from ledgermill.sources.tables import LISTINGS, TXS
from ledgermill.storage.scratch import checkpoint, save


def list_scam_addresses(listings: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``scam_id`` and non-null ``address``."""
    return (
        listings.where(all_not_null("address")).select("scam_id", "address").distinct()
    )


def _filter_payments_to(txs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return transactions whose latest version sends a positive value to one of ``addresses``."""
    payments = txs.where(all_not_null("to_address") & (F.col("value") > 0)).selectExpr(
        "tx_hash",
        "loaded_at",
        "from_address",
        "to_address AS address",
        "value",
        "block_timestamp",
    )
    return drop_superseded(
        lookup_join(payments, addresses, "address", "left_semi"), txs
    )


def profile_scams(txs: DataFrame, listings: DataFrame) -> DataFrame:
    """Summarise each scam's addresses, payments, distinct victims, active period and peak month.

    Scams with no payments are included. Only transactions with a positive value are counted, once
    per scam and using their latest version.
    """
    payments = checkpoint(
        _filter_payments_to(txs, distinct_addresses(listings)).where(
            all_not_null("block_timestamp")
        )
    )
    addresses = save(list_scam_addresses(listings))

    monthly_address_totals = payments.groupBy(
        "address", utc_month().alias("month")
    ).agg(
        F.count("*").alias("payment_count"),
        F.sum("value").alias("total_value"),
        F.min("block_timestamp").alias("first_paid"),
        F.max("block_timestamp").alias("last_paid"),
    )
    agg_exprs = [
        *sum_measures("payment_count", "total_value"),
        F.min("first_paid").alias("first_paid"),
        F.max("last_paid").alias("last_paid"),
    ]
    peak_month = F.max_by("month", F.struct("total_value", -F.col("first_paid")))
    scam_totals = (
        lookup_join(addresses.frame, monthly_address_totals, "address")
        .groupBy("scam_id", "month")
        .agg(*agg_exprs)
        .groupBy("scam_id")
        .agg(*agg_exprs, peak_month.alias("peak_month"))
    )
    payers = (
        payments.where(all_not_null("from_address"))
        .select("address", "from_address")
        .distinct()
    )
    return (
        listings.groupBy("scam_id")
        .agg(
            F.count_distinct("address").alias("address_count"),
            F.bool_or(F.col("status").eqNullSafe("Active")).alias("is_active"),
        )
        .join(scam_totals, "scam_id", "left")
        .join(
            count_reachable_elements(addresses, save(payers), "victim_count"),
            "scam_id",
            "left",
        )
        .select(
            "scam_id",
            "address_count",
            "is_active",
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("payment_count", "victim_count", "total_value")
            ),
            "first_paid",
            "last_paid",
            "peak_month",
        )
    )


def scam_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scam's address count, victim count, revenue, active period and peak month."""
    return profile_scams(TXS.read(spark, data_dir), LISTINGS.read(spark, data_dir))


def _aggregate_by_counterparty(
    payments: DataFrame, listings: DataFrame, party_col: str, min_addresses: int
) -> DataFrame:
    """Aggregate payments to or from scam addresses by the unlisted counterparty in ``party_col``.

    Returns the counterparty column, ``address_count``, ``scam_count`` (the number of scams that
    list any of those addresses), ``payment_count`` and ``total_value``.
    """
    pair_totals = checkpoint(
        payments.where(all_not_null(party_col))
        .groupBy(party_col, "address")
        .agg(F.count("*").alias("payment_count"), F.sum("value").alias("total_value"))
    )
    party_totals = save(
        pair_totals.groupBy(party_col)
        .agg(
            F.count("*").alias("address_count"),
            *sum_measures("payment_count", "total_value"),
        )
        .where(F.col("address_count") >= min_addresses)
        .join(distinct_addresses(listings, party_col), party_col, "left_anti")
    )
    party_addresses = lookup_join(
        pair_totals.select(party_col, "address"), party_totals, party_col, "left_semi"
    )
    scam_addresses = list_scam_addresses(listings).select("address", "scam_id")
    scam_counts = count_reachable_elements(
        save(party_addresses), save(scam_addresses), "scam_count"
    )
    return party_totals.frame.join(scam_counts, party_col).select(
        party_col, "address_count", "scam_count", "payment_count", "total_value"
    )


def find_repeat_victims(txs: DataFrame, listings: DataFrame) -> DataFrame:
    """Find each unlisted ``victim`` that paid multiple scam addresses, with its ``total_lost``."""
    payments = _filter_payments_to(txs, distinct_addresses(listings)).withColumnRenamed(
        "from_address", "victim"
    )
    victims = _aggregate_by_counterparty(payments, listings, "victim", min_addresses=2)
    return victims.withColumnRenamed("total_value", "total_lost")


def repeat_scam_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report senders that paid multiple scam addresses, and their total losses."""
    return find_repeat_victims(
        TXS.read(spark, data_dir), LISTINGS.read(spark, data_dir)
    )


def match_next_cashouts(txs: DataFrame, listings: DataFrame) -> DataFrame:
    """As-of join each payment to a scam address with that address's next outgoing payment.

    One cash-out can match many payments. The cash-out columns are null if there is no match.
    """
    party_rows = explode_parties(txs.where(is_payment())).select(
        "tx_hash", "loaded_at", "address", "other", "is_sender", "block_timestamp"
    )
    scam_rows = lookup_join(
        party_rows, distinct_addresses(listings), "address", "left_semi"
    )
    transfers = checkpoint(drop_superseded(scam_rows, txs))
    incoming = transfers.where(~F.col("is_sender"))
    outgoing = transfers.where("is_sender")
    matched = with_next_event(
        incoming, outgoing, ["address"], "block_timestamp", ["tx_hash", "other"]
    )
    return matched.select(
        "tx_hash",
        F.col("address").alias("scam_address"),
        F.col("next_event.tx_hash").alias("cashout_hash"),
        F.col("next_event.other").alias("cashout_to"),
        (F.col("next_event.block_timestamp") - F.col("block_timestamp")).alias(
            "delay_seconds"
        ),
    )


def scam_cashout_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the next cash-out's delay and destination for each payment to a scam address."""
    return match_next_cashouts(
        TXS.read(spark, data_dir), LISTINGS.read(spark, data_dir)
    )


def aggregate_cashouts(txs: DataFrame, listings: DataFrame) -> DataFrame:
    """Count the scam addresses and scams paying each unlisted ``destination``, and sum the value.

    A destination shared by several scams indicates an exchange or a common owner.
    """
    scam_addresses = distinct_addresses(listings)
    payments = txs.where(is_payment()).selectExpr(
        "tx_hash",
        "loaded_at",
        "from_address AS address",
        "to_address AS destination",
        "value",
    )
    cashouts = drop_superseded(
        lookup_join(payments, scam_addresses, "address", "left_semi"), txs
    )
    return _aggregate_by_counterparty(
        cashouts, listings, "destination", min_addresses=1
    )


def scam_cashout_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scam cash-out destinations and the number of scams that share each one."""
    return aggregate_cashouts(TXS.read(spark, data_dir), LISTINGS.read(spark, data_dir))


def audit_address_matching(txs: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate transactions that match a scam address only after normalizing case and whitespace.

    Returns one row per scam and raw listed address with missed matches. Misses are the normalized
    total minus the exact-match total, which avoids a many-to-many join between address variants.
    """
    normalized = normalize_address("address").alias("loose")
    variants = (
        distinct_addresses(listings)
        .select("address", normalized)
        .where(F.col("loose") != "")
    )
    recipient_totals = checkpoint(
        total_by_recipient(txs)
        .select("*", normalized)
        .join(variants.select("loose").distinct(), "loose", "left_semi")
    )
    normalized_totals = recipient_totals.groupBy("loose").agg(
        F.sum("tx_count").alias("loose_count"),
        sum_or_zero("total_value").alias("loose_value"),
    )
    exact_count = F.coalesce("tx_count", F.lit(0))
    missed_matches = (
        variants.join(recipient_totals.drop("loose"), "address", "left")
        .transform(lookup_join, normalized_totals, "loose")
        .select(
            "address",
            exact_count.alias("exact_count"),
            (F.col("loose_count") - exact_count).alias("missed_count"),
            (F.col("loose_value") - F.coalesce("total_value", F.lit(0))).alias(
                "missed_value"
            ),
        )
        .where(F.col("missed_count") > 0)
    )
    missed_by_scam = lookup_join(
        list_scam_addresses(listings), missed_matches, "address"
    )
    return missed_by_scam.select("scam_id", *missed_matches.columns)


def scam_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scam inflow that exact address matching misses due to case or whitespace."""
    return audit_address_matching(
        TXS.read(spark, data_dir), LISTINGS.read(spark, data_dir)
    )
