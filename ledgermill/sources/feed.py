"""Views over the typed feed, which can contain duplicate, late-arriving and incomplete data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.operators.joins import fits_broadcast
from ledgermill.operators.ranking import latest_per_key
from ledgermill.storage.scratch import save

PAYMENT_COLUMNS = ("from_address", "to_address", "value", "block_timestamp")

_FINGERPRINT_ROW_BYTES = 16


def get_latest_transactions(txs: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest record for each ``tx_hash``.

    Apply filters after this step: a later version fully replaces an earlier one, including nulls.
    """
    return latest_per_key(txs, ["tx_hash"], "loaded_at", columns)


def drop_superseded(candidates: DataFrame, txs: DataFrame) -> DataFrame:
    """Deduplicate a subset of the feed, keeping rows that are their transaction's latest version.

    For a small subset this is much cheaper than ``get_latest_transactions``. It reads only hashes
    and load times from the full feed, and shuffles very little if the candidate hashes can be
    broadcast.
    """
    saved_candidates = save(candidates.distinct())
    fingerprint = F.xxhash64("tx_hash").alias("_fingerprint")
    load_times = txs.select("tx_hash", "loaded_at", fingerprint)
    if fits_broadcast(txs.sparkSession, saved_candidates.rows * _FINGERPRINT_ROW_BYTES):
        candidate_fingerprints = F.broadcast(saved_candidates.frame.select(fingerprint))
        load_times = load_times.join(
            candidate_fingerprints, "_fingerprint", "left_semi"
        )
    latest = load_times.groupBy("tx_hash").agg(F.max("loaded_at").alias("loaded_at"))
    return saved_candidates.frame.join(
        latest, ["tx_hash", "loaded_at"], "left_semi"
    ).drop("loaded_at")


def deduplicate_blocks(blocks: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns once per ``block_hash``. Redelivered blocks are exact duplicates."""
    return blocks.select("block_hash", *columns).distinct()


def distinct_addresses(df: DataFrame, output_column: str = "address") -> DataFrame:
    """Return the distinct non-null addresses of a contract or scam table as ``output_column``."""
    return (
        df.where(all_not_null("address"))
        .select(F.col("address").alias(output_column))
        .distinct()
    )


def has_distinct_parties() -> Column:
    """Match transactions whose sender and recipient are non-null and different."""
    return F.col("from_address") != F.col("to_address")


def is_payment() -> Column:
    """Match transactions that have a timestamp and send a positive value to another address."""
    return (
        has_distinct_parties() & (F.col("value") > 0) & all_not_null("block_timestamp")
    )
