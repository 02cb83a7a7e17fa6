"""Table maintenance jobs: compaction, backfill and scam list updates.

Each job publishes a new version of its table, so readers see the previous version until the new one
is complete, and an interrupted job is safe to rerun. The input directory is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.ranking import latest_per_key
from ledgermill.sources.exports import read_numbered_lines
from ledgermill.sources.feed import get_latest_transactions
from ledgermill.sources.layouts import SCAM, TRANSACTION
from ledgermill.sources.records import (
    SCAM_WIDTH,
    TX_TIME,
    split_valid_and_rejected,
    typed_fields,
)
from ledgermill.sources.tables import LISTINGS, TXS
from ledgermill.storage.scratch import checkpoint
from ledgermill.storage.versions import open_output

_TX_FIELDS = [name for name in TRANSACTION.names if name != "tx_hash"]
_TX_SUMMARY_COLUMNS = (
    "block_hash",
    "from_address",
    "to_address",
    "value",
    "gas",
    "gas_price",
    "block_timestamp",
)

_SCAM_KEY = ["scam_id", "address"]
# Order matters: these fields also break ties between existing records with the same key.
_SCAM_FIELDS = ["category", "status", "scam_name", "url", "coin", "subcategory"]


def deduplicate_transactions(txs: DataFrame) -> DataFrame:
    """Return each transaction's latest record, with its ``deliveries`` count and ``block_count``.

    A ``block_count`` above 1 means the transaction moved to another block after a chain reorg.
    """
    latest = F.max_by(F.struct(*_TX_FIELDS, "loaded_at"), "loaded_at").alias("latest")
    # A distinct count in the same aggregation would shuffle the wide rows twice. Only the few
    # transactions that don't have exactly one block are joined.
    block_counts = txs.groupBy("tx_hash").agg(
        F.count_distinct("block_hash").alias("block_count")
    )
    return (
        txs.groupBy("tx_hash")
        .agg(latest, F.count("*").alias("deliveries"))
        .transform(
            lookup_join,
            block_counts.where("block_count != 1"),
            "tx_hash",
            "left",
            block_counts,
        )
        .fillna({"block_count": 1})
        .select("tx_hash", "latest.*", "deliveries", "block_count")
    )


def compact_ledger_txs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the feed to one row per transaction, resolving duplicates and chain reorgs."""
    tables = {"transactions": deduplicate_transactions(TXS.read(spark, data_dir))}
    compacted = open_output(spark, output_dir, "compacted_txs").publish(tables)[
        "transactions"
    ]
    return compacted.select(
        "tx_hash", *_TX_SUMMARY_COLUMNS, "deliveries", "block_count"
    )


def upsert_transactions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``existing``. Both must have one row per ``tx_hash``.

    An incoming row replaces the entire existing row, even where its fields are null. ``outcome``
    indicates whether the row was 'inserted', 'replaced' or 'kept'.
    """

    def nest_fields(df: DataFrame, alias: str) -> DataFrame:
        return df.select("tx_hash", F.struct(*_TX_FIELDS).alias(alias))

    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .otherwise("replaced")
    )
    return (
        nest_fields(existing, "old")
        .join(nest_fields(incoming, "new"), "tx_hash", "full")
        .select("tx_hash", F.coalesce(new, old).alias("row"), outcome.alias("outcome"))
        .select("tx_hash", "row.*", "outcome")
    )


def merge_tx_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the stored transaction table from the text export.

    The first merge starts from the feed's latest records, later ones from the table in
    ``output_dir``. The last valid line per hash is kept, and empty fields become null.
    """
    output = open_output(spark, output_dir, "merged_txs")
    if output.versions:
        existing = output.read("transactions")
    else:
        existing = get_latest_transactions(TXS.read(spark, data_dir), *_TX_FIELDS)
    valid, _ = split_valid_and_rejected(
        read_numbered_lines(spark, data_dir, TRANSACTION), TX_TIME
    )
    exported_txs = valid.select(
        "line_id", *typed_fields(TRANSACTION, empty_as_null=True)
    )
    txs_with_hash = exported_txs.where(all_not_null("tx_hash"))
    incoming = latest_per_key(txs_with_hash, ["tx_hash"], "line_id", _TX_FIELDS)
    merged = output.publish({"transactions": upsert_transactions(existing, incoming)})[
        "transactions"
    ]
    return merged.select("tx_hash", "outcome", *_TX_SUMMARY_COLUMNS)


def compare_scam_lists(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``old`` record, current record (``now``) and ``outcome`` per scam and address.

    Change detection compares only category and status. Duplicate keys resolve to the last incoming
    line and to the existing record that sorts first, with nulls last.
    """
    nulls_last_keys = [
        key for name in _SCAM_FIELDS for key in (F.isnull(name), F.col(name))
    ]
    record = F.struct(*_SCAM_FIELDS)
    old = (
        existing.where(all_not_null(*_SCAM_KEY))
        .groupBy(*_SCAM_KEY)
        .agg(
            F.min_by(record, F.struct(*nulls_last_keys)).alias("old"),
            F.max("withdrawn").alias("was_withdrawn"),
        )
    )
    new = (
        incoming.where(all_not_null(*_SCAM_KEY))
        .groupBy(*_SCAM_KEY)
        .agg(F.max_by(record, "line_id").alias("new"))
    )
    outcome = (
        F.when(F.isnull("new"), "withdrawn")
        .when(F.isnull("old") | F.col("was_withdrawn"), "added")
        .when(
            F.expr("old.category <=> new.category AND old.status <=> new.status"),
            "same",
        )
        .otherwise("changed")
    )
    return old.join(new, _SCAM_KEY, "full").select(
        *_SCAM_KEY,
        "old",
        F.coalesce("new", "old").alias("now"),
        outcome.alias("outcome"),
    )


def merge_scam_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a new snapshot of the scam list into the stored list and return the changes.

    Publishes three tables: ``listings``, ``changes`` and ``rejected``. Listings missing from the
    snapshot are soft-deleted by setting ``withdrawn``. The first merge starts from the feed's list,
    later ones from the list in ``output_dir``.
    """
    output = open_output(spark, output_dir, "scam_list")
    if output.versions:
        existing = output.read("listings")
    else:
        existing = LISTINGS.read(spark, data_dir).withColumn("withdrawn", F.lit(False))
    lines = read_numbered_lines(spark, data_dir, SCAM)
    valid, rejected = split_valid_and_rejected(lines, SCAM_WIDTH, quoted=True)
    incoming = valid.select("line_id", *typed_fields(SCAM, empty_as_null=True))

    diff = checkpoint(compare_scam_lists(existing, incoming))
    listings = diff.selectExpr(
        *_SCAM_KEY, "now.*", "outcome = 'withdrawn' AS withdrawn"
    )
    changes = diff.selectExpr(
        *_SCAM_KEY,
        "outcome",
        "now.category",
        "now.status",
        "old.category AS old_category",
        "old.status AS old_status",
    )
    tables = {"listings": listings, "changes": changes, "rejected": rejected}
    return output.publish(tables)["changes"]
