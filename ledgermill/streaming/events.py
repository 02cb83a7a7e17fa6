"""Streams that append each distinct event once, regardless of how late duplicates arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.dates import utc_month
from ledgermill.operators.joins import lookup_join
from ledgermill.reports.scam_cases import list_scam_addresses
from ledgermill.sources.exports import stream_lines
from ledgermill.sources.layouts import TRANSACTION
from ledgermill.sources.records import TX_TIME, split_valid_and_rejected, typed_fields
from ledgermill.sources.tables import LISTINGS, TXS
from ledgermill.storage.scratch import MaterializedFrame, save
from ledgermill.storage.versions import resolve_output_path
from ledgermill.streaming.repeats import DeduplicatingSink
from ledgermill.streaming.running import AppendSink, run_streams

_INGEST_COLUMNS = (
    "from_address",
    "to_address",
    "value",
    "gas",
    "gas_price",
    "block_timestamp",
)
_ALERT_COLUMNS = ("tx_hash", "scam_id", "to_address", "value")


def type_lines(usable: DataFrame) -> DataFrame:
    """Parse valid lines into typed rows, with each line's SHA-256 ``digest`` for deduplication."""
    digest = F.unhex(F.sha2("line", 256)).alias("digest")
    typed_df = usable.select(
        digest, *typed_fields(TRANSACTION, ["tx_hash", *_INGEST_COLUMNS])
    )
    return typed_df.select(
        "tx_hash", utc_month().alias("month"), *_INGEST_COLUMNS, "digest"
    )


def stream_tx_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest export lines into a typed table, dropping duplicates and quarantining rejects."""
    valid_df, rejected_df = split_valid_and_rejected(
        stream_lines(spark, data_dir, TRANSACTION), TX_TIME
    )
    path = resolve_output_path(spark, output_dir, "ingested_txs")
    tx_sink = DeduplicatingSink(
        valid_df, type_lines, path, ["digest"], locator="block_timestamp"
    )
    reject_sink = AppendSink(
        rejected_df, resolve_output_path(spark, output_dir, "ingest_rejects")
    )
    run_streams(spark, tx_sink.writer, reject_sink.writer, every=every)
    return tx_sink.read().drop("digest")


def raise_alerts(txs: DataFrame, scams: MaterializedFrame) -> DataFrame:
    """Return one alert per positive-value payment for each scam that lists its recipient."""
    payments = txs.where(F.col("value") > 0).select("tx_hash", "to_address", "value")
    return lookup_join(payments, scams, "to_address").select(*_ALERT_COLUMNS)


def stream_scam_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit alerts for payments to listed scam addresses, ignoring duplicate deliveries."""
    addresses = list_scam_addresses(LISTINGS.read(spark, data_dir))
    build_alerts = partial(
        raise_alerts, scams=save(addresses.withColumnRenamed("address", "to_address"))
    )
    path = resolve_output_path(spark, output_dir, "scam_alerts")
    sink = DeduplicatingSink(
        TXS.stream(spark, data_dir),
        build_alerts,
        path,
        _ALERT_COLUMNS,
        locator="tx_hash",
    )
    run_streams(spark, sink.writer, every=every)
    return sink.read()
