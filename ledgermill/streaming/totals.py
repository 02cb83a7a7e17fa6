"""Streaming aggregations that maintain tables of totals. Late rows update their existing totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import HOUR_SECONDS, utc_month
from ledgermill.functions.numbers import exact_mean, sum_or_zero
from ledgermill.operators.joins import lookup_join
from ledgermill.reports.tallies import sum_measures
from ledgermill.sources.exports import stream_lines
from ledgermill.sources.feed import distinct_addresses
from ledgermill.sources.layouts import TRANSACTION
from ledgermill.sources.records import TX_TIME, parse_valid_records
from ledgermill.sources.tables import CONTRACTS, TXS
from ledgermill.storage.files import join_path
from ledgermill.storage.keyed_table import KeyedTable
from ledgermill.storage.scratch import save
from ledgermill.storage.versions import VersionedFolder, resolve_output_path
from ledgermill.streaming.running import (
    AppendSink,
    UpsertSink,
    for_each_batch,
    run_streams,
)

_LEADERBOARD_SIZE = 10
_WINDOW_SECONDS = HOUR_SECONDS
_SLIDE_SECONDS = 900
_ALLOWED_LATENESS_SECONDS = HOUR_SECONDS
# Partitioning of the output tables.
_CONTRACT_PARTITIONS = 32
_WINDOWS_PER_PARTITION = 10_000


def compute_monthly_averages(txs: DataFrame) -> DataFrame:
    """Return the monthly transaction count and the means of non-null values and gas prices."""
    return txs.groupBy(utc_month().alias("month")).agg(
        F.count("*").alias("tx_count"),
        exact_mean("value").alias("avg_value"),
        exact_mean("gas_price").alias("avg_gas_price"),
    )


def stream_monthly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the monthly count, mean value and mean gas price as export lines arrive."""
    lines = stream_lines(spark, data_dir, TRANSACTION)
    monthly_df = compute_monthly_averages(
        parse_valid_records(lines, TX_TIME, "value", "gas_price", "block_timestamp")
    )
    path = resolve_output_path(spark, output_dir, "monthly_activity")
    sink = UpsertSink(monthly_df, path, "month", part=F.lit("all"))
    run_streams(spark, sink.writer, every=every)
    return sink.read()


def aggregate_by_recipient(txs: DataFrame) -> DataFrame:
    """Aggregate count, value and gas per recipient, skipping null recipients and values."""
    return (
        txs.where(all_not_null("to_address", "value"))
        .groupBy(F.col("to_address").alias("address"))
        .agg(
            F.count("*").alias("tx_count"),
            F.sum("value").alias("total_value"),
            sum_or_zero("gas").alias("total_gas"),
        )
    )


class ContractTotalsSink:
    """Maintain contract totals in ``<path>/rows`` and the top ten by value in ``<path>/leaders``.

    These tables are the only state, so nothing is stored for non-contract recipients. Each batch
    is aggregated before joining to contracts, so even a hot key contributes only one row.
    """

    def __init__(self, txs: DataFrame, contracts: DataFrame, path: str) -> None:
        spark = txs.sparkSession
        schema = aggregate_by_recipient(txs).schema
        partition_expr = F.pmod(F.xxhash64("address"), F.lit(_CONTRACT_PARTITIONS))
        self._totals = KeyedTable(
            spark, join_path(path, "rows"), schema, ["address"], partition_expr
        )
        self._leaders = VersionedFolder(spark, join_path(path, "leaders"))
        self._contracts = save(distinct_addresses(contracts))
        self.writer = for_each_batch(txs, path, self._absorb)

    def read(self) -> DataFrame:
        """Return the contract totals with an ``in_top_ten`` flag."""
        flags = F.broadcast(
            self._top_ten().select("address", F.lit(True).alias("in_top_ten"))
        )
        return (
            self._totals.read()
            .join(flags, "address", "left")
            .fillna({"in_top_ten": False})
        )

    def _top_ten(self) -> DataFrame:
        return (
            self._leaders.read("top_ten")
            if self._leaders.versions
            else self._totals.read([])
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._totals.has_batch(batch_id):
            return
        batch_totals = save(
            lookup_join(
                aggregate_by_recipient(batch_df),
                self._contracts,
                "address",
                "left_semi",
            )
        )
        stored_totals = self._totals.read(self._totals.parts_of(batch_totals.frame))
        updated_totals = (
            lookup_join(
                stored_totals, batch_totals.select("address"), "address", "left_semi"
            )
            .union(batch_totals.frame)
            .groupBy("address")
            .agg(*sum_measures("tx_count", "total_value", "total_gas"))
        )
        if batch_id not in self._leaders.versions:
            # Totals never decrease, so only an updated contract can enter the top ten.
            unchanged_leaders = self._top_ten().join(
                batch_totals.frame, "address", "left_anti"
            )
            ranked_totals = updated_totals.union(unchanged_leaders).orderBy(
                F.desc("total_value"), "address"
            )
            self._leaders.publish(
                {"top_ten": ranked_totals.limit(_LEADERBOARD_SIZE)}, number=batch_id
            )
        self._totals.apply(batch_id, updated_totals)


def stream_contract_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each contract's received value and gas totals, and the top ten."""
    path = resolve_output_path(spark, output_dir, "contract_totals")
    sink = ContractTotalsSink(
        TXS.stream(spark, data_dir), CONTRACTS.read(spark, data_dir), path
    )
    run_streams(spark, sink.writer, every=every)
    return sink.read()


def is_late() -> Column:
    """Flag rows loaded over an hour after their block timestamp, regardless of processing time."""
    deadline_micros = (F.col("block_timestamp") + _ALLOWED_LATENESS_SECONDS) * 1_000_000
    return F.unix_micros("loaded_at") > deadline_micros


def aggregate_gas_price_windows(txs: DataFrame) -> DataFrame:
    """Aggregate gas prices over one-hour windows of block time, sliding every 15 minutes."""
    event_time = F.col("block_timestamp")
    latest_start = event_time - F.pmod(event_time, F.lit(_SLIDE_SECONDS))
    window_starts = F.sequence(
        latest_start - (_WINDOW_SECONDS - _SLIDE_SECONDS),
        latest_start,
        F.lit(_SLIDE_SECONDS),
    )
    return (
        txs.select(F.explode(window_starts).alias("window_start"), "gas_price")
        .groupBy("window_start")
        .agg(
            F.count("*").alias("tx_count"),
            F.min("gas_price").alias("min_gas_price"),
            F.max("gas_price").alias("max_gas_price"),
            exact_mean("gas_price").alias("avg_gas_price"),
        )
    )


def stream_gas_price_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track gas prices over sliding one-hour windows, routing late rows to a separate table."""
    valid_txs = TXS.stream(spark, data_dir).where(
        all_not_null("gas_price", "block_timestamp")
    )
    windows = aggregate_gas_price_windows(valid_txs.where(~is_late()))
    path = resolve_output_path(spark, output_dir, "gas_windows")
    partition_expr = F.floor(
        F.col("window_start") / (_WINDOWS_PER_PARTITION * _SLIDE_SECONDS)
    )
    window_sink = UpsertSink(windows, path, "window_start", partition_expr)
    late_sink = AppendSink(
        valid_txs.where(is_late()), resolve_output_path(spark, output_dir, "late_txs")
    )
    run_streams(spark, window_sink.writer, late_sink.writer, every=every)
    return window_sink.read()
