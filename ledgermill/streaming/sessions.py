"""Per-sender sessionization that handles arbitrarily late transactions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import DAY_SECONDS
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.sessions import merge_session_intervals
from ledgermill.sources.tables import TXS
from ledgermill.storage.files import join_path
from ledgermill.storage.keyed_table import KeyedTable
from ledgermill.storage.scratch import checkpoint
from ledgermill.storage.versions import resolve_output_path
from ledgermill.streaming.running import for_each_batch, run_streams

SESSION_GAP_SECONDS = 1_800

_SESSION_KEY = ["from_address", "session_start"]
# The table is partitioned by sender hash bucket and session start period. Sessions longer than one
# period go in separate partitions, so a batch doesn't have to scan all earlier periods for them.
_SENDER_BUCKETS = 4
_PERIOD_SECONDS = 14 * DAY_SECONDS
_LONG_SESSION_PARTITION = "long"


def to_single_tx_sessions(txs: DataFrame) -> DataFrame:
    """Convert each transaction with a non-null sender and timestamp into its own session."""
    return txs.where(all_not_null("from_address", "block_timestamp")).selectExpr(
        "from_address",
        "block_timestamp AS session_start",
        "block_timestamp AS session_end",
        "1L AS tx_count",
        "value AS total_value",
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each sender's sessions that are at most 30 minutes apart."""
    return merge_session_intervals(
        sessions, ["from_address"], SESSION_GAP_SECONDS, ["tx_count", "total_value"]
    )


def absorb_batch(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Merge new transactions into the stored sessions, deleting superseded sessions.

    Reads are pruned to the partitions around the batch's rows, then filtered to sessions that
    overlap their sender's incoming time range, padded by the session gap. A very late row therefore
    costs no more than any other.
    """
    if table.has_batch(batch_id):
        return
    if batch_id == 0:
        table.apply(batch_id, merge_sessions(batch))
        return
    incoming_df = checkpoint(merge_sessions(batch))
    lower_bound = F.col("session_start") - SESSION_GAP_SECONDS
    upper_bound = F.col("session_end") + SESSION_GAP_SECONDS
    periods = F.sequence(
        _period_index(lower_bound) - 1, _period_index(upper_bound)
    ).cast("array<string>")
    partitions = incoming_df.select(
        F.explode(F.transform(F.array_append(periods, _LONG_SESSION_PARTITION), _part))
    ).distinct()
    candidates_df = table.read(partition for (partition,) in partitions.collect())
    sender_bounds = incoming_df.groupBy("from_address").agg(
        F.min(lower_bound).alias("since"), F.max(upper_bound).alias("until")
    )
    existing_df = checkpoint(
        lookup_join(candidates_df, sender_bounds, "from_address")
        .where("session_end >= since AND session_start <= until")
        .drop("since", "until")
    )
    merged_df = checkpoint(merge_sessions(existing_df.unionByName(incoming_df)))
    join_keys = [*_SESSION_KEY, "tx_count"]
    upserts = merged_df.join(existing_df, join_keys, "left_anti")
    deletes = existing_df.join(merged_df, join_keys, "left_anti")
    table.apply(batch_id, upserts, deletes)


def _period_index(timestamp: Column) -> Column:
    return F.floor(timestamp / _PERIOD_SECONDS)


def _part(period: Column) -> Column:
    return F.concat_ws(
        "-", F.pmod(F.xxhash64("from_address"), F.lit(_SENDER_BUCKETS)), period
    )


def stream_sender_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize incoming transactions by sender to detect bots and payout runs.

    Spark's session windows require a watermark, which would drop late rows. Here the output table
    holds the state, so a late row can still extend a session or merge two.
    """
    tx_sessions = to_single_tx_sessions(TXS.stream(spark, data_dir))
    path = resolve_output_path(spark, output_dir, "sender_sessions")
    start = F.col("session_start")
    is_long = F.col("session_end") - start > _PERIOD_SECONDS
    partition_expr = _part(
        F.when(is_long, _LONG_SESSION_PARTITION).otherwise(
            _period_index(start).cast("string")
        )
    )
    table = KeyedTable(
        spark, join_path(path, "rows"), tx_sessions.schema, _SESSION_KEY, partition_expr
    )
    run_streams(
        spark,
        for_each_batch(tx_sessions, path, partial(absorb_batch, table)),
        every=every,
    )
    return table.read()
