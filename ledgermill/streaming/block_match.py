"""Stream-stream join of transactions and blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.operators.frames import union_all
from ledgermill.operators.joins import SkewedJoinSide, fits_broadcast, lookup_join
from ledgermill.operators.ranking import latest_per_key
from ledgermill.sources.tables import BLOCKS, TXS
from ledgermill.storage.batch_log import BatchLog
from ledgermill.storage.files import join_path
from ledgermill.storage.scratch import checkpoint, save
from ledgermill.storage.versions import resolve_output_path
from ledgermill.streaming.repeats import not_yet_stored
from ledgermill.streaming.running import for_each_batch, run_streams

_TX_BLOCK_KEY = ["tx_hash", "block_hash"]
_BLOCK_FIELDS = ["block_number", "miner", "block_timestamp"]
_BLOCK_HEADER_COLUMNS = ["block_hash", *_BLOCK_FIELDS]


def union_feeds(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Union the transaction and block feeds. Block rows have a null ``tx_hash``."""
    return union_all([txs.select(_TX_BLOCK_KEY), blocks.select(_BLOCK_HEADER_COLUMNS)])


class BlockMatchSink:
    """A sink that stores matches, block headers and transactions that arrived before their block.

    Without a watermark, Spark's stream-stream join would keep every transaction in state forever
    and send all of a block's transactions to one task. Here the tables are the only state. Each
    batch appends to them and looks up only the blocks it references; a pending transaction is read
    once, when its block arrives.
    """

    def __init__(self, stream: DataFrame, path: str) -> None:
        schemas = {
            "matched": stream.schema,
            "blocks": stream.select(_BLOCK_HEADER_COLUMNS).schema,
            "early": stream.select(_TX_BLOCK_KEY).schema,
        }
        self._log = BatchLog(
            stream.sparkSession, join_path(path, "rows"), schemas, "block_hash"
        )
        self.writer = for_each_batch(stream, path, self._absorb)

    def read(self) -> DataFrame:
        return self._log.read("matched")

    def _absorb(self, batch: DataFrame, batch_id: int) -> None:
        batch_log = self._log
        if batch_log.has_batch(batch_id):
            return
        incoming_df = checkpoint(batch)
        txs = incoming_df.where(all_not_null("tx_hash")).select(_TX_BLOCK_KEY)
        block_hashes = incoming_df.select("block_hash").distinct()
        known_blocks = save(
            batch_log.near("blocks", block_hashes).join(
                block_hashes, "block_hash", "left_semi"
            )
        ).frame
        new_blocks = save(
            _extract_block_headers(incoming_df).join(
                known_blocks, "block_hash", "left_anti"
            )
        )

        pending_txs = batch_log.near("early", new_blocks.frame)
        resolved_txs = checkpoint(
            lookup_join(pending_txs, new_blocks, "block_hash", "left_semi")
        )
        joined_df = checkpoint(
            _join_block_headers(
                txs.unionByName(resolved_txs), known_blocks, new_blocks.frame
            )
        )
        # Only a transaction that arrives after its block can duplicate an existing match.
        is_new = F.col("is_new")
        late_txs = not_yet_stored(
            joined_df.where(~is_new).drop("is_new"), _TX_BLOCK_KEY, batch_log, "matched"
        )
        tables = {
            "matched": joined_df.where(is_new).drop("is_new").unionByName(late_txs),
            "blocks": new_blocks.frame,
            "early": joined_df.where(is_new.isNull()).select(_TX_BLOCK_KEY),
        }
        batch_log.append(batch_id, tables)


def _extract_block_headers(batch: DataFrame) -> DataFrame:
    """Return one header per block.

    ``block_number`` distinguishes a block row from a transaction with a null ``tx_hash``.
    """
    blocks = batch.where(F.isnull("tx_hash"))
    return latest_per_key(blocks, ["block_hash"], "block_number", _BLOCK_FIELDS)


def _join_block_headers(
    txs: DataFrame, known_blocks: DataFrame, new_blocks: DataFrame
) -> DataFrame:
    """Deduplicate transaction-block pairs and left join them to their block headers.

    ``is_new`` indicates whether the block is new, and is null if the block hasn't arrived.

    If the join has to shuffle by block, deduplication reuses that shuffle. If it broadcasts the
    headers or splits a hot key, duplicates are dropped first, while rows are narrow.
    """
    known_blocks = known_blocks.withColumn("is_new", F.lit(False))
    headers = save(known_blocks.union(new_blocks.withColumn("is_new", F.lit(True))))
    tx_side = SkewedJoinSide(_distinct_within_blocks(txs), "block_hash", counted_on=txs)
    if fits_broadcast(txs.sparkSession, headers.size) or tx_side.has_hot_keys:
        tx_side = SkewedJoinSide(txs.distinct(), "block_hash", counted_on=txs)
    return tx_side.join(headers, "left")


def _distinct_within_blocks(txs: DataFrame) -> DataFrame:
    """Deduplicate like ``distinct``, but leave the rows partitioned and sorted by block."""
    previous_hash = F.lag("tx_hash").over(
        Window.partitionBy("block_hash").orderBy("tx_hash")
    )
    flagged_df = txs.withColumn("is_repeat", F.col("tx_hash").eqNullSafe(previous_hash))
    return flagged_df.where(~F.col("is_repeat")).select(_TX_BLOCK_KEY)


def stream_tx_block_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich each transaction with its block and miner, regardless of arrival order.

    A transaction delivered in two blocks produces two rows, and one whose block never arrives
    produces none.
    """
    stream = union_feeds(TXS.stream(spark, data_dir), BLOCKS.stream(spark, data_dir))
    sink = BlockMatchSink(stream, resolve_output_path(spark, output_dir, "tx_blocks"))
    run_streams(spark, sink.writer, every=every)
    return sink.read()
