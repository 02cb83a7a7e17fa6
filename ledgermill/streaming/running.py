"""Exactly-once sinks and helpers for running streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgermill.session import is_local
from ledgermill.settings import SHUFFLE_PARTITIONS
from ledgermill.storage.files import exists, join_path
from ledgermill.storage.keyed_table import KeyedTable

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 1


class AppendSink:
    """A sink that appends a stream's rows as Parquet to ``<path>/rows``."""

    def __init__(self, stream: DataFrame, path: str) -> None:
        self._stream = stream
        self._rows = join_path(path, "rows")
        self.writer = (
            _checkpointed_writer(stream, path)
            .format("parquet")
            .option("path", self._rows)
        )

    def read(self) -> DataFrame:
        spark = self._stream.sparkSession
        paths = [self._rows] if exists(spark, self._rows) else []
        return spark.read.schema(self._stream.schema).parquet(*paths)


class UpsertSink:
    """A sink that upserts streaming aggregate updates into a ``KeyedTable`` at ``<path>/rows``."""

    def __init__(
        self, aggregates: DataFrame, path: str, key: str, part: Column
    ) -> None:
        table_path = join_path(path, "rows")
        self._table = KeyedTable(
            aggregates.sparkSession, table_path, aggregates.schema, [key], part
        )
        self.writer = for_each_batch(aggregates, path, self._upsert).outputMode(
            "update"
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        # The state store only commits fully evaluated batches, so evaluate replayed batches too.
        if self._table.has_batch(batch_id):
            updates.write.format("noop").mode("append").save()
        else:
            self._table.apply(batch_id, updates)


def for_each_batch(
    stream: DataFrame, path: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(df, batch_id)`` at least once per micro-batch."""
    return _checkpointed_writer(stream, path).foreachBatch(process_batch)


def run_streams(
    spark: SparkSession, *writers: DataStreamWriter, every: str | None = None
) -> None:
    """Run streaming queries concurrently until all available data is processed.

    If the trigger interval ``every`` is set, they run until stopped instead. If one query fails,
    the others are stopped and its error is raised.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition opens a state store, and 200 is excessive for a single machine.
        defaults[SHUFFLE_PARTITIONS.key] = str(spark.sparkContext.defaultParallelism)
    queries = []
    try:
        with _session_defaults(spark, defaults):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        # Poll each query in turn to detect a failure while others are still running.
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def _checkpointed_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", join_path(path, "checkpoint")
    )


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. Queries copy them on startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
