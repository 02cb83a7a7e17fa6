"""Stream deduplication."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.storage.batch_log import BatchLog
from ledgermill.storage.files import join_path
from ledgermill.storage.scratch import checkpoint
from ledgermill.streaming.running import for_each_batch


class DeduplicatingSink:
    """A sink that applies ``transform`` and keeps the first row per key, with no lateness limit.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a row resent
    millions of times would overload one task. The batch version does, so each micro-batch is
    deduplicated first, then anti-joined with the stored rows that have the same ``locator`` value.
    Duplicates must have the same value in that column.
    """

    def __init__(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        path: str,
        keys: Sequence[str],
        locator: str,
    ) -> None:
        spark = stream.sparkSession
        schema = transform(spark.read.schema(stream.schema).parquet()).schema
        self._log = BatchLog(spark, join_path(path, "rows"), {"rows": schema}, locator)
        self._derive = transform
        self._keys = list(keys)
        self.writer = for_each_batch(stream, path, self._absorb)

    def read(self) -> DataFrame:
        return self._log.read("rows")

    def _absorb(self, batch: DataFrame, batch_id: int) -> None:
        if not self._log.has_batch(batch_id):
            new_df = not_yet_stored(self._derive(batch), self._keys, self._log, "rows")
            self._log.append(batch_id, {"rows": new_df})


def not_yet_stored(
    rows: DataFrame, keys: Sequence[str], batch_log: BatchLog, table: str
) -> DataFrame:
    """Return one row for each key not already in the table. Key comparison is null-safe."""
    deduped_df = checkpoint(rows.dropDuplicates(list(keys)))
    join_key = F.struct(*keys).alias("_key")
    stored_keys = batch_log.near(table, deduped_df).select(join_key)
    return (
        deduped_df.select("*", join_key)
        .join(stored_keys, "_key", "left_anti")
        .drop("_key")
    )
