"""Append-only Parquet tables for streams, with lookups of previously written rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermill.storage.files import join_path
from ledgermill.storage.parallel import side_by_side
from ledgermill.storage.versions import VersionedFolder

# Number of directories compacted into one at the next level. Part of the storage format.
_MERGED = 8
_MAX_PUSHDOWN_VALUES = 1_000


class BatchLog:
    """A set of tables that each micro-batch, starting at 0, appends to atomically and exactly once.

    Every eighth batch is compacted with the previous seven, every 64th with the previous 63, and so
    on. Both the directory count and the rewrites per row therefore grow logarithmically. Files are
    sorted by the ``locator`` column and have a Bloom filter on it, so lookups skip most rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, StructType],
        locator: str,
    ) -> None:
        self._folder = VersionedFolder(spark, path)
        self._schemas = schemas
        self._locator = locator

    def has_batch(self, batch_id: int) -> bool:
        return batch_id in self._folder.versions

    def read(self, table: str, from_batch: int = 0) -> DataFrame:
        reader = self._folder.spark.read.schema(self._schemas[table])
        return reader.parquet(*_list_batch_folders(self._folder, table, from_batch))

    def near(self, table: str, rows: DataFrame) -> DataFrame:
        """Return a superset of the table's rows whose locator value appears in ``rows``."""
        stored_df = self.read(table)
        locator = F.col(self._locator)
        if not self._folder.versions:
            # Spark optimizes away a join with a known-empty relation, but not a zero-file scan.
            return stored_df.limit(0)
        values = rows.select(locator).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
        if len(values) <= _MAX_PUSHDOWN_VALUES:
            predicate = locator.isin(
                [value for (value,) in values if value is not None]
            )
        else:
            predicate = locator.between(
                *rows.agg(F.min(locator), F.max(locator)).first()
            )
        return stored_df.where(predicate | locator.isNull())

    def append(self, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
        """Commit a new batch's rows for all the tables."""
        first_batch_id = batch_id + 1 - _compacted_batch_count(batch_id)
        spark = self._folder.spark
        with self._folder.new_version(batch_id) as version_dir, side_by_side(
            spark
        ) as submit:
            for name, df in tables.items():
                if first_batch_id < batch_id:
                    compacted_df = df.unionByName(self.read(name, first_batch_id))
                    df = compacted_df.repartitionByRange(self._locator)
                writer = df.sortWithinPartitions(self._locator).write
                writer.option(f"parquet.bloom.filter.enabled#{self._locator}", True)
                writer.option("parquet.bloom.filter.adaptive.enabled", True)
                submit(writer.parquet, join_path(version_dir, name))


def read_batch_log(spark: SparkSession, path: str, table: str = "rows") -> DataFrame:
    """Read a table's committed rows. Safe to call while its stream is running."""
    return spark.read.parquet(
        *_list_batch_folders(VersionedFolder(spark, path), table, 0)
    )


def _list_batch_folders(
    folder: VersionedFolder, table: str, from_batch: int
) -> list[str]:
    paths = []
    batch_id = max(folder.versions, default=-1)
    while batch_id >= from_batch:
        paths.append(join_path(folder.versions[batch_id], table))
        batch_id -= _compacted_batch_count(batch_id)
    return paths


def _compacted_batch_count(batch_id: int) -> int:
    """Return the number of batches compacted into this batch's directory, including itself."""
    batch_count = 1
    while (batch_id + 1) % (batch_count * _MERGED) == 0:
        batch_count *= _MERGED
    return batch_count
