"""A Parquet table that a stream upserts into by key, exactly once per micro-batch."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermill.operators.frames import union_all
from ledgermill.operators.joins import lookup_join
from ledgermill.storage.files import create_file, join_path, list_names, read_file
from ledgermill.storage.scratch import save
from ledgermill.storage.versions import VersionedFolder

_MANIFEST = "_manifest.json"
_PARTITION_PREFIX = "part="


class KeyedTable:
    """A partitioned copy-on-write table where each batch rewrites only the affected partitions.

    ``part`` is the partition expression; its values must contain only letters, digits and hyphens.
    Each batch commits one version under its batch ID, so replays are idempotent. The version's
    ``_manifest.json`` maps each partition to its current directory, which holds only current rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        part: Column,
    ) -> None:
        self._folder = VersionedFolder(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._part = part.cast("string")
        self._parts = (
            _read_manifest(self._folder)["parts"] if self._folder.versions else {}
        )

    def has_batch(self, batch_id: int) -> bool:
        return batch_id in self._folder.versions

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        selected = (
            self._parts if partitions is None else self._parts.keys() & partitions
        )
        return _read_partitions(
            self._folder,
            self._schema,
            [self._parts[partition] for partition in selected],
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        return {
            partition for (partition,) in df.select(self._part).distinct().collect()
        }

    def apply(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Commit a batch's upserts and deletes, unless the batch is already committed."""
        if self.has_batch(batch_id):
            return
        output_df, affected, spark = upserts, set(), self._folder.spark
        if self._parts:
            flagged_df = upserts.withColumn("_stays", F.lit(True))
            changes = save(
                flagged_df if deletes is None else union_all([flagged_df, deletes])
            )
            affected, changed_keys = self.parts_of(changes.frame), changes.select(
                *self._keys
            )
            unchanged_df = lookup_join(
                self.read(affected), changed_keys, self._keys, "left_anti"
            )
            output_df = unchanged_df.unionByName(
                changes.frame.where("_stays").drop("_stays")
            )
        with self._folder.new_version(batch_id) as version_dir:
            partitioned_df = output_df.withColumn("part", self._part).hint(
                "rebalance", "part"
            )
            partitioned_df.write.partitionBy("part").parquet(version_dir)
            partitions = {
                key: path for key, path in self._parts.items() if key not in affected
            }
            for name in list_names(spark, version_dir):
                if name.startswith(_PARTITION_PREFIX):
                    partitions[name.removeprefix(_PARTITION_PREFIX)] = join_path(
                        version_dir.rpartition("/")[2], name
                    )
            manifest = json.dumps(
                {"schema": self._schema.jsonValue(), "parts": partitions}
            )
            create_file(spark, join_path(version_dir, _MANIFEST), [manifest.encode()])
        self._parts = partitions


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table's latest committed version. Safe to call while its stream is running."""
    folder = VersionedFolder(spark, path)
    manifest = _read_manifest(folder)
    return _read_partitions(
        folder, StructType.fromJson(manifest["schema"]), manifest["parts"].values()
    )


def _read_manifest(folder: VersionedFolder) -> dict:
    return json.loads(read_file(folder.spark, join_path(folder.current, _MANIFEST)))


def _read_partitions(
    folder: VersionedFolder, schema: StructType, relative_paths: Iterable[str]
) -> DataFrame:
    paths = (join_path(folder.path, relative_path) for relative_path in relative_paths)
    return folder.spark.read.schema(schema).parquet(*paths)
