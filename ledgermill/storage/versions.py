"""Versioned directories with atomic commits, so readers never see a partial write."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermill.storage.files import create_marker, join_path, list_names
from ledgermill.storage.parallel import side_by_side
from ledgermill.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

_COMMIT_MARKER_DIR = "_committed"


def resolve_output_path(spark: SparkSession, output_root: str | None, name: str) -> str:
    """Return an output's path under ``output_root``, or under a new scratch directory if unset."""
    return join_path(output_root or new_scratch_path(spark), name)


class VersionedFolder:
    """A directory of numbered versions. Supports only one writer at a time.

    Each attempt writes to ``<path>/<number>-<suffix>`` and commits by creating an empty marker file
    of the same name in ``<path>/_committed``, so interrupted writes are never read.
    ``versions`` maps committed version numbers, in ascending order, to their directories.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.versions = {
            int(name.partition("-")[0]): join_path(path, name)
            for name in list_names(spark, join_path(path, _COMMIT_MARKER_DIR))
        }

    @property
    def current(self) -> str:
        """The directory of the latest committed version."""
        if not self.versions:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        return self.versions[max(self.versions)]

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[str]:
        """Yield a directory to write to, and commit it if the block exits without an error."""
        if number is None:
            number = max(self.versions, default=0) + 1
        name = f"{number:010d}-{uuid.uuid4().hex[:8]}"
        version_dir = join_path(self.path, name)
        yield version_dir
        create_marker(self.spark, join_path(self.path, _COMMIT_MARKER_DIR, name))
        self.versions[number] = version_dir
        log.info("Committed %s", version_dir)

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        partitions: Mapping[str, str] | None = None,
        number: int | None = None,
    ) -> dict[str, DataFrame]:
        """Atomically commit Parquet tables as the next version, and read them back.

        ``partitions`` optionally maps table names to their partition columns.
        """
        with self.new_version(number) as version_dir, side_by_side(
            self.spark
        ) as submit:
            for name, df in tables.items():
                partition_col = (partitions or {}).get(name)
                submit(
                    df.write.parquet,
                    join_path(version_dir, name),
                    partitionBy=partition_col,
                )

        def read_published(name: str, df: DataFrame) -> DataFrame:
            stored_df = self.spark.read.schema(df.schema).parquet(
                join_path(version_dir, name)
            )
            return stored_df.select(*df.columns)

        return {name: read_published(name, df) for name, df in tables.items()}

    def read(self, table: str) -> DataFrame:
        """Read a Parquet table from the current version."""
        return self.spark.read.parquet(join_path(self.current, table))

    def read_all(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read an append-only table across all versions. Requires ``schema`` if none exist yet."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(
            *(join_path(path, table) for path in self.versions.values())
        )


def open_output(
    spark: SparkSession, output_root: str | None, name: str
) -> VersionedFolder:
    return VersionedFolder(spark, resolve_output_path(spark, output_root, name))
