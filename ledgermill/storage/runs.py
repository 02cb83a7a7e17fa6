"""The output directory of a job run, and its JSON and CSV results."""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermill.storage.files import join_path
from ledgermill.storage.versions import VersionedFolder, resolve_output_path

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def new_run_id() -> str:
    """Return a UTC timestamp with a random suffix to distinguish runs in the same second."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:6]}"


class Run:
    """The results of one job run, stored under ``<output_root>/<job>_<run_id>``.

    Each result is written by the executors and committed only after the write completes. Reopening
    a run with the same ID gives access to the results committed so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        output_root: str | None = None,
        run_id: str | None = None,
    ) -> None:
        self.spark = spark
        self.run_id = run_id or new_run_id()
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", self.run_id):
            raise ValueError(
                "A run id may hold only letters, digits, '_', '.' and '-'."
            )
        self.folder = resolve_output_path(spark, output_root, f"{job}_{self.run_id}")

    def is_finished(self, name: str) -> bool:
        return bool(self._result(name).versions)

    def location(self, name: str) -> str:
        """Return the directory containing a committed result's files."""
        return self._result(name).current

    def write_json(self, name: str, df: DataFrame) -> None:
        """Write a result as JSON Lines."""
        with self._result(name).new_version() as version_dir:
            df.write.json(version_dir, ignoreNullFields=False)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a result as CSV with a header."""
        with self._result(name).new_version() as version_dir:
            df.write.csv(version_dir, **_CSV_OPTIONS)

    def read_json(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.json(self.location(name), schema, mode="FAILFAST")

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a CSV result with the given schema. Empty strings are read as null."""
        return self.spark.read.csv(
            self.location(name), schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
        )

    def read_lines(self, name: str) -> DataFrame:
        """Read a result's raw lines into the ``value`` column."""
        return self.spark.read.text(self.location(name))

    def _result(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, join_path(self.folder, name))
