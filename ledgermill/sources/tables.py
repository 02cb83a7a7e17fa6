"""Parquet tables in a ledger directory, read with explicit schemas.

Each table is stored at ``<root>/<name>.parquet``, as a single file or a directory of files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ledgermill.settings import STREAM_BATCH_BYTES
from ledgermill.sources.layouts import BLOCK, CONTRACT, SCAM, TRANSACTION
from ledgermill.storage.files import exists, join_path


@dataclass(frozen=True)
class Table:
    name: str
    schema: str

    def exists(self, spark: SparkSession, root: str) -> bool:
        return exists(spark, join_path(root, f"{self.name}.parquet"))

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            join_path(root, f"{self.name}.parquet")
        )

    def stream(self, spark: SparkSession, root: str) -> DataFrame:
        """Stream the table's rows as new files arrive."""
        pattern = stream_glob(root, f"{self.name}.parquet")
        return file_stream_reader(spark).schema(self.schema).parquet(pattern)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes a backlog in size-limited micro-batches."""
    # By default Spark skips files over a week older than the newest one, such as restored files.
    options = {
        "maxBytesPerTrigger": STREAM_BATCH_BYTES.of(spark),
        "maxFileAge": "36500d",
    }
    return spark.readStream.options(**options)


def stream_glob(root: str, name: str) -> str:
    """Build a glob matching only this file or directory, since streams reject plain file paths."""
    return join_path(root, "{" + name + "}")


TXS = Table("ledger_txs", f"{TRANSACTION.schema}, loaded_at timestamp")
BLOCKS = Table("ledger_blocks", BLOCK.schema)
CONTRACTS = Table("ledger_contracts", CONTRACT.schema)
LISTINGS = Table("scam_listings", SCAM.schema)
UPLOADS = Table("old_uploads", "object_path string, body string")
