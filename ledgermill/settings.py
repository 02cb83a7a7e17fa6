"""Tuning thresholds read from the Spark config. They affect query plans but never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size, in bytes, for broadcasting one side of a join.
BROADCAST_BYTES = IntSetting("spark.ledgermill.broadcastBytes", 32 * 2**20)

# Row count above which a key is treated as skewed and split across tasks.
HOT_KEY_ROWS = IntSetting("spark.ledgermill.hotKeyRows", 50_000)

# Maximum bytes of new files to read per streaming micro-batch.
STREAM_BATCH_BYTES = IntSetting("spark.ledgermill.streamBatchBytes", 4 * 2**30)

# Built-in Spark setting that limits how many tasks a hot key can be split across.
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
