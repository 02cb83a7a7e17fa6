"""Equi-joins that handle key skew on the left side.

If both sides are already aggregated to a few rows per key, a plain ``join`` is enough.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.settings import BROADCAST_BYTES, HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from ledgermill.storage.scratch import MaterializedFrame, save

# Caps the hot key list, which is broadcast. On any cluster, a key beyond the cap has far fewer
# rows than an average task, so it is joined without salting.
_MAX_HOT_KEYS = 250_000
# Enough to spread one key evenly over all tasks. More would only replicate more right-side rows.
_SHARDS_PER_PARTITION = 16
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b(?!:)")


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= BROADCAST_BYTES.of(spark)


def find_hot_keys(
    frame: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> MaterializedFrame:
    """Return the keys with too many rows for one task, and the number of ``_shards`` for each."""
    spark = frame.sparkSession
    rows_per_task = rows_per_task or HOT_KEY_ROWS.of(spark)
    max_shards = _SHARDS_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark)
    num_shards = F.least(F.ceil(F.col("count") / rows_per_task), F.lit(max_shards))
    return save(
        frame.groupBy(*keys)
        .count()
        .where(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select(*keys, num_shards.cast("int").alias("_shards"))
    )


class SkewedJoinSide:
    """The potentially skewed left side of one or more joins on the same keys.

    The right side is broadcast if its measured size is within the threshold. Otherwise, hot keys on
    the left are salted into shards and only the matching right-side rows are replicated to each
    shard, which does not change the result. Adaptive query execution can't be relied on for this:
    it doesn't split a skewed join that directly follows an aggregation.

    Detecting hot keys requires a scan of the left side. If that is expensive, pass a cheaper
    DataFrame with the same hot keys as ``counted_on``.
    """

    def __init__(
        self,
        frame: DataFrame,
        keys: str | Sequence[str],
        counted_on: DataFrame | None = None,
        rows_per_task: int | None = None,
    ) -> None:
        self._frame = frame
        self._keys = [keys] if isinstance(keys, str) else list(keys)
        self._counted_on = frame if counted_on is None else counted_on
        self._rows_per_task = rows_per_task

    def join(
        self, right: DataFrame | MaterializedFrame, how: str = "inner"
    ) -> DataFrame:
        """Join with ``right``, materializing it first if needed to measure its size."""
        materialized = right if isinstance(right, MaterializedFrame) else save(right)
        return self.join_sized(materialized.frame, materialized.size, how)

    def join_sized(
        self, right: DataFrame, size_bytes: int, how: str = "inner"
    ) -> DataFrame:
        """Join with a right side whose size is known to be at most ``size_bytes``."""
        if how not in _JOIN_TYPES:
            raise ValueError(
                f"The join type must be one of {_JOIN_TYPES}, not {how!r}."
            )
        if fits_broadcast(self._frame.sparkSession, size_bytes):
            return self._frame.join(F.broadcast(right), self._keys, how)
        # Without the merge hint, Spark may broadcast either side based on a size estimate. That
        # estimate uses compressed file sizes and ignores exploded arrays, so it can be far too low.
        if not self._hot.rows:
            return self._frame.join(right.hint("merge"), self._keys, how)
        shard_id = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)).alias("_shard")
        replicated = (
            self._with_shard_counts(right)
            .select(*right.columns, shard_id)
            .hint("merge")
        )
        return self._sharded.join(replicated, [*self._keys, "_shard"], how).drop(
            "_shard"
        )

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key has too many rows for one task."""
        return self._hot.rows > 0

    @cached_property
    def _hot(self) -> MaterializedFrame:
        return find_hot_keys(self._counted_on, self._keys, self._rows_per_task)

    @cached_property
    def _sharded(self) -> DataFrame:
        columns = self._frame.columns
        # Unlike a random salt, a hash is deterministic across task retries. Including the partition
        # id spreads duplicate rows across shards.
        hashable_cols = [
            name
            for name, dtype in self._frame.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        salt = F.hash(F.spark_partition_id(), *hashable_cols)
        # Null join keys never match, so those rows can go to any shard.
        shard_id = F.when(
            all_not_null(*self._keys), F.pmod(salt, F.col("_shards"))
        ).otherwise(salt)
        return self._with_shard_counts(self._frame).select(
            *columns, shard_id.alias("_shard")
        )

    def _with_shard_counts(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self._hot.frame), self._keys, "left").fillna(
            {"_shards": 1}
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table with a lookup table of any size. See ``SkewedJoinSide``."""
    return SkewedJoinSide(facts, keys, counted_on).join(lookup, how)
