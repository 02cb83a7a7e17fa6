"""Replace long string keys with bigint fingerprints to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.storage.scratch import save


class FingerprintedTable:
    """A table whose ``rows`` have selected string columns replaced with restorable fingerprints.

    Fingerprints preserve equality and nulls, but not ordering. If any two strings collide, all
    columns are left unchanged. The collision check requires a scan of those columns, which is
    worthwhile when the strings would otherwise go through several shuffles.
    """

    def __init__(self, frame: DataFrame, columns: Sequence[str]) -> None:
        strings = frame.select(F.explode(F.array(*columns)).alias("_text"))
        self._texts = save(strings.where(all_not_null("_text")).distinct())
        fingerprints = self._texts.frame.select(_fingerprint("_text")).distinct()
        self._collide = fingerprints.count() < self._texts.rows
        fingerprinted_df = frame.withColumns(
            {column: _fingerprint(column) for column in columns}
        )
        self.rows = frame if self._collide else fingerprinted_df

    def restore(self, df: DataFrame, key: str) -> DataFrame:
        """Restore the original strings in column ``key`` of a DataFrame with few rows per key.

        A DataFrame that is already partitioned by ``key`` is not shuffled again.
        """
        if self._collide:
            return df
        lookup = self._texts.frame.withColumn(key, _fingerprint("_text")).hint("merge")
        return df.join(lookup, key).withColumn(key, F.col("_text")).select(df.columns)


def _fingerprint(column: str) -> Column:
    return F.when(all_not_null(column), F.xxhash64(column))
