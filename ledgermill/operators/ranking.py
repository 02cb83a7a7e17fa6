"""Top-k and latest-record selection without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName
from ledgermill.storage.scratch import save


def top_k(df: DataFrame, k: int, *order_cols: ColumnOrName) -> DataFrame:
    """Return the first ``k`` rows by ``order_cols``, with a one-based rank in ``place``.

    Each partition keeps only its local top ``k``, and the window sees at most ``k`` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, *order_cols: ColumnOrName
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order_cols``, with a one-based rank in ``place``.

    Each partition is limited to ``k`` rows per group before the shuffle, so a large group is never
    collected in one task. Spark does this automatically for small ``k``; above its threshold, an
    explicit first pass applies the limit.
    """

    def rank_and_limit(rows: DataFrame, *group_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
        return rows.withColumn("place", rank).where(F.col("place") <= k)

    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows_with_partition_id = df.withColumn("_part", F.spark_partition_id())
        df = rank_and_limit(rows_with_partition_id, *keys, "_part").drop("_part")
    return rank_and_limit(df, *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, taking all ``columns`` from the row with the highest ``version_col``.

    Uses an aggregate rather than a window, so duplicates are combined before the shuffle.
    """
    latest = F.max_by(F.struct(*columns), version_col).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def preview_with_row_count(
    df: DataFrame, limit: int, *order_cols: ColumnOrName
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_cols``, with the total count in ``full_rows``."""
    materialized = save(df)
    preview = materialized.frame.orderBy(*order_cols).limit(limit)
    return preview.withColumn("full_rows", F.lit(materialized.rows).cast("bigint"))
