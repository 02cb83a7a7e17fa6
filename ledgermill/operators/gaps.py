"""Gap detection for integer sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null

_CELL_BITS = 14


def find_missing_ranges(
    df: DataFrame, number_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the missing ranges between each key's observed non-negative integers.

    Numbers are grouped into hierarchical buckets, each holding up to 2^14 child buckets. Every gap
    lies between two adjacent siblings at exactly one level, so a window sees at most 2^14 rows
    regardless of sequence length, and missing values are never enumerated.

    Columns: the keys, ``first_missing``, ``last_missing`` and ``missing_count``.
    """
    numbers = df.where(all_not_null(number_col, *keys)).select(*keys, number_col)
    max_number = numbers.agg(F.max(number_col)).first()[0] or 1
    shifts = list(range(0, max_number.bit_length(), _CELL_BITS))

    bucket_id = F.call_function("shiftright", F.col(number_col), F.col("_shift"))
    buckets = (
        numbers.withColumn("_shift", F.explode(F.lit(shifts)))
        .groupBy(*keys, "_shift", bucket_id.alias("_cell"))
        .agg(F.min(number_col).alias("_low"), F.max(number_col).alias("_high"))
    )
    sibling_window = Window.partitionBy(
        *keys, "_shift", F.shiftright("_cell", _CELL_BITS)
    )
    previous_max = F.col("_before")
    current_min = F.col("_low")
    return (
        buckets.withColumn(
            "_before", F.lag("_high").over(sibling_window.orderBy("_cell"))
        )
        .where(current_min - previous_max > 1)
        .select(
            *keys,
            (previous_max + 1).alias("first_missing"),
            (current_min - 1).alias("last_missing"),
            (current_min - previous_max - 1).alias("missing_count"),
        )
    )
