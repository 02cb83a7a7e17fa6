"""Storage footprint of the block hash columns, and potential savings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.numbers import sum_or_zero
from ledgermill.functions.text import count_hex_digits
from ledgermill.operators.frames import union_all
from ledgermill.sources.exports import read_records
from ledgermill.sources.feed import deduplicate_blocks
from ledgermill.sources.layouts import HASH_COLUMNS
from ledgermill.sources.records import BLOCK_WIDTH
from ledgermill.sources.tables import BLOCKS

_BITS_PER_DIGIT = 4


def total_hex_digits(
    blocks: DataFrame, columns: Sequence[str] = HASH_COLUMNS
) -> DataFrame:
    """Return one row with each column's total hex digit count, excluding ``0x`` prefixes."""
    return blocks.agg(
        *(sum_or_zero(count_hex_digits(name)).alias(name) for name in columns)
    )


def block_hex_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hex digit count for each of the five hash columns in the block export."""
    return total_hex_digits(read_records(spark, data_dir, BLOCK_WIDTH, *HASH_COLUMNS))


def compute_storage_savings(digit_counts: DataFrame) -> DataFrame:
    """Compute the bits and bytes saved by dropping each column, and all of them together.

    ``digit_counts`` is the output of ``total_hex_digits``.
    """
    bits = F.col("hex_digits") * _BITS_PER_DIGIT
    return (
        digit_counts.withColumn(
            "total", sum(F.col(name) for name in digit_counts.columns)
        )
        .unpivot([], None, "column_name", "hex_digits")
        .withColumns({"bits_saved": bits, "bytes_saved": bits / 8})
    )


def measure_redundancy(
    blocks: DataFrame, columns: Sequence[str] = HASH_COLUMNS
) -> DataFrame:
    """Profile duplicate values and zero digits in each column.

    ``distinct_digits`` is the dictionary size in hex digits under dictionary encoding, and
    ``top_count`` is the frequency of the most common value.
    """
    value_counts = (
        deduplicate_blocks(blocks, *columns)
        .unpivot([], list(columns), "column_name", "text")
        .where(all_not_null("text"))
        .groupBy("column_name", "text")
        .count()
    )
    # Placeholder rows keep columns with no non-null values in the output, with zero counts.
    placeholders = blocks.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )
    digits = F.substr("text", F.lit(3))
    count = F.col("count")
    zero_count = F.length(digits) - F.length(F.replace(digits, F.lit("0")))
    return (
        union_all([value_counts, placeholders])
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("value_count"),
            F.count("text").alias("distinct_count"),
            F.max(count).alias("top_count"),
            sum_or_zero(F.length(digits) * count).alias("hex_digits"),
            sum_or_zero(zero_count * count).alias("zero_digits"),
            sum_or_zero(F.length(digits)).alias("distinct_digits"),
        )
    )


def hex_column_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates and zero digits per hash column to assess its compression potential."""
    return measure_redundancy(BLOCKS.read(spark, data_dir))
