"""Additive transaction measures that all core reports aggregate.

A tally is a row with a recipient ``address``, a ``month`` and the counts and totals in
``MEASURES``. Reports only sum tallies, so pre-aggregating them does not change the results.
Several reports can therefore share one scan by reusing the output of ``roll_up_tallies``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import utc_month
from ledgermill.sources.exports import read_records
from ledgermill.sources.layouts import TRANSACTION
from ledgermill.sources.records import TX_TIME

MEASURES = (
    "tx_count",
    "value_count",
    "total_value",
    "price_count",
    "total_gas_price",
    "gas_count",
    "total_gas",
)


def to_tallies(txs: DataFrame) -> DataFrame:
    """Convert each typed export or feed transaction that has a timestamp into a tally.

    Each total has its own count, so an unparseable number is excluded only from the measures that
    depend on it. Gas is counted only for transactions that also have a gas price.
    """
    priced_gas = F.when(all_not_null("gas_price"), F.col("gas"))
    return txs.where(all_not_null("block_timestamp")).select(
        F.col("to_address").alias("address"),
        utc_month().alias("month"),
        F.lit(1).alias("tx_count"),
        all_not_null("value").cast("int").alias("value_count"),
        F.col("value").alias("total_value"),
        all_not_null("gas_price").cast("int").alias("price_count"),
        F.col("gas_price").alias("total_gas_price"),
        all_not_null(priced_gas).cast("int").alias("gas_count"),
        priced_gas.alias("total_gas"),
    )


def read_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one tally per transaction export line that has 15 fields and a valid timestamp."""
    return to_tallies(
        read_records(
            spark, data_dir, TX_TIME, "to_address", *TRANSACTION.checked_fields
        )
    )


def roll_up_tallies(tallies: DataFrame) -> DataFrame:
    """Aggregate tallies by recipient and month."""
    return tallies.groupBy("address", "month").agg(*sum_measures(*MEASURES))


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.sum(name).alias(name) for name in measures]
