"""CSV and JSON Lines extracts for downstream consumers, each written to a new run directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import utc_month
from ledgermill.functions.numbers import HUNDRED_ETHER
from ledgermill.operators.joins import lookup_join
from ledgermill.reports.addresses import total_by_recipient_month
from ledgermill.reports.footprint import block_hex_lengths, compute_storage_savings
from ledgermill.reports.scam_inflow import (
    ScamInflow,
    rank_scams,
    select_category_means,
    select_scam_totals,
)
from ledgermill.sources.tables import LISTINGS, TXS
from ledgermill.storage.runs import Run
from ledgermill.storage.scratch import checkpoint


def block_storage_savings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a CSV report of the space saved by dropping the hash columns of the block export."""
    savings = checkpoint(compute_storage_savings(block_hex_lengths(spark, data_dir)))
    Run(spark, "block_storage_savings", output_dir).write_csv("savings", savings)
    return savings


def scam_category_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unit: int = HUNDRED_ETHER,
) -> DataFrame:
    """Write the monthly mean payment for each category in the scam export as CSV."""
    by_category = ScamInflow.from_exports(spark, data_dir).by_category()
    trend = checkpoint(select_category_means(by_category, unit))
    Run(spark, "scam_category_trend", output_dir).write_csv("trend", trend)
    return trend


def scam_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    unit: int = HUNDRED_ETHER,
) -> DataFrame:
    """Write every exported scam's total as CSV and return the top ``k`` scams by mean payment."""
    by_scam = checkpoint(ScamInflow.from_exports(spark, data_dir).by_scam())
    totals = select_scam_totals(by_scam, unit)
    Run(spark, "scam_ranking", output_dir).write_csv("scam_totals", totals)
    return rank_scams(by_scam, k, unit)


def match_scam_payments(txs: DataFrame, listings: DataFrame) -> DataFrame:
    """Join transactions to scam listings on the recipient address, keeping duplicates."""
    payments = txs.where(all_not_null("to_address", "value", "block_timestamp")).select(
        "tx_hash", utc_month().alias("month"), "from_address", "to_address", "value"
    )
    scams = listings.selectExpr("address AS to_address", "scam_id", "category")
    matched = lookup_join(payments, scams, "to_address")
    return matched.select(*payments.columns, "scam_id", "category")


def scam_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every payment to a listed scam address to CSV as an audit trail for the totals."""
    txs = TXS.read(spark, data_dir)
    listings = LISTINGS.read(spark, data_dir)
    payments = checkpoint(match_scam_payments(txs, listings))
    Run(spark, "scam_payments", output_dir).write_csv("payments", payments)
    return payments


def export_recipient_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly totals per recipient address as JSON Lines, exact to the Wei.

    Returns the rows read back from the output files, each with its raw ``json_line``.
    """
    totals = total_by_recipient_month(TXS.read(spark, data_dir))
    run = Run(spark, "export_recipient_months", output_dir)
    run.write_json("recipient_months", totals)
    lines = run.read_lines("recipient_months").toDF("json_line")
    return lines.withColumn("record", F.from_json("json_line", totals.schema)).select(
        "record.*", "json_line"
    )
