"""Inflows to listed scam addresses, aggregated by category and by scam.

A payment is a transaction joined to a scam row by an exact match on the recipient address, so an
address shared by several scams counts toward each of them. Values are reported in multiples of
``unit`` Wei (100 ether by default) and are converted only after being summed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import month_start
from ledgermill.functions.numbers import HUNDRED_ETHER, wei_to_units, quotient_digits
from ledgermill.operators.joins import fits_broadcast, lookup_join
from ledgermill.operators.ranking import top_k, top_k_per_group
from ledgermill.reports.tallies import read_tallies, to_tallies
from ledgermill.sources.exports import read_records
from ledgermill.sources.feed import distinct_addresses
from ledgermill.sources.records import SCAM_WIDTH
from ledgermill.sources.tables import LISTINGS, TXS
from ledgermill.storage.scratch import save


class ScamInflow:
    """Aggregate payments to listed scam addresses in a single scan of the transactions.

    Totals have the columns ``wei`` and ``tx_count``. Transactions and scam rows are pre-aggregated
    before the join, so hot addresses and duplicate rows do not cause join fan-out.
    """

    def __init__(self, tallies: DataFrame, scams: DataFrame) -> None:
        def aggregate_monthly(df: DataFrame) -> DataFrame:
            totals = (
                F.sum("total_value").alias("wei"),
                F.sum("value_count").alias("tx_count"),
            )
            return (
                df.groupBy("address", "month").agg(*totals).where(F.col("tx_count") > 0)
            )

        saved_scams = save(scams.select("scam_id", "category", "address"))
        self._scams = saved_scams.frame
        # Very few transactions pay a scam, so filter first when a broadcast avoids the shuffle.
        if fits_broadcast(scams.sparkSession, saved_scams.size):
            inflows = aggregate_monthly(
                lookup_join(
                    tallies, saved_scams.select("address"), "address", "left_semi"
                )
            )
        else:
            inflows = aggregate_monthly(tallies).join(
                distinct_addresses(self._scams), "address", "left_semi"
            )
        self._received = save(inflows)

    @classmethod
    def from_exports(cls, spark: SparkSession, data_dir: str) -> ScamInflow:
        return cls(read_tallies(spark, data_dir), read_exported_scams(spark, data_dir))

    def by_category(self) -> DataFrame:
        """Return totals for each ``category`` and ``month`` that has payments."""
        return self._total("category", "month")

    def by_scam(self) -> DataFrame:
        """Return totals for each ``scam_id`` that has payments, across all its addresses."""
        return self._total("scam_id")

    def _total(self, label: str, *period_columns: str) -> DataFrame:
        listing_count = F.col("count")
        return (
            lookup_join(
                self._scams.groupBy("address", label).count(), self._received, "address"
            )
            .groupBy(label, *period_columns)
            .agg(
                *(
                    F.sum(F.col(name) * listing_count).alias(name)
                    for name in ("wei", "tx_count")
                )
            )
        )


def read_exported_scams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID, category and address from each scam export line that has eight fields."""
    return read_records(spark, data_dir, SCAM_WIDTH, "scam_id", "category", "address")


def _total_value(unit: int) -> Column:
    return wei_to_units("wei", unit).alias("total_value")


def _avg_value(unit: int) -> Column:
    return (wei_to_units("wei", unit) / F.col("tx_count")).alias("avg_value")


def _exact_mean() -> Column:
    return quotient_digits("wei", F.col("tx_count"), fraction=True)


def select_category_totals(
    by_category: DataFrame, unit: int = HUNDRED_ETHER
) -> DataFrame:
    """Return the total value and payment count per month and category, sorted by both."""
    columns = ("month", "category", _total_value(unit), "tx_count")
    return by_category.select(*columns).orderBy("month", "category")


def scam_monthly_by_category(
    spark: SparkSession, data_dir: str, unit: int = HUNDRED_ETHER
) -> DataFrame:
    """Report the monthly inflow for each category in the scam export."""
    return select_category_totals(
        ScamInflow.from_exports(spark, data_dir).by_category(), unit
    )


def select_category_means(
    by_category: DataFrame, unit: int = HUNDRED_ETHER
) -> DataFrame:
    """Return the mean payment per ``month_start`` date and category, sorted by both."""
    columns = (month_start("month").alias("month_start"), "category", _avg_value(unit))
    return by_category.select(*columns).orderBy("month_start", "category")


def select_scam_totals(by_scam: DataFrame, unit: int = HUNDRED_ETHER) -> DataFrame:
    """Return the total value and payment count per scam."""
    return by_scam.select("scam_id", _total_value(unit), "tx_count")


def scam_totals(
    spark: SparkSession, data_dir: str, unit: int = HUNDRED_ETHER
) -> DataFrame:
    """Report the total inflow for each scam in the export."""
    return select_scam_totals(ScamInflow.from_exports(spark, data_dir).by_scam(), unit)


def rank_scams(by_scam: DataFrame, k: int = 5, unit: int = HUNDRED_ETHER) -> DataFrame:
    """Return the top ``k`` scams by exact mean payment, breaking ties lexicographically by ID."""
    return top_k(
        by_scam.withColumn("mean", _exact_mean()), k, F.desc("mean"), "scam_id"
    ).select("place", "scam_id", _total_value(unit), "tx_count", _avg_value(unit))


def select_most_lucrative_scams(
    by_scam: DataFrame, unit: int = HUNDRED_ETHER
) -> DataFrame:
    """Return the top scam and its ``best_value`` for each ``measure`` ('avg' and 'total')."""
    is_avg = F.col("measure") == "avg"
    candidates = by_scam.withColumn("measure", F.explode(F.lit(["avg", "total"])))
    candidates = candidates.withColumn("mean", F.when(is_avg, _exact_mean()))
    order_by = (F.desc("mean"), F.when(~is_avg, F.col("wei")).desc(), "scam_id")
    best_value = F.when(is_avg, _avg_value(unit)).otherwise(_total_value(unit))
    top_scams = top_k_per_group(candidates, ["measure"], 1, *order_by)
    return top_scams.select("measure", "scam_id", best_value.alias("best_value"))


def most_lucrative_scam(
    spark: SparkSession, data_dir: str, unit: int = HUNDRED_ETHER
) -> DataFrame:
    """Report the top exported scam by mean payment and by total inflow."""
    return select_most_lucrative_scams(
        ScamInflow.from_exports(spark, data_dir).by_scam(), unit
    )


def get_category_month_ranges(txs: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the first and last payment month per category, without normalizing category names."""
    return (
        ScamInflow(to_tallies(txs), listings.where(all_not_null("category")))
        .by_category()
        .groupBy("category")
        .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    )


def scam_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scam categories that received payments, with the month range of each."""
    return get_category_month_ranges(
        TXS.read(spark, data_dir), LISTINGS.read(spark, data_dir)
    )


def compute_category_running_totals(
    txs: DataFrame, listings: DataFrame, category: str, unit: int = HUNDRED_ETHER
) -> DataFrame:
    """Aggregate one category's payments by month, with a cumulative ``running_value``."""
    monthly = ScamInflow(
        to_tallies(txs), listings.where(F.col("category") == category)
    ).by_category()
    # There is only one row per month, so an unpartitioned window is safe.
    cumulative_wei = F.sum("wei").over(Window.orderBy("month"))
    return monthly.select(
        month_start("month").alias("month_start"),
        "tx_count",
        _total_value(unit),
        _avg_value(unit),
        wei_to_units(cumulative_wei, unit).alias("running_value"),
    )


def scam_category_series(
    spark: SparkSession,
    data_dir: str,
    category: str = "Phishing",
    unit: int = HUNDRED_ETHER,
) -> DataFrame:
    """Report the monthly inflow and running total for one scam category."""
    txs = TXS.read(spark, data_dir)
    listings = LISTINGS.read(spark, data_dir)
    return compute_category_running_totals(txs, listings, category, unit)
