"""One-day-ahead forecasting of the median gas price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import utc_day
from ledgermill.operators.quantiles import compute_percentiles
from ledgermill.sources.tables import TXS

_LEVEL_DAYS = 28
# With little history, the priors shrink weekday effects toward 0 and the AR(1) coefficient toward 0.5.
_WEEKDAY_PRIOR_DAYS = 2
_PRIOR_PERSISTENCE = 0.5
_PERSISTENCE_PRIOR_WEIGHT = 0.2


def median_daily_prices(txs: DataFrame) -> DataFrame:
    """Compute the exact lower median of positive gas prices per UTC ``day`` as ``actual_price``."""
    prices = txs.where(
        all_not_null("block_timestamp") & (F.col("gas_price") > 0)
    ).select(utc_day().alias("day"), F.col("gas_price").alias("actual_price"))
    return compute_percentiles(prices, ["day"], "actual_price", [50]).select(
        "day", "actual_price"
    )


def forecast_prices(daily: DataFrame, test_days: int = 90) -> DataFrame:
    """Return the last ``test_days`` of a daily series with ``previous_price`` and ``forecast_price``.

    On a log scale, the forecast is the sum of a trailing moving average, a day-of-week effect and
    an AR(1) term on the previous residual. All three are refitted for each day using only earlier
    days. There is one row per day, so the windows do not need partitioning.
    """
    day_window = Window.orderBy("day")
    history_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    weekday_window = history_window.partitionBy(F.dayofweek("day"))
    log_price = F.ln(F.col("actual_price").cast("double"))
    level = F.col("level")
    weekday = F.col("weekday")
    prev_residual = F.col("last_surprise")
    residual = log_price - level - weekday

    def sum_over(value: Column, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0.0))

    weekday_effect = sum_over(log_price - level, weekday_window) / (
        F.count(level).over(weekday_window) + _WEEKDAY_PRIOR_DAYS
    )
    persistence = (
        sum_over(prev_residual * residual, history_window)
        + _PRIOR_PERSISTENCE * _PERSISTENCE_PRIOR_WEIGHT
    ) / (sum_over(prev_residual**2, history_window) + _PERSISTENCE_PRIOR_WEIGHT)
    days_to_end = F.datediff(F.max("day").over(Window.partitionBy()), "day")
    return (
        daily.withColumn(
            "level", F.avg(log_price).over(day_window.rowsBetween(-_LEVEL_DAYS, -1))
        )
        .withColumn("weekday", weekday_effect)
        .withColumn(
            "last_surprise", F.coalesce(F.lag(residual).over(day_window), F.lit(0.0))
        )
        .select(
            "day",
            "actual_price",
            F.lag("actual_price").over(day_window).alias("previous_price"),
            F.exp(level + weekday + persistence * prev_residual).alias(
                "forecast_price"
            ),
            days_to_end.alias("days_to_end"),
        )
        .where(all_not_null("previous_price") & (F.col("days_to_end") < test_days))
        .drop("days_to_end")
    )


def gas_price_forecast(
    spark: SparkSession, data_dir: str, test_days: int = 90
) -> DataFrame:
    """Return the one-day-ahead forecast and actual median gas price for the last ``test_days``."""
    return forecast_prices(median_daily_prices(TXS.read(spark, data_dir)), test_days)
