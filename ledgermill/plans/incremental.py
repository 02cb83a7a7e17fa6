"""Monthly aggregates updated incrementally from newly delivered data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import utc_month
from ledgermill.functions.numbers import safe_divide, sum_or_zero
from ledgermill.sources.tables import TXS
from ledgermill.storage.versions import open_output
from ledgermill.streaming.running import for_each_batch, run_streams

# Maps each per-load delta column to its monthly running total column.
_RUNNING_TOTAL_COLUMNS = {
    "added_txs": "tx_count",
    "added_value": "total_value",
    "added_prices": "price_count",
    "added_gas_price": "total_gas_price",
}


def apply_incremental_loads(history: DataFrame | None, new_txs: DataFrame) -> DataFrame:
    """Merge new transactions into a history with one row per ``load_month`` and ``month``.

    Each row holds that load's deltas for the month and the resulting running totals.
    """
    deltas = new_txs.where(all_not_null("block_timestamp")).select(
        utc_month(F.unix_seconds("loaded_at")).alias("load_month"),
        utc_month().alias("month"),
        F.lit(1).alias("added_txs"),
        F.col("value").alias("added_value"),
        all_not_null("gas_price").cast("int").alias("added_prices"),
        F.col("gas_price").alias("added_gas_price"),
    )
    if history is not None:
        deltas = deltas.unionByName(history.select(*deltas.columns))
    window = Window.partitionBy("month").orderBy("load_month")
    return (
        deltas.groupBy("load_month", "month")
        .agg(*(sum_or_zero(delta).alias(delta) for delta in _RUNNING_TOTAL_COLUMNS))
        .withColumns(
            {
                total: F.sum(delta).over(window)
                for delta, total in _RUNNING_TOTAL_COLUMNS.items()
            }
        )
    )


def incremental_monthly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored monthly totals and return each month's totals as of each load.

    Only unprocessed files are read, regardless of their rows' timestamps, and late-arriving rows
    restate their own month. The file stream tracks each batch's files and the totals are committed
    under the batch ID, so every file is applied exactly once, even if the job is interrupted.
    """
    output = open_output(spark, output_dir, "monthly_totals")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in output.versions:
            existing = output.read("history") if output.versions else None
            output.publish(
                {"history": apply_incremental_loads(existing, batch_df)},
                number=batch_id,
            )

    run_streams(
        spark, for_each_batch(TXS.stream(spark, data_dir), output.path, apply_batch)
    )
    if output.versions:
        history = output.read("history")
    else:
        history = apply_incremental_loads(None, spark.createDataFrame([], TXS.schema))
    avg_gas_price = safe_divide("total_gas_price", "price_count").alias("avg_gas_price")
    return history.select(
        "load_month", "month", "added_txs", "tx_count", "total_value", avg_gas_price
    )
