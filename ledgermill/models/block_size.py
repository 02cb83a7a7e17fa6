"""Least-squares regression of block size on transaction count and gas used."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.numbers import sum_or_zero
from ledgermill.sources.feed import deduplicate_blocks
from ledgermill.sources.tables import BLOCKS
from ledgermill.storage.runs import Run

_COLUMNS = ("declared_txs", "gas_used", "size")


@dataclass(frozen=True)
class SizeModel:
    """Linear model of block size: empty block size, plus bytes per transaction and unit of gas."""

    base: float
    per_tx: float
    per_gas: float

    def predict(self) -> Column:
        return (
            self.base
            + self.per_tx * F.col("declared_txs")
            + self.per_gas * F.col("gas_used")
        )


def fit_size_model(blocks: DataFrame) -> SizeModel:
    """Fit the model in a single aggregation.

    The sums of products are exact and the normal equations are solved with rational arithmetic, so
    a constant or collinear predictor is always detected and gets a coefficient of 0.
    """
    pairs = list(combinations_with_replacement(_COLUMNS, 2))
    products = [
        F.col(x_col).cast("decimal(19,0)") * F.col(y_col) for x_col, y_col in pairs
    ]
    count, *totals = blocks.agg(
        F.count("*"), *map(sum_or_zero, [*_COLUMNS, *products])
    ).first()
    if not count:
        return SizeModel(0.0, 0.0, 0.0)
    mean = {
        name: Fraction(total) / count
        for name, total in zip([*_COLUMNS, *pairs], totals)
    }

    def covariance(x_col: str, y_col: str) -> Fraction:
        return mean[x_col, y_col] - mean[x_col] * mean[y_col]

    def slope(numerator: Fraction, variance: Fraction) -> Fraction:
        return numerator / variance if variance else Fraction(0)

    # Fit the gas coefficient on the residuals after regressing out transaction count.
    txs, gas, size = _COLUMNS
    gas_per_tx = slope(covariance(txs, gas), covariance(txs, txs))
    per_gas = slope(
        covariance(gas, size) - gas_per_tx * covariance(txs, size),
        covariance(gas, gas) - gas_per_tx * covariance(txs, gas),
    )
    per_tx = slope(covariance(txs, size), covariance(txs, txs)) - per_gas * gas_per_tx
    intercept = mean[size] - per_tx * mean[txs] - per_gas * mean[gas]
    return SizeModel(float(intercept), float(per_tx), float(per_gas))


def block_size_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each block's size and ``fitted_size`` for storage planning and outlier detection."""
    blocks = deduplicate_blocks(BLOCKS.read(spark, data_dir), *_COLUMNS).where(
        all_not_null(*_COLUMNS)
    )
    model = fit_size_model(blocks)
    coefficients = spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in asdict(model).items())
    )
    Run(spark, "block_size_model", output_dir).write_json("coefficients", coefficients)
    return blocks.select("block_hash", "size", model.predict().alias("fitted_size"))
