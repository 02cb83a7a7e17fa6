"""Six jobs that compute JSON results from the text exports, individually or in a single run.

Each writes its results to ``<output_dir>/<job>_<run id>``. The run ID defaults to the run's
timestamp. Reusing an earlier ID resumes that run and skips its completed results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.operators.frames import union_all
from ledgermill.reports import activity, contracts, footprint, gas, miners, scam_inflow
from ledgermill.reports.tallies import read_tallies, roll_up_tallies
from ledgermill.storage.parallel import side_by_side
from ledgermill.storage.runs import Run
from ledgermill.storage.scratch import as_table, checkpoint


class ExportContext:
    """Intermediate datasets shared between results, each built lazily and at most once."""

    def __init__(self, spark: SparkSession, data_dir: str, share_scan: bool) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._share_scan = share_scan

    @cached_property
    def tallies(self) -> DataFrame:
        tallies = read_tallies(self.spark, self.data_dir)
        return as_table(roll_up_tallies(tallies)) if self._share_scan else tallies

    @cached_property
    def contracts(self) -> DataFrame:
        return contracts.read_exported_contracts(self.spark, self.data_dir)

    @cached_property
    def months(self) -> DataFrame:
        return checkpoint(activity.summarise_months(self.tallies))

    @cached_property
    def calls(self) -> DataFrame:
        return checkpoint(gas.aggregate_contract_calls(self.tallies, self.contracts))

    @cached_property
    def inflow(self) -> scam_inflow.ScamInflow:
        scams = scam_inflow.read_exported_scams(self.spark, self.data_dir)
        return scam_inflow.ScamInflow(self.tallies, scams)


@dataclass(frozen=True)
class ResultSpec:
    """Definition of a job result: its name, job, schema and compute function."""

    name: str
    job: str
    schema: str
    compute: Callable[[ExportContext], DataFrame]


RESULT_SPECS = (
    ResultSpec(
        "monthly_counts",
        "monthly_activity_job",
        "month string, tx_count bigint",
        lambda ctx: activity.select_monthly_counts(ctx.months),
    ),
    ResultSpec(
        "monthly_means",
        "monthly_activity_job",
        "month string, avg_value double",
        lambda ctx: activity.select_monthly_averages(ctx.months),
    ),
    ResultSpec(
        "top_contracts",
        "top_contracts_job",
        "place int, address string, total_value double",
        lambda ctx: contracts.rank_contracts(ctx.tallies, ctx.contracts),
    ),
    ResultSpec(
        "top_miners",
        "top_miners_job",
        "place int, miner string, total_size bigint",
        lambda ctx: miners.top_miners(ctx.spark, ctx.data_dir),
    ),
    ResultSpec(
        "scam_categories",
        "scam_inflow_job",
        "month string, category string, total_value double, tx_count bigint",
        lambda ctx: scam_inflow.select_category_totals(ctx.inflow.by_category()),
    ),
    ResultSpec(
        "scam_totals",
        "scam_inflow_job",
        "scam_id string, total_value double, tx_count bigint",
        lambda ctx: scam_inflow.select_scam_totals(ctx.inflow.by_scam()),
    ),
    ResultSpec(
        "gas_prices",
        "gas_trends_job",
        "month string, tx_count bigint, total_gas_price double, avg_gas_price double",
        lambda ctx: gas.summarise_gas_prices(ctx.calls),
    ),
    ResultSpec(
        "contract_gas",
        "gas_trends_job",
        "month string, tx_count bigint, total_gas bigint, avg_gas double",
        lambda ctx: gas.select_contract_gas(ctx.calls),
    ),
    ResultSpec(
        "block_footprint",
        "block_footprint_job",
        "sha3_uncles bigint, logs_bloom bigint, transactions_root bigint, state_root bigint,"
        " receipts_root bigint",
        lambda ctx: footprint.block_hex_lengths(ctx.spark, ctx.data_dir),
    ),
)


def complete_run(
    run: Run, data_dir: str, specs: Sequence[ResultSpec]
) -> list[DataFrame]:
    """Write the run's pending results, then read back every result in ``specs``."""
    pending = [spec for spec in specs if not run.is_finished(spec.name)]
    ctx = ExportContext(
        run.spark, data_dir, share_scan=len({spec.job for spec in pending}) > 1
    )
    with side_by_side(run.spark) as submit:
        for spec in pending:
            submit(run.write_json, spec.name, spec.compute(ctx))
    return [run.read_json(spec.name, spec.schema) for spec in specs]


def _run_job(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output_dir: str | None,
    run_id: str | None,
) -> list[DataFrame]:
    job_specs = [spec for spec in RESULT_SPECS if spec.job == job]
    return complete_run(Run(spark, job, output_dir, run_id), data_dir, job_specs)


def monthly_activity_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the transaction count and mean value in Wei for each month."""
    counts, means = _run_job(
        spark, "monthly_activity_job", data_dir, output_dir, run_id
    )
    return counts.join(means, "month", "left")


def top_contracts_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the top ten contracts by total value received."""
    (ranking,) = _run_job(spark, "top_contracts_job", data_dir, output_dir, run_id)
    return ranking


def top_miners_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the top ten miners by total block size."""
    (ranking,) = _run_job(spark, "top_miners_job", data_dir, output_dir, run_id)
    return ranking


def scam_inflow_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write total payments to scam addresses by category and month, and by scam.

    Returns the union of both results, in hundreds of ether. ``report`` indicates whether ``label``
    is a 'category' or a 'scam'. For scam rows, ``month`` is 'all'.
    """
    categories, scams = _run_job(spark, "scam_inflow_job", data_dir, output_dir, run_id)
    metrics = ("total_value", "tx_count")
    return union_all(
        [
            categories.selectExpr(
                "'category' AS report", "category AS label", "month", *metrics
            ),
            scams.selectExpr(
                "'scam' AS report", "scam_id AS label", "'all' AS month", *metrics
            ),
        ]
    )


def gas_trends_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the monthly gas price of all transactions and the monthly gas of contract calls."""
    prices, calls = _run_job(spark, "gas_trends_job", data_dir, output_dir, run_id)
    calls = calls.withColumnRenamed("tx_count", "contract_tx_count")
    return prices.join(calls, "month", "left").fillna(
        0, ["contract_tx_count", "total_gas"]
    )


def block_footprint_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the number of hex digits in each of the five hash columns of the block export."""
    (hex_lengths,) = _run_job(
        spark, "block_footprint_job", data_dir, output_dir, run_id
    )
    return hex_lengths


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all six jobs on one scan of the transactions and return the nine results' row counts."""
    results = complete_run(
        Run(spark, "all_reports", output_dir, run_id), data_dir, RESULT_SPECS
    )
    return union_all(
        df.agg(
            F.lit(spec.name).alias("result_name"),
            F.lit(spec.job).alias("job_name"),
            F.count("*").alias("row_count"),
        )
        for spec, df in zip(RESULT_SPECS, results)
    )
