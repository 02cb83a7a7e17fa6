"""Tests that approximate aggregations and samples stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgermill.reports import activity, estimates
from ledgermill.sources.tables import TXS
from ledgermill.statements import load_statement
from tests.comparing import assert_rows_equal, fetch_sql_rows, collect_rows


@pytest.fixture(params=["big_sample_ledger", "awkward_ledger", "empty_ledger"])
def any_ledger(request) -> str:
    return request.getfixturevalue(request.param)


def group_rows_by_month(
    ledger: str, columns: str, view: str = "dated_txs"
) -> dict[str, list[tuple]]:
    rows_by_month = defaultdict(list)
    sql = (
        f"SELECT month, {columns} FROM ({load_statement(view)}) WHERE month IS NOT NULL"
    )
    for month, *row in fetch_sql_rows(ledger, sql):
        rows_by_month[month].append(tuple(row))
    return rows_by_month


def is_within_tolerance(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * scale, 2)


def test_active_addresses(spark, any_ledger):
    rows_by_period = defaultdict(list)
    for month, rows in group_rows_by_month(
        any_ledger, "from_address, to_address"
    ).items():
        for period in (month, month[:4], "all"):
            rows_by_period[period] += rows
    result = collect_rows(estimates.approx_active_addresses(spark, any_ledger))
    assert_rows_equal(
        [row[:2] for row in result],
        [(name, len(rows)) for name, rows in rows_by_period.items()],
    )
    for period, _, *counts in result:
        for estimate, addresses in zip(counts, zip(*rows_by_period[period])):
            exact = len(set(addresses) - {None})
            assert is_within_tolerance(estimate, exact, exact)


def test_high_cardinality_sketches_ignore_duplicates_and_row_order(spark):
    txs_df = spark.range(300_000).selectExpr(
        "hex(id) AS from_address",
        "hex(id % 100000) AS to_address",
        "id * 10 AS block_timestamp",
    )
    baseline_df, with_duplicates_df = (
        estimates.estimate_active_addresses(df).drop("tx_count")
        for df in (txs_df, txs_df.union(txs_df).repartition(5))
    )
    assert_rows_equal(with_duplicates_df, collect_rows(baseline_df))
    overall = baseline_df.where("period = 'all'").first()
    assert overall.senders == pytest.approx(300_000, rel=0.02)
    assert overall.recipients == pytest.approx(100_000, rel=0.02)


def test_value_quantiles(spark, any_ledger):
    values_by_month = {
        month: sorted(value for (value,) in rows if value is not None)
        for month, rows in group_rows_by_month(any_ledger, "value").items()
    }
    result = sorted(collect_rows(estimates.approx_value_quantiles(spark, any_ledger)))
    expected = [
        (month, pct, len(values_by_month[month]))
        for month in values_by_month
        for pct in (25, 50, 75, 90, 99)
    ]
    assert_rows_equal([row[:3] for row in result], expected)
    assert result == sorted(result, key=lambda row: (row[0], row[3]))
    for month, pct, n, value in result:
        min_rank = bisect_left(values_by_month[month], value) + 1
        max_rank = bisect_right(values_by_month[month], value)
        tolerance = 0.005 * n + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= pct * n / 100 <= max_rank + tolerance
        )


def assert_heavy_hitter_estimates(result: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert {row[0] for row in result} >= {
        recipient for recipient, n in counts.items() if 200 * n >= total
    }
    for address, estimate, total_rows in result:
        assert total_rows == total and counts[address] >= 0.004 * total
        assert abs(estimate - counts[address]) <= 0.001 * total


def test_heavy_recipients(spark, any_ledger):
    sql = "SELECT to_address, count(*) FROM ledger_txs WHERE to_address IS NOT NULL GROUP BY 1"
    result = collect_rows(estimates.heavy_recipients(spark, any_ledger))
    assert_heavy_hitter_estimates(
        result, Counter(dict(fetch_sql_rows(any_ledger, sql)))
    )


def test_detects_heavy_hitter_at_threshold_among_many_distinct_recipients(spark):
    row_id = F.col("id")
    recipient = (
        F.when(row_id < 1_000, "")
        .when(row_id < 1_799, "too light")
        .otherwise(F.hex(row_id))
    )
    txs_df = spark.range(200_000).select(recipient.alias("to_address"))
    counts = Counter(row.to_address for row in txs_df.collect())
    assert_heavy_hitter_estimates(
        collect_rows(estimates.find_heavy_recipients(txs_df)), counts
    )


def test_audience_overlap(spark, any_ledger):
    sql = """
        SELECT to_address, list(from_address) FROM ledger_txs
        WHERE from_address IS NOT NULL AND to_address IN (SELECT address FROM ledger_contracts)
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 20
    """
    audiences = {
        address: set(senders) for address, senders in fetch_sql_rows(any_ledger, sql)
    }
    result = collect_rows(estimates.approx_audience_overlap(spark, any_ledger))
    assert_rows_equal([row[:2] for row in result], combinations(sorted(audiences), 2))
    for a, b, intersection, union in result:
        exact_union = len(audiences[a] | audiences[b])
        assert 0 <= intersection <= union and is_within_tolerance(
            union, exact_union, exact_union
        )
        assert is_within_tolerance(
            intersection, len(audiences[a] & audiences[b]), exact_union
        )


def test_audit_sample_is_uniform_and_weighted(spark, any_ledger):
    txs_by_month = group_rows_by_month(
        any_ledger, "block_timestamp, tx_hash, to_address, value", "latest_txs"
    )
    sample = activity.monthly_audit_sample(spark, any_ledger).collect()
    assert {row.month for row in sample} == set(txs_by_month)
    for month, txs in txs_by_month.items():
        sampled_rows = [row for row in sample if row.month == month]
        index_by_tx = {row[1:]: index for index, row in enumerate(sorted(txs))}
        sampled_indices = {
            index_by_tx[row.tx_hash, row.to_address, row.value] for row in sampled_rows
        }
        assert len(sampled_rows) == len(sampled_indices) == min(200, len(txs))
        assert sum(row.weight for row in sampled_rows) == pytest.approx(len(txs))
        if len(txs) >= 400:
            assert 60 <= sum(index < len(txs) / 2 for index in sampled_indices) <= 140


def test_audit_sample_depends_on_seed_but_not_row_order(spark, awkward_ledger):
    txs_df = TXS.read(spark, awkward_ledger)
    baseline = set(collect_rows(activity.sample_months(txs_df, 10)))
    assert (
        set(
            collect_rows(
                activity.sample_months(txs_df.union(txs_df).repartition(5), 10)
            )
        )
        == baseline
    )
    assert set(collect_rows(activity.sample_months(txs_df, 10, seed=1))) != baseline
