"""Tests for reports on the text exports, using hand-calculated expected values."""

from __future__ import annotations

from datetime import date

import pytest

from ledgermill.functions.numbers import ETHER, WEI
from ledgermill.plans import extracts
from ledgermill.reports import (
    activity,
    contracts,
    footprint,
    gas,
    miners,
    quality,
    scam_inflow,
)
from ledgermill.reports.tallies import read_tallies, roll_up_tallies
from tests.comparing import assert_rows_equal, collect_rows
from tests.ledgers import make_dataframe
from tests.small_exports import write_sample_exports


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    return write_sample_exports(tmp_path_factory.mktemp("exports"), single_files=True)


def test_validation_rules(spark, exports):
    expected = [
        ("tx_time", 11, 2, 2, 7),
        ("tx_value", 11, 2, 3, 6),
        ("tx_gas_price", 11, 2, 2, 7),
        ("block_width", 5, 0, 0, 5),
        ("block_size", 5, 0, 2, 3),
        ("contract_width", 6, 1, 0, 5),
        ("scam_width", 8, 1, 0, 7),
    ]
    assert_rows_equal(quality.validation_report(spark, exports), expected)


def test_invalid_value_is_counted_but_excluded_from_average(spark, exports):
    counts = [("2017-12", 1), ("2018-01", 4), ("2018-02", 2)]
    means = [("2017-12", 1e18), ("2018-01", 8.75e18), ("2018-02", 9e15)]
    assert collect_rows(activity.monthly_tx_count(spark, exports)) == counts
    assert collect_rows(activity.monthly_avg_value(spark, exports)) == means


def test_duplicate_contract_is_ranked_twice(spark, exports):
    ranking = [(1, "0xaa", 2.1e19), (2, "0xbb", 3e18), (3, "0xbb", 3e18)]
    assert collect_rows(contracts.top_contracts(spark, exports)) == ranking
    assert collect_rows(contracts.top_contracts(spark, exports, k=2)) == ranking[:2]


def test_top_miners_breaks_ties_by_address(spark, exports):
    assert collect_rows(miners.top_miners(spark, exports)) == [
        (1, "0x01", 700),
        (2, "0x02", 700),
    ]


def test_shared_address_is_attributed_to_each_scam(spark, exports):
    by_category = [
        ("2017-12", "Phishing", 1, 1),
        ("2018-01", "Phishing", 26, 3),
        ("2018-01", "Scamming", 12, 1),
        ("2018-02", "Fake ICO", 0.009, 1),
    ]
    assert (
        collect_rows(scam_inflow.scam_monthly_by_category(spark, exports, ETHER))
        == by_category
    )
    by_scam = [("1", 0.24, 3), ("2", 0.12, 1), ("3", 0.03, 1), ("4", 9e-05, 1)]
    assert_rows_equal(scam_inflow.scam_totals(spark, exports), by_scam)


def test_category_averages_use_per_category_counts(spark, exports):
    expected = [
        (date(2017, 12, 1), "Phishing", 1),
        (date(2018, 1, 1), "Phishing", 26 / 3),
        (date(2018, 1, 1), "Scamming", 12),
        (date(2018, 2, 1), "Fake ICO", 0.009),
    ]
    assert_rows_equal(
        extracts.scam_category_trend(spark, exports, unit=ETHER), expected
    )


def test_top_scam_by_average_differs_from_top_scam_by_total(spark, exports):
    ranking_df = extracts.scam_ranking(spark, exports, unit=ETHER).select(
        "scam_id", "avg_value"
    )
    assert collect_rows(ranking_df) == [("2", 12), ("1", 8), ("3", 3), ("4", 0.009)]
    top_scams_df = scam_inflow.most_lucrative_scam(spark, exports, ETHER)
    assert_rows_equal(top_scams_df, [("avg", "2", 12), ("total", "1", 24)])


def test_ranking_by_average_is_exact_beyond_double_precision(spark):
    base = 10**36
    totals = [
        ("1", 3 * base, 3),
        ("2", 7 * base + 1, 7),
        ("3", 6 * base + 1, 6),
        ("10", base, 1),
    ]
    totals_df = make_dataframe(
        spark, f"scam_id string, wei {WEI}, tx_count bigint", totals
    )
    assert [row.scam_id for row in scam_inflow.rank_scams(totals_df).collect()] == [
        "3",
        "2",
        "1",
        "10",
    ]


def test_gas_averages_weight_transactions_equally(spark, exports):
    prices = [("2017-12", 10, 1, 10), ("2018-01", 140, 4, 35), ("2018-02", 140, 2, 70)]
    calls = [("2017-12", 21_000, 1, 21_000), ("2018-01", 120_000, 3, 40_000)]
    assert collect_rows(gas.monthly_gas_price(spark, exports)) == prices
    assert collect_rows(gas.monthly_contract_gas(spark, exports)) == calls


def test_storage_footprint_excludes_header(spark, exports):
    assert collect_rows(footprint.block_hex_lengths(spark, exports)) == [
        (8, 32, 8, 8, 8)
    ]
    assert ("total", 64, 256, 32) in collect_rows(
        extracts.block_storage_savings(spark, exports)
    )


def test_rollup_preserves_monthly_summary(spark, exports):
    tallies_df = read_tallies(spark, exports)
    assert_rows_equal(
        activity.summarise_months(roll_up_tallies(tallies_df)),
        collect_rows(activity.summarise_months(tallies_df)),
    )
