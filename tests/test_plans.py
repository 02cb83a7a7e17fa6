"""Test the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.joins import lookup_join
from ledgermill.plans import loads
from ledgermill.reports import (
    activity,
    addresses,
    contracts,
    footprint,
    gas,
    miners,
    scam_inflow,
)
from ledgermill.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from ledgermill.sources.tables import TXS
from ledgermill.storage.scratch import save
from tests.settings import session_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("report", "exports_read"),
    [
        (activity.monthly_avg_value, 1),
        (contracts.top_contracts, 2),
        (miners.top_miners, 1),
        (gas.monthly_contract_gas, 2),
        (footprint.block_hex_lengths, 1),
    ],
)
def test_each_export_is_scanned_and_split_once(
    spark, sample_ledger, plan_of, report, exports_read
):
    plan = plan_of(report(spark, sample_ledger))
    assert plan.count("ReadSchema: struct<line:string>") == exports_read
    assert plan.count("split(line") == exports_read
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "load", [loads.load_transactions, loads.load_blocks, loads.load_contracts]
)
def test_load_reads_each_line_once(spark, awkward_ledger, monkeypatch, load):
    original_read = loads.read_numbered_lines
    exports = []
    lines_read = spark.sparkContext.accumulator(0)
    count_line_udf = F.udf(
        lambda: lines_read.add(1) is None, "boolean"
    ).asNondeterministic()

    def read_and_count_lines(*args):
        exports.append(original_read(*args))
        return exports[-1].where(count_line_udf())

    monkeypatch.setattr(loads, "read_numbered_lines", read_and_count_lines)
    load(spark, awkward_ledger)
    assert lines_read.value == exports[0].count() > 0


def test_unused_fields_are_not_parsed(spark, sample_ledger, plan_of):
    assert "decimal" not in plan_of(activity.monthly_tx_count(spark, sample_ledger))


def test_top_k_avoids_global_sort(spark, sample_ledger, plan_of):
    plan = plan_of(contracts.top_contracts(spark, sample_ledger))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_monthly_top_k_applies_partial_limit_before_shuffle(
    spark, sample_ledger, plan_of
):
    for report in (contracts.top_contracts_per_month, activity.monthly_audit_sample):
        assert re.search(
            r"row_number\(\), \d+, Partial", plan_of(report(spark, sample_ledger))
        )


def test_transaction_scan_uses_filter_pushdown_and_column_pruning(
    spark, sample_ledger, plan_of
):
    plan = plan_of(addresses.total_by_recipient_month(TXS.read(spark, sample_ledger)))
    assert (
        "struct<to_address:string,value:decimal(38,0),block_timestamp:bigint>" in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(value\)", plan)


def test_transactions_are_partially_deduplicated_before_shuffle(
    spark, sample_ledger, plan_of
):
    plan = plan_of(addresses.address_profiles(spark, sample_ledger))
    assert "partial_max_by" in plan and plan.count("ReadSchema") == 1


def test_address_pairs_are_shuffled_before_explode(spark, sample_ledger, plan_of):
    plan = plan_of(addresses.address_profiles(spark, sample_ledger))
    operators = re.findall(r"^\(\d+\) (Exchange|Generate)", plan, re.MULTILINE)
    assert operators == ["Exchange", "Exchange", "Generate", "Exchange"]
    assert "count(distinct" not in plan


def test_balances_are_shuffled_by_address_hash(spark, sample_ledger, plan_of):
    plan = plan_of(addresses.address_daily_balances(spark, sample_ledger))
    key_type_suffixes = re.findall(r"hashpartitioning\(address#\d+(L?)", plan)
    assert (
        key_type_suffixes == ["L"] * 3
    ), "daily totals, running sum and address list go by a bigint"
    assert plan.index("xxhash64(from_address") < plan.index("partial_max_by")
    assert "partial_sum" in plan and "Broadcast" not in plan


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark, plan_of):
    conf = {BROADCAST_BYTES.key: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, conf):
        narrow_df, wide_df = (
            spark.range(5).withColumn("text", F.lit("x" * n)) for n in (1, 500)
        )
        assert "Broadcast" in plan_of(lookup_join(spark.range(100), narrow_df, "id"))
        assert "Broadcast" not in plan_of(lookup_join(spark.range(100), wide_df, "id"))


@pytest.mark.parametrize("hot_key_rows", ["50000", "1"])
def test_join_side_with_underestimated_size_is_not_broadcast(
    spark, plan_of, hot_key_rows
):
    def make_exploded_df(copies: int) -> DataFrame:
        return spark.range(copies).select(
            F.explode(F.sequence(F.lit(1), F.lit(5_000))).alias("n")
        )

    with session_settings(
        spark, {BROADCAST_BYTES.key: "1000", HOT_KEY_ROWS.key: hot_key_rows}
    ):
        joined = lookup_join(save(make_exploded_df(2)).frame, make_exploded_df(1), "n")
        assert "SortMergeJoin Inner" in plan_of(joined)
        assert joined.count() == 10_000


@pytest.mark.parametrize(
    "report", [activity.monthly_audit_sample, contracts.dormant_contracts]
)
def test_transactions_are_not_rescanned_after_materializing(
    spark, sample_ledger, plan_of, report
):
    assert "ledger_txs" not in plan_of(report(spark, sample_ledger))


def test_scam_payments_are_filtered_before_shuffle(
    spark, sample_ledger, monkeypatch, capsys
):
    original_save = scam_inflow.save
    monkeypatch.setattr(
        scam_inflow, "save", lambda df: df.explain() or original_save(df)
    )
    top_scams = scam_inflow.most_lucrative_scam(spark, sample_ledger)
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
    top_scams.explain()
    assert "Union" not in capsys.readouterr().out
