"""Test reports on small inputs against results calculated by hand from their intended behavior.

All rows, including malformed lines, are synthetic. Timestamp 0 is the Unix epoch (1970-01-01).
"""

from __future__ import annotations

import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgermill.catalog import CATALOG
from ledgermill.operators import short_keys
from ledgermill.sources.layouts import CONTRACT
from tests.comparing import assert_rows_equal
from tests.ledgers import utc_datetime, make_line_rows, make_tx, write_ledger

SECONDS_PER_DAY = 86_400
FEBRUARY_START = 31 * SECONDS_PER_DAY
JAN, FEB = "1970-01", "1970-02"


@pytest.fixture
def check(spark, tmp_path):
    def assert_report_rows(
        name: str, expected: list[tuple], options: dict | None = None, **tables
    ) -> None:
        input_dir = write_ledger(tmp_path / name, **tables)
        assert_rows_equal(CATALOG[name](spark, input_dir, **(options or {})), expected)

    return assert_report_rows


@pytest.fixture(params=["distinct", "colliding"])
def any_fingerprints(request, monkeypatch):
    if request.param == "colliding":
        monkeypatch.setattr(short_keys, "_fingerprint", F.length)


def make_scam(scam_id: str, address: str | None, **fields) -> dict:
    return {"scam_id": scam_id, "address": address, **fields}


def make_block(name: str, parent_hash: str | None, time: int, **fields) -> dict:
    """Build a block row with `name` as its hash and the first character as its block number."""
    chain_fields = {
        "block_hash": name,
        "block_number": int(name[0]),
        "parent_hash": parent_hash,
    }
    return {**chain_fields, "block_timestamp": time, **fields}


def contracts(*addresses: str, **fields) -> list[dict]:
    return [{"address": address, **fields} for address in addresses]


def make_tx_line(name: str, recipient: str, value="1", time="0") -> str:
    return f"{name},,,,,a,{recipient},{value},1,1,,{time},,,"


def test_top_contracts_recovered(check):
    tx_lines = [
        make_tx_line("1", "c", "5"),
        make_tx_line("2", "b", "5"),
        make_tx_line("3", "d", ""),
        *[make_tx_line("4", "e")] * 2,
    ]
    contract_lines = [
        'c,,"f,g",,,',
        "b,,,,,",
        "b,,,,,",
        "d,,,,,",
        'e,,"f,g",,,',
        "e,,,,,",
    ]
    expected = [(1, "b", 5.0, False), (2, "c", 5.0, True), (3, "e", 2.0, False)]
    tables = {
        "tx_lines": make_line_rows(tx_lines),
        "contract_lines": make_line_rows(contract_lines),
    }
    check("top_contracts_recovered", expected, **tables)


def test_export_feed_reconciliation(check):
    export_lines = [
        *[make_tx_line("same", "")] * 2,
        make_tx_line("off", "b", "2"),
        make_tx_line("x", "b", time=FEBRUARY_START),
    ]
    feed_txs = [
        make_tx("a", recipient, time=time, tx_hash=tx_hash, gas=1, gas_price=1)
        for tx_hash, recipient, time in [
            ("same", None, 0),
            ("off", "b", 0),
            ("y", "b", FEBRUARY_START - 1),
        ]
    ]
    expected = [(JAN, 0, 1, 1, 1), (FEB, 1, 0, 0, 0)]
    check(
        "export_feed_reconciliation",
        expected,
        tx_lines=make_line_rows(export_lines),
        ledger_txs=feed_txs,
    )


def test_parses_quoted_contract_fields_and_quarantines_malformed_lines(check):
    contract_lines = [
        ",".join(CONTRACT.names),
        'a,0x,"f,f",TRUE,no,7.0',
        "b,,,false,,+7",
        'c,"',
        'c,"',
    ]
    tables = {
        "contract_lines": make_line_rows(contract_lines),
        "tx_lines": make_line_rows([make_tx_line("1", "b", "", "x")]),
    }
    expected_quoted = [(4, "a", "0x", ["f", "f"], True, None, None, True)]
    check(
        "load_contracts",
        [*expected_quoted, (6, "b", "", [], False, None, 7, False)],
        **tables,
    )
    reasons = {0: "header", 1: "width", 3: "width", 4: "width"}
    expected_rejects = [
        ("contract_lines", 2 * n + 2, "export.csv", reasons[n], contract_lines[n])
        for n in reasons
    ]
    expected_rejects.append(
        (
            "tx_lines",
            2,
            "export.csv",
            "block_timestamp",
            make_tx_line("1", "b", "", "x"),
        )
    )
    check("quarantine_bad_lines", expected_rejects, **tables)


def test_latest_uploads_and_text_cleaning(check):
    old_run = "b/job131-12-2020_23:59:59"
    new_run = "b/job101-01-2021_00:00:00"
    bodies = {
        f"{old_run}/gas.txt": '[["a-b", [1.5e+3, 2]], ["c"',
        f"{old_run}/categories.txt": '["1","é!",3,4,5]\n',
        f"{new_run}/gas.txt": "",
        "b/job130-02-2021_00:00:00/gas.txt": "",
    }
    uploads = [{"object_path": path, "body": body} for path, body in bodies.items()]
    expected_latest = [
        ("b", "job1", "gas.txt", 2, f"{new_run}/gas.txt", "2021-01-01 00:00:00", False),
        (
            "b",
            "job1",
            "categories.txt",
            1,
            f"{old_run}/categories.txt",
            "2020-12-31 23:59:59",
            True,
        ),
    ]
    check("latest_old_runs", expected_latest, old_uploads=uploads)
    cleaned_rows = [
        ("a-b, 1.5e+3, 2, c", "a-b, 1.5e3, 2, c", 4, "a-b, 1.5e3, 2"),
        ("1,é!,3,4,5\n", "1,é,3,4,5", 5, "1,é,3,4"),
        *[("", "", 1, "")] * 2,
    ]
    expected = [(path, *row) for path, row in zip(bodies, cleaned_rows)]
    check("clean_upload_text", expected, old_uploads=uploads)


def test_scam_and_victim_reports(check):
    listings = [
        *[make_scam("1", "s", category="Phishing", status="Active")] * 2,
        make_scam("1", "t", category="phishing"),
        make_scam("10", "t", url="http://WWW.bait.example:80"),
        make_scam("2", " T", url="https://bait.example/x"),
        make_scam("3", None, url="bait.example"),
    ]
    txs = [
        *[make_tx("v", "s", 4)] * 2,
        *(
            make_tx("v", "t", 3, FEBRUARY_START),
            make_tx(None, "s", 1, FEBRUARY_START),
            make_tx("w", "s", 0, 5),
        ),
        *(
            make_tx("w", "t", None),
            make_tx("s", "out", 6),
            make_tx("t", "out", 2),
            make_tx("t", None, 9),
        ),
    ]
    tables = {"scam_listings": listings, "ledger_txs": txs}
    expected_profiles = [
        ("1", 2, True, 3, 1, 8, 0, FEBRUARY_START, JAN),
        ("10", 1, False, 1, 1, 3, FEBRUARY_START, FEBRUARY_START, FEB),
        ("2", 1, False, 0, 0, 0, None, None, None),
        ("3", 0, False, 0, 0, 0, None, None, None),
    ]
    check("scam_lifecycle", expected_profiles, **tables)
    check("repeat_scam_victims", [("v", 2, 2, 2, 7)], **tables)
    check("scam_cashout_destinations", [("out", 2, 2, 2, 8)], **tables)
    check("scam_match_audit", [("2", " T", 0, 2, 3)], **tables)
    expected_campaigns = [(scam_id, "1", 3, 12) for scam_id in ("1", "10", "2")]
    check("scam_campaigns", [*expected_campaigns, ("3", "3", 1, 0)], **tables)
    expected_series = [
        (date(1970, 1, 1), 6, 16.0, 16 / 6, 16.0),
        (date(1970, 2, 1), 2, 2.0, 1.0, 18.0),
    ]
    check("scam_category_series", expected_series, {"unit": 1}, **tables)
    expected_alerts = [
        (0, "1", "s", 4),
        (2, "1", "t", 3),
        (2, "10", "t", 3),
        (3, "1", "s", 1),
    ]
    check(
        "stream_scam_alerts",
        [(txs[n]["tx_hash"], *rest) for n, *rest in expected_alerts],
        **tables,
    )


def test_contract_and_method_call_reports(check):
    selector = "0x12345678"
    contract_rows = contracts("a", "a", "b", bytecode="0x60", selectors=[selector])
    contract_rows += contracts("c", "idle", bytecode="0x")
    txs = [
        *[make_tx("u", "a", 2, 1, gas=10, input_data=selector + "ff")] * 2,
        make_tx(None, "b", 4, 0, gas=30, input_data=selector[:-1]),
        make_tx("u", "c", None, 180 * SECONDS_PER_DAY + 1, input_data=selector),
    ]
    tables = {"ledger_contracts": contract_rows, "ledger_txs": txs}
    expected_tiers = [(JAN, "top", 1, 2, 20, 10.0), (JAN, "rest", 1, 1, 30, 30.0)]
    check("top_contract_gas_vs_rest", expected_tiers, {"k": 1}, **tables)
    check("dormant_contracts", [("b", 0, 180), ("idle", None, None)], **tables)
    expected_family = (hashlib.sha256(b"0x60").hexdigest(), 2, "a", 3, 8)
    check("contract_clone_families", [expected_family], **tables)
    expected_calls = [
        ("a", selector, 2, 1, 10.0, True),
        ("b", "none", 1, 0, 30.0, False),
        ("c", selector, 1, 1, None, False),
    ]
    check("contract_method_calls", expected_calls, **tables)


def test_block_and_miner_reports(check):
    common_fields = {"gas_used": 1, "gas_limit": 4, "state_root": "0x00a"}
    # Two branches of equal length; the one with the smaller hash is the main chain.
    blocks = [
        *[
            make_block(
                "1",
                None,
                SECONDS_PER_DAY - 10,
                miner="m",
                size=6,
                declared_txs=1,
                **common_fields,
            )
        ]
        * 2,
        make_block(
            "2a",
            "1",
            SECONDS_PER_DAY,
            miner="n",
            size=6,
            declared_txs=0,
            base_fee=3,
            **common_fields,
        ),
        make_block(
            "2b", "1", SECONDS_PER_DAY + 4, miner="m", gas_used=9, state_root="0"
        ),
    ]
    txs = [
        *[make_tx("u", "v", block_hash="1", gas=2, gas_price=5)] * 2,
        make_tx("u", "v", block_hash="2a", gas=10, gas_price=4),
        make_tx("u", "v", block_hash="2a", gas=1, gas_price=2),
        make_tx("u", "v", block_hash="2b", gas=7),
        make_tx("u", "v", block_hash="lost", gas=1, gas_price=1),
    ]
    tables = {"ledger_blocks": blocks, "ledger_txs": txs}
    check(
        "miner_abandoned_blocks",
        [("m", 1, 6, 1, 0, 0.5), ("n", 1, 6, 0, 0, 0.0)],
        **tables,
    )
    check("miner_concentration", [(JAN, 2, 12, "m", 0.5, 0.5, 2)], **tables)
    check("miner_fee_offers", [("m", JAN, 2, 2, 10), ("n", JAN, 1, 2, 42)], **tables)
    check("monthly_fee_split", [(JAN, 3, 32, 20, 32 / 52)], **tables)
    expected_utilization = [
        (date(1970, 1, 1), 1, 0, 6.0, 0.25, None),
        (date(1970, 1, 2), 2, 1, 6.0, 0.25, 12.0),
    ]
    check("block_utilization", expected_utilization, **tables)
    unset_columns = ("sha3_uncles", "logs_bloom", "transactions_root", "receipts_root")
    expected_stats = [
        ("state_root", 3, 2, 2, 6, 4, 3),
        *((name, *[0] * 6) for name in unset_columns),
    ]
    check("hex_column_redundancy", expected_stats, **tables)
    expected_mismatches = [("2a", "excess", 0, 2), ("2b", "undeclared", None, 1)]
    check(
        "block_tx_reconciliation",
        [*expected_mismatches, ("lost", "no_block", None, 1)],
        **tables,
    )


def test_daily_activity_reports_and_recipient_export(check):
    txs = [
        *[make_tx("a", "b", 10**30, SECONDS_PER_DAY - 1, gas_price=1)] * 2,
        make_tx("b", "a", 1, SECONDS_PER_DAY, gas_price=4),
        make_tx("a", None, None, 7 * SECONDS_PER_DAY),
    ]
    daily_metrics = [(1, 2, 2 * 10**30, 2, 1.0), (2, 1, 1, 3, 2.0), (8, 1, 0, 2, 4.0)]
    daily_metrics += [(day, 0, 0, 3, 2.0) for day in range(3, 8)]
    expected_activity = [
        (date(1970, 1, day), *metrics) for day, *metrics in daily_metrics
    ]
    check("daily_activity_rolling", expected_activity, ledger_txs=txs)
    expected_balances = [
        (address, date(1970, 1, day), sign * net_flow, sign * balance)
        for address, sign in (("a", -1), ("b", 1))
        for day, net_flow, balance in ((1, 10**30, 10**30), (2, -1, 10**30 - 1))
    ]
    check("address_daily_balances", expected_balances, ledger_txs=txs)
    json_template = '{"address":"%s","month":"%s","total_value":%d,"tx_count":%d}'
    monthly_totals = [("a", JAN, 1, 1), ("b", JAN, 2 * 10**30, 2)]
    check(
        "export_recipient_months",
        [(*row, json_template % row) for row in monthly_totals],
        ledger_txs=txs,
    )


def test_address_profiles_handle_nulls_duplicates_and_bidirectional_transfers(check):
    txs = [
        *[make_tx("a", "b", 10**30, 5)] * 2,
        make_tx("a", "b", None, None),
        make_tx("b", "a", 2, 3),
        make_tx("b", "b", 4, 9),
        make_tx("a", None, 8, 1),
        make_tx(None, "a", 16, 7),
        make_tx(None, None, 32, 0),
        make_tx("a", "", 64, 6),
        make_tx("A", None, None, None),
        make_tx(
            "a", "replaced", 128, 99, tx_hash="resent", loaded_at=utc_datetime(100)
        ),
        make_tx(None, "c", 256, 2, tx_hash="resent", loaded_at=utc_datetime(101)),
    ]
    expected = [
        ("a", 4, 2, 10**30 + 72, 18, 2, 1, 7),
        ("b", 2, 3, 6, 10**30 + 4, 1, 3, 9),
        ("c", 0, 1, 0, 256, 0, 2, 2),
        ("", 0, 1, 0, 64, 1, 6, 6),
        ("A", 1, 0, 0, 0, 0, None, None),
    ]
    check("address_profiles", expected, ledger_txs=txs)


def test_daily_balances_handle_nulls_duplicates_and_edge_case_addresses(
    check, any_fingerprints
):
    txs = [
        *[make_tx("a", "A", 10**30, 0)] * 2,
        make_tx("A", "", 1, SECONDS_PER_DAY),
        make_tx("a", "a", 2, 2 * SECONDS_PER_DAY),
        make_tx("a ", "a", 0, 2 * SECONDS_PER_DAY),
        make_tx(None, "a", 4, 0),
        make_tx("a", None, 8, 0),
        make_tx("a", "no value", None, 0),
        make_tx("a", "no time", 16, None),
        make_tx("a", "replaced", 32, 0, tx_hash="resent", loaded_at=utc_datetime(1)),
        make_tx("a", None, 32, 0, tx_hash="resent", loaded_at=utc_datetime(2)),
    ]
    daily_balances = [
        ("a", 1, -(10**30), -(10**30)),
        ("a", 3, 0, -(10**30)),
        ("A", 1, 10**30, 10**30),
        ("A", 2, -1, 10**30 - 1),
        ("", 2, 1, 1),
        ("a ", 3, 0, 0),
    ]
    expected = [
        (address, date(1970, 1, day), *metrics)
        for address, day, *metrics in daily_balances
    ]
    check("address_daily_balances", expected, ledger_txs=txs)


def test_monthly_activity_reports(check):
    txs = [
        *[make_tx("a", "both", 2, 0, loaded_at=utc_datetime(3_600.9))] * 2,
        make_tx(
            "b",
            None,
            None,
            FEBRUARY_START - 3_601,
            loaded_at=utc_datetime(FEBRUARY_START),
        ),
        make_tx(
            "a", "code", 1, FEBRUARY_START, loaded_at=utc_datetime(FEBRUARY_START - 5)
        ),
        make_tx("c", "a", 1, None),
    ]
    expected_cohorts = [(JAN, 0, 2, 2, 1.0), (JAN, 1, 1, 2, 0.5)]
    check("sender_cohort_retention", expected_cohorts, ledger_txs=txs)
    expected_lags = [(JAN, 2, 1, 0, 1, 3_601, 3_600.5), (FEB, 1, 0, 0, 0, -5, -5.0)]
    check("late_arrival_report", expected_lags, ledger_txs=txs)
    expected_rollup = [
        (JAN, "scam", 2, 4, 2 / 3),
        (JAN, "creation", 1, 0, 1 / 3),
        (JAN, "all", 3, 4, 1.0),
    ]
    expected_rollup += [(FEB, "contract", 1, 1, 1.0), (FEB, "all", 1, 1, 1.0)]
    for period in ("1970", "all"):
        expected_rollup += [
            (period, "scam", 2, 4, 0.5),
            (period, "creation", 1, 0, 0.25),
        ]
        expected_rollup += [
            (period, "contract", 1, 1, 0.25),
            (period, "all", 4, 5, 1.0),
        ]
    lookup_tables = {
        "ledger_contracts": contracts("both", "code"),
        "scam_listings": [make_scam("1", "both")],
    }
    check("recipient_mix_rollup", expected_rollup, ledger_txs=txs, **lookup_tables)
