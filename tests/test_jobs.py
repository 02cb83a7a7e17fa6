"""Tests for batch job outputs, failure recovery and idempotency."""

from __future__ import annotations

import csv
import json
import os
import re
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgermill.plans import (
    export_jobs,
    extracts,
    incremental,
    loads,
    merges,
    old_uploads,
)
from ledgermill.reports.activity import summarise_months
from ledgermill.reports.tallies import to_tallies
from ledgermill.sources.layouts import HASH_COLUMNS, TRANSACTION
from ledgermill.sources.tables import UPLOADS
from ledgermill.statements import load_statement
from ledgermill.storage import versions
from ledgermill.storage.runs import Run
from ledgermill.storage.versions import open_output
from tests.awkward_ledger import generate_edge_case_tables
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    fetch_sql_rows,
    collect_rows,
)
from tests.ledgers import (
    append_table_file,
    make_dataframe,
    utc_datetime,
    make_line_rows,
    make_tx,
    write_ledger,
)
from tests.small_exports import write_sample_exports


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    return write_sample_exports(tmp_path_factory.mktemp("exports"))


@contextmanager
def failing_to_commit(name: str, error: type[Exception] = OSError):
    """Inject a failure just before output `name` commits, and assert that `error` is raised."""
    create_marker = versions.create_marker

    def create_or_fail(spark, path):
        if f"/{name}/" in path:
            raise OSError("made-up failure")
        create_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error, match="made-up"):
        patch.setattr(versions, "create_marker", create_or_fail)
        yield


def read_json_records(directory: str | Path) -> list[dict]:
    files = sorted(Path(directory).rglob("*.json"))
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def read_csv_records(directory: Path, result_name: str) -> list[dict]:
    records = []
    for path in sorted(directory.glob(f"*/{result_name}/*/*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_each_run_creates_directory_named_by_job_and_timestamp(
    spark, exports, tmp_path
):
    for _ in range(2):
        export_jobs.top_miners_job(spark, exports, str(tmp_path))
    run_dirs = list(tmp_path.iterdir())
    assert len(run_dirs) == 2
    for run_dir in run_dirs:
        assert re.fullmatch(r"top_miners_job_\d{8}T\d{6}Z-\w+", run_dir.name)
        assert read_json_records(run_dir) == [
            {"place": 1, "miner": "0x01", "total_size": 700},
            {"place": 2, "miner": "0x02", "total_size": 700},
        ]


def test_time_series_and_rankings_are_written_in_sorted_order(
    spark, sample_ledger, tmp_path, as_if_large
):
    export_jobs.run_all_reports(spark, sample_ledger, str(tmp_path), "one")
    sort_keys = dict.fromkeys(
        ("monthly_counts", "monthly_means", "gas_prices", "contract_gas"), "month"
    )
    for name, key in {
        **sort_keys,
        "top_contracts": "place",
        "top_miners": "place",
    }.items():
        values = [
            record[key]
            for record in read_json_records(tmp_path / "all_reports_one" / name)
        ]
        assert len(values) >= 10 and values == sorted(values)


def test_failed_run_resumes_without_recomputing_committed_outputs(
    spark, exports, tmp_path
):
    output_dir = str(tmp_path)
    names = [spec.name for spec in export_jobs.RESULT_SPECS]
    baseline_run, failed_run = (
        Run(spark, "all_reports", output_dir, run_id) for run_id in ("a", "b")
    )
    manifest = collect_rows(
        export_jobs.run_all_reports(spark, exports, output_dir, "a")
    )
    with failing_to_commit("scam_totals"):
        export_jobs.run_all_reports(spark, exports, output_dir, "b")
    committed = {
        name: failed_run.location(name)
        for name in names
        if failed_run.is_finished(name)
    }
    assert committed and "scam_totals" not in committed

    assert_rows_equal(
        export_jobs.run_all_reports(spark, exports, output_dir, "b"), manifest
    )
    assert all(
        failed_run.location(name) == directory for name, directory in committed.items()
    )
    for name in names:
        expected, actual = (
            read_json_records(run.location(name)) for run in (baseline_run, failed_run)
        )
        assert sorted(expected, key=str) == sorted(actual, key=str)
    assert_rows_equal(
        export_jobs.run_all_reports(spark, f"{tmp_path}/no input", output_dir, "b"),
        manifest,
    )


def test_rejects_path_traversal_in_run_id(spark, tmp_path):
    with pytest.raises(ValueError, match="run id"):
        Run(spark, "job", str(tmp_path), "../elsewhere")


def test_reload_overwrites_output_without_losing_lines(spark, awkward_ledger, tmp_path):
    for _ in range(2):
        loads.load_transactions(spark, awkward_ledger, str(tmp_path))
    output = open_output(spark, str(tmp_path), "transactions")
    stored_df = (
        output.read("transactions")
        .select("line_id")
        .union(output.read("rejected").select("line_id"))
    )
    assert_rows_equal(
        stored_df, fetch_sql_rows(awkward_ledger, "SELECT line_id FROM tx_lines")
    )
    assert (Path(output.current) / "transactions" / "month=1994-12").is_dir()


def test_reports_run_on_loaded_table(spark, awkward_ledger):
    monthly_df = summarise_months(
        to_tallies(loads.load_transactions(spark, awkward_ledger))
    )
    assert_matches_sql(
        monthly_df, awkward_ledger, load_statement("monthly_activity_job")
    )


def test_hash_columns_are_written_to_separate_table(spark, exports, tmp_path):
    blocks_df = loads.load_blocks(spark, exports, str(tmp_path))
    hashes_df = open_output(spark, str(tmp_path), "blocks").read("hashes")
    assert hashes_df.columns == ["line_id", *HASH_COLUMNS]
    assert_rows_equal(
        blocks_df.select("line_id", "size"), [(2, 500), (3, 700), (4, 200), (5, None)]
    )
    assert_rows_equal(
        hashes_df,
        [(n, "0xab", "0xabcdef01", "0xab", "0xab", "0xab") for n in (2, 3, 4, 5)],
    )


def test_transaction_merge_is_atomic_and_idempotent(spark, awkward_ledger, tmp_path):
    def read_merged_rows() -> list[tuple]:
        merged_df = open_output(spark, str(tmp_path), "merged_txs").read("transactions")
        return collect_rows(merged_df.select(*TRANSACTION.names))

    merges.merge_tx_export(spark, awkward_ledger, str(tmp_path))
    initial_rows = read_merged_rows()
    with failing_to_commit("merged_txs"):
        merges.merge_tx_export(spark, awkward_ledger, str(tmp_path))
    assert_rows_equal(read_merged_rows(), initial_rows)
    rerun_df = merges.merge_tx_export(spark, awkward_ledger, str(tmp_path))
    assert {row.outcome for row in rerun_df.collect()} == {"replaced", "kept"}
    assert_rows_equal(read_merged_rows(), initial_rows)


def test_scam_list_merge_is_idempotent(spark, awkward_ledger, tmp_path):
    def run_merge() -> tuple[set, list]:
        changes = merges.merge_scam_list(spark, awkward_ledger, str(tmp_path)).collect()
        listings_df = open_output(spark, str(tmp_path), "scam_list").read("listings")
        return {row.outcome for row in changes}, collect_rows(listings_df)

    (initial_outcomes, initial_rows), (rerun_outcomes, rerun_rows) = (
        run_merge(),
        run_merge(),
    )
    assert initial_outcomes == {"added", "changed", "same", "withdrawn"}
    assert rerun_outcomes == {"same", "withdrawn"}
    assert_rows_equal(rerun_rows, initial_rows)


def test_merge_reactivates_withdrawn_scam(spark, tmp_path):
    listing = {"scam_id": "1", "address": "0xaa", "category": "Phishing"}
    for scam_lines, outcome in (([], "withdrawn"), (["1,,,,Phishing,,0xaa,"], "added")):
        ledger = write_ledger(
            tmp_path / outcome,
            scam_listings=[listing],
            scam_lines=make_line_rows(scam_lines),
        )
        assert (
            merges.merge_scam_list(spark, ledger, str(tmp_path)).first().outcome
            == outcome
        )
        stored_df = open_output(spark, str(tmp_path), "scam_list").read("listings")
        assert collect_rows(stored_df.select("category", "withdrawn")) == [
            ("Phishing", not scam_lines)
        ]


def test_compaction_preserves_all_columns(spark, awkward_ledger, tmp_path):
    merges.compact_ledger_txs(spark, awkward_ledger, str(tmp_path))
    stored_df = open_output(spark, str(tmp_path), "compacted_txs").read("transactions")
    fields = ", ".join(TRANSACTION.names)
    latest_txs_sql = (
        f"SELECT {fields}, epoch_us(loaded_at) FROM ({load_statement('latest_txs')})"
    )
    assert_rows_equal(
        stored_df.selectExpr(*TRANSACTION.names, "unix_micros(loaded_at)"),
        fetch_sql_rows(awkward_ledger, latest_txs_sql),
    )


def test_out_of_order_loads_are_applied_exactly_once_despite_failures(spark, tmp_path):
    txs = generate_edge_case_tables(seed=1)["ledger_txs"]
    ledger = write_ledger(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for batch in range(3):
        append_table_file(ledger, "ledger_txs", txs[batch::3])
        with failing_to_commit("monthly_totals", StreamingQueryException):
            incremental.incremental_monthly_totals(spark, ledger, output_dir)
        result_df = incremental.incremental_monthly_totals(spark, ledger, output_dir)
        assert_matches_sql(
            result_df, ledger, load_statement("incremental_monthly_totals")
        )


def test_incremental_job_reads_late_files_and_skips_processed_files(spark, tmp_path):
    def update_totals() -> list[tuple]:
        return collect_rows(
            incremental.incremental_monthly_totals(spark, str(tmp_path), str(tmp_path))
        )

    append_table_file(
        tmp_path, "ledger_txs", [make_tx("a", "b", 8, loaded_at=utc_datetime(1_000))]
    )
    assert update_totals() == [("1970-01", "1970-01", 1, 1, 8, None)]
    (processed_file,) = (tmp_path / "ledger_txs.parquet").iterdir()
    # Corrupt the processed file so that any attempt to reread it fails.
    processed_file.write_bytes(b"no longer Parquet")
    late_txs = [
        make_tx("a", "b", 8, loaded_at=utc_datetime(time))
        for time in (999, 1_000, 1_001)
    ]
    append_table_file(tmp_path, "ledger_txs", late_txs)
    (late_file,) = set(processed_file.parent.iterdir()) - {processed_file}
    os.utime(late_file, (10**9, 10**9))
    assert (
        update_totals() == update_totals() == [("1970-01", "1970-01", 4, 4, 32, None)]
    )


def test_csv_extracts_preserve_special_characters_and_numeric_precision(
    spark, awkward_ledger, tmp_path
):
    payments_df = extracts.scam_payments(spark, awkward_ledger, str(tmp_path))
    expected = [
        tuple("" if value is None else str(value) for value in row)
        for row in payments_df.collect()
    ]
    records = read_csv_records(tmp_path, "payments")
    assert list(records[0]) == payments_df.columns
    assert_rows_equal([tuple(record.values()) for record in records], expected)


def test_scam_totals_csv_is_not_limited_to_top_k(spark, exports, tmp_path):
    assert extracts.scam_ranking(spark, exports, str(tmp_path), k=1).count() == 1
    assert sorted(
        record["scam_id"] for record in read_csv_records(tmp_path, "scam_totals")
    ) == list("1234")


def test_old_uploads_are_flattened_to_csv_and_parse_failures_are_reported(
    spark, tmp_path
):
    # The truncated body is synthetic test data.
    bodies = {
        "a/listings.txt": '[["4", [9e-05, 0]]]\n',
        "b/listings.txt": '[["4", [1, 1]], ["5',
    }
    uploads = [{"object_path": path, "body": body} for path, body in bodies.items()]
    ledger = write_ledger(tmp_path / "in", old_uploads=uploads)
    output_dir = tmp_path / "out"

    flattened_df = old_uploads.old_uploads_to_csv(spark, ledger, str(output_dir))
    assert collect_rows(flattened_df) == [
        ("a/listings.txt", 1, None, "4", 9e-05, 0, None)
    ]
    (record,) = read_csv_records(output_dir, "listings")
    assert list(record) == ["object_path", "record_no", "scam_id", "total", "tx_count"]

    assert old_uploads.parse_old_uploads(spark, ledger, str(output_dir)).count() == 2
    assert [
        record["object_path"] for record in read_csv_records(output_dir, "unreadable")
    ] == ["b/listings.txt"]


def test_uploads_are_never_silently_dropped(spark, tmp_path):
    counts = ["1e3", "12.50e1", "-0.0", "25e-1", "1.00000000000000000001", str(2**63)]
    bodies = {
        f"{count}/gas.txt": f'[["a",[5,1]],["b",[6,{count}]]]' for count in counts
    }
    bodies |= {"long/gas.txt": f'[["a",[0.{"3" * 1_100},1]]]', "null/gas.txt": None}
    uploads = [{"object_path": path, "body": body} for path, body in bodies.items()]
    ledger = write_ledger(tmp_path / "in", old_uploads=uploads)
    output_dir = tmp_path / "out"

    flattened_df = old_uploads.old_uploads_to_csv(spark, ledger, str(output_dir))
    expected = [(5.0, 1)] * 3 + [(6.0, 1_000), (6.0, 125), (6.0, 0), (1 / 3, 1)]
    assert_rows_equal(flattened_df.select("total", "tx_count"), expected)
    rejected = [(f"{count}/gas.txt", "count") for count in counts[3:]] + [
        ("null/gas.txt", "shape")
    ]
    assert_rows_equal(
        [tuple(record.values()) for record in read_csv_records(output_dir, "refused")],
        rejected,
    )

    parsed_df = old_uploads.parse_old_uploads(spark, ledger, str(output_dir))
    (unreadable,) = read_csv_records(output_dir, "unreadable")
    assert {row.object_path for row in parsed_df.collect()} ^ {
        unreadable["object_path"]
    } == {*bodies}


def test_large_upload_is_parsed_without_truncation(spark):
    body = json.dumps(
        [[str(n), ["é" * (50_000 if n == 0 else 1), n]] for n in range(100_000)]
    )
    uploads_df = make_dataframe(
        spark, UPLOADS.schema, [("whole", body), ("cut", body[:-1])]
    )
    totals_df = (
        old_uploads.extract_metrics(uploads_df).groupBy("object_path").sum("figure")
    )
    assert collect_rows(totals_df) == [("whole", sum(range(100_000)))]
