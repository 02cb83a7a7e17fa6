"""Streaming results are independent of arrival order, batch boundaries, restarts and crashes."""

from __future__ import annotations

import re
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from ledgermill.catalog import CATALOG
from ledgermill.settings import BROADCAST_BYTES, STREAM_BATCH_BYTES
from ledgermill.sources.tables import TXS
from ledgermill.statements import load_statement
from ledgermill.storage import versions
from ledgermill.storage.keyed_table import read_keyed_table
from ledgermill.storage.scratch import checkpoint
from ledgermill.streaming import block_match, events, repeats, sessions, totals
from ledgermill.streaming.repeats import DeduplicatingSink
from ledgermill.streaming.running import run_streams
from tests.awkward_ledger import generate_edge_case_tables
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.ledgers import append_table_file, utc_datetime, make_tx, write_ledger
from tests.settings import session_settings
from tests.small_exports import TX_LINES, write_sample_exports

STREAMING_JOBS = [name for name in CATALOG if name.startswith("stream_")]
STREAMING_SOURCES = ("ledger_txs", "ledger_blocks", "tx_lines")


@pytest.fixture
def file_by_file(spark):
    with session_settings(spark, {STREAM_BATCH_BYTES.key: "1"}):
        yield


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_results_match_sql_across_batches_and_restarts(
    spark, tmp_path, file_by_file, name
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    tables = generate_edge_case_tables(seed=2)
    for table in tables.keys() - STREAMING_SOURCES:
        append_table_file(input_dir, table, tables[table])
    for chunk_ids in ([0], [], [1, 2]):
        for table in STREAMING_SOURCES:
            for chunk_id in chunk_ids:
                append_table_file(input_dir, table, tables[table][chunk_id::3])
        result_df = CATALOG[name](spark, str(input_dir), output_dir)
        assert_matches_sql(result_df, str(input_dir), load_statement(name))


@pytest.mark.parametrize(
    "name",
    ["stream_contract_totals", "stream_sender_sessions", "stream_tx_block_match"],
)
@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_failed_batch_is_applied_exactly_once(
    spark, awkward_ledger, tmp_path, file_by_file, name, committed
):
    create_marker = versions.create_marker

    def crash_in_first_batch(spark, path):
        should_fail = "/rows/" in path
        if committed or not should_fail:
            create_marker(spark, path)
        if should_fail:
            raise OSError("made-up failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(versions, "create_marker", crash_in_first_batch)
        CATALOG[name](spark, awkward_ledger, str(tmp_path))
    result_df = CATALOG[name](spark, awkward_ledger, str(tmp_path))
    assert_matches_sql(result_df, awkward_ledger, load_statement(name))


def test_heavily_duplicated_rows_are_deduplicated_map_side(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(repeats, "checkpoint", lambda df: df.explain() or df)
    keys = ["from_address", "to_address"]
    for _ in range(2):
        append_table_file(
            tmp_path,
            "ledger_txs",
            [make_tx("a", None)] * 20_000 + [make_tx("a", "b"), make_tx("a", "")],
        )
        stream_df = TXS.stream(spark, str(tmp_path))
        output_dir = str(tmp_path / "out")
        sink = DeduplicatingSink(
            stream_df, lambda batch_df: batch_df, output_dir, keys, "to_address"
        )
        run_streams(spark, sink.writer)
    plan = capsys.readouterr().out
    assert "partial_first" in plan and "Arrow" not in plan
    assert_rows_equal(sink.read().select("to_address"), [(None,), ("b",), ("",)])


@pytest.fixture
def tx_shuffles(monkeypatch, capsys) -> list[tuple[str, str]]:
    """Capture the columns and keys of each shuffle that joins incoming transactions to blocks."""
    shuffles = []

    def record_shuffles(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        if "Scan parquet" not in plan:
            shuffles.extend(
                re.findall(r"\) Exchange\nInput (.*tx_hash.*)\nArguments: (.*)", plan)
            )
        return checkpoint(df)

    monkeypatch.setattr(block_match, "checkpoint", record_shuffles)
    return shuffles


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_new_block_transactions_are_shuffled_once(
    spark, tmp_path, monkeypatch, tx_shuffles, broadcast_bytes
):
    looked_up_hashes = []

    def record_lookups(df, *args):
        looked_up_hashes.extend(collect_rows(df.select("tx_hash")))
        return repeats.not_yet_stored(df, *args)

    monkeypatch.setattr(block_match, "not_yet_stored", record_lookups)
    for block_number, block_by_tx in enumerate(
        [{"t0": "b0"}, {"t1": "b1", "late": "b0"}]
    ):
        txs = [
            {"tx_hash": tx_hash, "block_hash": block_hash}
            for tx_hash, block_hash in block_by_tx.items()
        ]
        append_table_file(tmp_path, "ledger_txs", txs * 2)
        append_table_file(
            tmp_path,
            "ledger_blocks",
            [{"block_hash": f"b{block_number}", "block_number": block_number}],
        )
        with session_settings(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
            matched_df = block_match.stream_tx_block_match(
                spark, str(tmp_path), f"{tmp_path}/out"
            )
        assert len(tx_shuffles) == block_number + 1
    assert not any("miner" in columns for columns, _ in tx_shuffles)
    assert looked_up_hashes == [("late",)]
    assert_rows_equal(
        matched_df.select("tx_hash", "block_number"),
        [("t0", 0), ("t1", 1), ("late", 0)],
    )


def test_skewed_block_is_not_shuffled_to_one_partition(
    spark, tmp_path, tx_shuffles, as_if_large
):
    txs = [make_tx("a", "b") for _ in range(20)] + [make_tx("a", "b")] * 1_000
    blocks = [{"block_hash": "0xb0", "block_number": 0}]
    input_dir = write_ledger(tmp_path, ledger_txs=txs, ledger_blocks=blocks)
    assert block_match.stream_tx_block_match(spark, input_dir).count() == 21
    assert tx_shuffles and all(
        re.search("tx_hash|_shard", keys) for _, keys in tx_shuffles
    )


def test_block_join_handles_nulls_duplicates_and_late_blocks(
    spark, tmp_path, at_any_size
):
    def process_batch(tx_block_pairs: list[tuple], *headers: tuple) -> list[tuple]:
        txs = [
            {"tx_hash": tx_hash, "block_hash": block_hash}
            for tx_hash, block_hash in tx_block_pairs
        ]
        fields = ("block_hash", "block_number", "miner", "block_timestamp")
        append_table_file(tmp_path, "ledger_txs", txs)
        append_table_file(
            tmp_path, "ledger_blocks", [dict(zip(fields, header)) for header in headers]
        )
        return collect_rows(
            block_match.stream_tx_block_match(spark, str(tmp_path), f"{tmp_path}/out")
        )

    full_block = ("b", 1, "m", 10)
    hash_only_block = ("bare", None, None, None)
    empty_hash_block = ("", 2, "", 0)
    first_batch = [
        ("t", "b"),
        ("t", "bare"),
        ("", ""),
        ("t", None),
        ("t", "never"),
        (None, "implied"),
    ]
    expected = [("t", *full_block)]
    assert_rows_equal(
        process_batch(first_batch * 10, full_block, full_block, (None, 3, "m", 30)),
        expected,
    )
    assert_rows_equal(process_batch(first_batch), expected)
    expected += [
        ("t", *hash_only_block),
        ("", *empty_hash_block),
        ("u", *full_block),
        ("u", "implied", None, None, None),
    ]
    last_batch = [("t", "b"), ("t", "bare"), ("u", "b"), ("u", "b"), ("u", "implied")]
    assert_rows_equal(
        process_batch(last_batch, full_block, hash_only_block, empty_hash_block),
        expected,
    )


def test_conflicting_block_versions_match_once(spark, tmp_path, at_any_size):
    blocks = [
        {"block_hash": "0xb0", "block_number": 0, "miner": miner}
        for miner in ("m", None)
    ]
    input_dir = write_ledger(
        tmp_path, ledger_txs=[make_tx("a", "b")], ledger_blocks=blocks
    )
    assert block_match.stream_tx_block_match(spark, input_dir).count() == 1


def test_contract_totals_exclude_non_contracts_and_store_top_ten(spark, tmp_path):
    append_table_file(
        tmp_path, "ledger_contracts", [{"address": f"c{n:02}"} for n in range(12)]
    )
    for txs in (
        [make_tx("a", f"c{n:02}", n) for n in range(20)],
        [make_tx("a", "c01", 1)],
    ):
        append_table_file(tmp_path, "ledger_txs", txs)
        totals.stream_contract_totals(spark, str(tmp_path), str(tmp_path))
    top_ten_df = versions.open_output(
        spark, str(tmp_path), "contract_totals/leaders"
    ).read("top_ten")
    assert_rows_equal(
        top_ten_df.select("address"), [(f"c{n:02}",) for n in (1, *range(3, 12))]
    )
    assert read_keyed_table(spark, f"{tmp_path}/contract_totals/rows").count() == 12
    assert not (tmp_path / "contract_totals/checkpoint/state").exists()


def test_small_batch_rewrites_only_affected_session_partitions(spark, tmp_path):
    def process_batch(*timestamps: int) -> set[str]:
        append_table_file(
            tmp_path, "ledger_txs", [make_tx("a", "b", 1, ts) for ts in timestamps]
        )
        sessions_df = sessions.stream_sender_sessions(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return set(sessions_df.inputFiles())

    # One 50-day session and three short sessions in other years.
    files_before = process_batch(
        *range(0, 4_320_001, 1_800), 10**8, 2 * 10**8, 3 * 10**8
    )
    files_after = process_batch(4_321_800, 10**8 - 1_800)
    assert (
        len(files_before) == len(files_after) == 4
        and len(files_before & files_after) == 2
    )
    expected = [(0, 2_402), (10**8 - 1_800, 2), (2 * 10**8, 1), (3 * 10**8, 1)]
    assert_rows_equal(
        spark.read.parquet(*files_after).select("session_start", "tx_count"), expected
    )


def test_late_event_merges_two_sessions(spark, tmp_path):
    def process_batch(*timestamps: int | None) -> list[tuple]:
        append_table_file(
            tmp_path, "ledger_txs", [make_tx("a", "b", 5, ts) for ts in timestamps]
        )
        return sorted(
            collect_rows(
                sessions.stream_sender_sessions(spark, str(tmp_path), f"{tmp_path}/out")
            )
        )

    assert process_batch(10_000, 13_600) == [
        ("a", 10_000, 10_000, 1, 5),
        ("a", 13_600, 13_600, 1, 5),
    ]
    assert process_batch(11_800) == [("a", 10_000, 13_600, 3, 15)]
    assert process_batch(None) == [("a", 10_000, 13_600, 3, 15)]
    assert process_batch(8_200, 15_401) == [
        ("a", 8_200, 13_600, 4, 20),
        ("a", 15_401, 15_401, 1, 5),
    ]


def test_text_ingestion_deduplicates_and_quarantines_malformed_lines(spark, tmp_path):
    input_dir = write_sample_exports(tmp_path / "in")
    output_dir = tmp_path / "out"
    assert events.stream_tx_ingest(spark, input_dir, str(output_dir)).count() == 7
    (tmp_path / "in" / "tx_lines" / "sent again.csv").write_text(TX_LINES)
    assert events.stream_tx_ingest(spark, input_dir, str(output_dir)).count() == 7

    rejected_df = spark.read.parquet(str(output_dir / "ingest_rejects" / "rows"))
    expected = [("export.csv", "header", 1)]
    for file_name in ("export.csv", "sent again.csv"):
        expected += [(file_name, "width", 2), (file_name, "block_timestamp", 1)]
    assert_rows_equal(rejected_df.groupBy("file_name", "reason").count(), expected)


def test_single_file_export_can_be_streamed(spark, tmp_path):
    monthly_df = totals.stream_monthly_activity(
        spark, write_sample_exports(tmp_path, single_files=True)
    )
    expected = [
        ("2017-12", 1, 1e18, 10),
        ("2018-01", 4, 8.75e18, 35),
        ("2018-02", 2, 9e15, 70),
    ]
    assert_rows_equal(monthly_df, expected)


def test_lateness_threshold_has_microsecond_precision(spark, tmp_path):
    txs = [
        make_tx("a", "b", time=900, gas_price=7, loaded_at=utc_datetime(4_500)),
        make_tx(
            "a",
            "b",
            time=900,
            gas_price=9,
            loaded_at=utc_datetime(4_500.000001),
            tx_hash="late",
        ),
    ]
    input_dir = write_ledger(tmp_path / "in", ledger_txs=txs)
    output_dir = tmp_path / "out"
    windows_df = totals.stream_gas_price_windows(spark, input_dir, str(output_dir))
    assert_rows_equal(
        windows_df, [(start, 1, 7, 7, 7) for start in (-1_800, -900, 0, 900)]
    )
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "late_txs" / "rows")).select("tx_hash"),
        [("late",)],
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    def wait_for_rows(min_rows: int) -> None:
        for attempt in count():
            progress = [
                batch
                for query in spark.streams.active
                for batch in query.recentProgress
            ]
            if sum(batch.numInputRows for batch in progress) >= min_rows:
                return
            assert attempt < 600, "the stream made no progress"
            time.sleep(0.1)

    input_dir = write_sample_exports(tmp_path)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            totals.stream_monthly_activity, spark, input_dir, every="1 second"
        )
        try:
            wait_for_rows(11)
            (tmp_path / "more.csv").write_text(TX_LINES)
            (tmp_path / "tx_lines" / "more.csv").hardlink_to(tmp_path / "more.csv")
            wait_for_rows(21)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sum(row.tx_count for row in future.result().collect()) == 14
