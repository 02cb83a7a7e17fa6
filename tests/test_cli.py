"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from ledgermill import cli
from ledgermill.catalog import CATALOG
from ledgermill.cli import build_parser, main
from tests.small_exports import write_sample_exports


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in CATALOG.items())


def test_job_writes_output_under_given_run_id(spark, tmp_path, capsys):
    path_args = [
        "--data-dir",
        write_sample_exports(tmp_path / "in"),
        "--output-dir",
        str(tmp_path),
    ]
    main(["monthly_activity_job", *path_args, "--run-id", "nightly"])
    output_tables = sorted(
        path.name for path in (tmp_path / "monthly_activity_job_nightly").iterdir()
    )
    assert output_tables == ["monthly_counts", "monthly_means"]
    assert "2018-01" in capsys.readouterr().out


def test_report_accepts_parameters_and_writes_requested_format(spark, tmp_path):
    path_args = [
        "--data-dir",
        write_sample_exports(tmp_path / "in"),
        "--output-dir",
        str(tmp_path),
    ]
    main(["top_miners", *path_args, "--k", "1", "--format", "csv"])
    (csv_path,) = tmp_path.glob("top_miners_*/result/*/*.csv")
    assert csv_path.read_text().splitlines() == ["place,miner,total_size", "1,0x01,700"]


def test_job_with_own_outputs_can_also_write_returned_dataframe(spark, tmp_path):
    path_args = [
        "--data-dir",
        write_sample_exports(tmp_path / "in"),
        "--output-dir",
        str(tmp_path),
    ]
    main(
        [
            "scam_ranking",
            *path_args,
            "--k",
            "1",
            "--unit",
            str(10**18),
            "--format",
            "csv",
        ]
    )
    (csv_path,) = tmp_path.glob("scam_ranking_*/result/*/*.csv")
    assert csv_path.read_text().splitlines()[1:] == ["1,2,12.0,1,12.0"]


def test_job_that_writes_output_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        main(["load_blocks", "--data-dir", "anywhere"])
    assert "--output-dir" in capsys.readouterr().err


@pytest.fixture
def own_session(spark, monkeypatch):
    """Give the CLI an isolated SparkSession so its config doesn't leak into other tests."""
    session = spark.newSession()
    monkeypatch.setattr(cli, "build_session", lambda name: session)
    return session


def test_s3_endpoint_is_configured_for_input_and_output_buckets(own_session):
    def job(spark, data_dir, output_dir=None):
        """Return a stub DataFrame without accessing either bucket."""
        return spark.range(1)

    path_args = ["--data-dir", "s3a://exports/ledger", "--output-dir", "s3a://results"]
    main(
        ["job", *path_args, "--endpoint", "store.example", "--port", "9000"],
        {"job": job},
    )
    for bucket in ("exports", "results"):
        assert (
            own_session.conf.get(f"fs.s3a.bucket.{bucket}.endpoint")
            == "store.example:9000"
        )


def test_job_accepts_uri_paths_and_skips_custom_header(own_session, tmp_path):
    write_sample_exports(tmp_path / "in")
    header = ",".join(f"field{n}" for n in range(19))
    (tmp_path / "in/block_lines/other.csv").write_text(header + "\n")
    path_args = [
        "--data-dir",
        (tmp_path / "in").as_uri(),
        "--output-dir",
        tmp_path.as_uri(),
    ]
    main(
        [
            "block_hex_lengths",
            *path_args,
            "--format",
            "csv",
            "--header",
            "block_lines",
            header,
        ]
    )
    (csv_path,) = tmp_path.glob("block_hex_lengths_*/result/*/*.csv")
    assert csv_path.read_text().splitlines()[1:] == ["8,32,8,8,8"]
