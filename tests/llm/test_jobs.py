"""End-to-end tests for the jobs and pipeline. The credential is a fake test value."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from ledgermill.cli import build_parser
from ledgermill.llm import jobs
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_documents_df


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_documents(rows: list[tuple]) -> str:
        make_documents_df(spark, rows).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        return str(tmp_path)

    return write_documents


def test_reports_summarise_operator_output(spark, folder_of):
    data_dir = folder_of([(1, "Token=hello!"), (2, None), (3, "secret: abcdef")])
    empty_digest = sha256("")
    expected_encoded = [
        (1, 4, sha256("17134 284 3306 256"), sha256("token</w> =</w> hello</w> !</w>"))
    ]
    encoded_df = jobs.encoded_documents(spark, data_dir).where("doc_id < 3")
    assert_rows_equal(
        encoded_df, [*expected_encoded, (2, 0, empty_digest, empty_digest)]
    )
    expected_secrets = [(doc_id, 0, 0, 0, empty_digest, "", 0) for doc_id in (1, 2)]
    expected_secrets.append((3, 1, 0, 0, sha256("assign:0:14"), "assign:0:14", 0))
    assert_rows_equal(jobs.document_secrets(spark, data_dir), expected_secrets)
    sharded_df = (
        jobs.sharded_documents(spark, data_dir)
        .where("doc_id < 3")
        .drop("shard", "slot")
    )
    expected_sharded = [
        (1, 13, zlib.crc32(b"Token=hello!"), "rows", None),
        (2, 1, 0, "rows", None),
    ]
    assert_rows_equal(sharded_df, expected_sharded)
    groups_df = jobs.near_duplicate_documents(spark, data_dir).where("doc_id = 2")
    assert_rows_equal(groups_df, [(2, "0" * 16, 2)])


def test_cli_help_lists_every_job():
    help_text = build_parser(jobs.CATALOG).format_help()
    assert all(name in help_text for name in jobs.CATALOG)
