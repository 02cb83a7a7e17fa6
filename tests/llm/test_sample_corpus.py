"""Tests comparing jobs on the full sample tables with independent reference implementations."""

from __future__ import annotations

from itertools import groupby

import pytest

from ledgermill.llm import jobs
from ledgermill.llm.tokenizer import BYTE_BPE, WORD_BPE
from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.llm.corpus import min_per_component
from tests.llm.test_archive import digest
from tests.llm.test_chat import sha256
from tests.llm.test_secret_scan import plain_spans
from tests.llm.test_simhash import find_hamming_pairs, plain_fingerprint
from tests.llm.test_tokens import library, reference_token_ids


@pytest.fixture(scope="module")
def texts(sample_ledger) -> dict[int, str]:
    return dict(
        fetch_sql_rows(
            sample_ledger, "SELECT doc_id, coalesce(text, '') FROM documents"
        )
    )


def test_near_duplicate_groups_match_brute_force(spark, sample_ledger, texts):
    fingerprints = list(map(plain_fingerprint, texts.values()))
    component_ids = min_per_component(list(texts), find_hamming_pairs(fingerprints))
    assert component_ids != list(texts)
    expected = zip(texts, map("{:016x}".format, fingerprints), component_ids)
    assert_rows_equal(jobs.near_duplicate_documents(spark, sample_ledger), expected)


def test_detected_secrets_match_reference_scan(spark, sample_ledger, texts):
    serialized_spans = [
        ",".join("%s:%d:%d" % span for span in plain_spans(text))
        for text in texts.values()
    ]
    assert any(serialized_spans)
    actual_df = jobs.document_secrets(spark, sample_ledger).select(
        "doc_id", "base_sha256"
    )
    assert_rows_equal(actual_df, zip(texts, map(sha256, serialized_spans)))


def test_token_ids_and_decoded_texts_match_reference_tokenizer(
    spark, sample_ledger, texts
):
    expected = []
    for doc_id, text in texts.items():
        ids = reference_token_ids(WORD_BPE, text)
        decoded = library(WORD_BPE).decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_rows_equal(jobs.encoded_documents(spark, sample_ledger), expected)


def test_token_counts_match_reference_tokenizer(spark, sample_ledger, texts):
    token_counts = {
        doc_id: len(reference_token_ids(BYTE_BPE, text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 1024)
        for doc_id, n in token_counts.items()
    ]
    assert_rows_equal(jobs.document_token_counts(spark, sample_ledger), expected)


def test_formatted_conversations_round_trip(spark, sample_ledger):
    sql = "SELECT conv_id, role, coalesce(text, '') FROM conversations ORDER BY conv_id, turn, 2, 3"
    expected = []
    for conv_id, rows in groupby(
        fetch_sql_rows(sample_ledger, sql), key=lambda row: row[0]
    ):
        turns = [row[1:] for row in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    actual_df = jobs.formatted_conversations(spark, sample_ledger)
    assert_rows_equal(actual_df.drop("formatted_chars"), expected)


def test_archived_pages_round_trip(spark, sample_ledger):
    sql = """SELECT page_id, encode(coalesce(html, '')) AS payload,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id) FROM pages"""
    expected = [
        (
            page_id,
            len(payload),
            digest(payload),
            "response" if canonical_id is None else "revisit",
            canonical_id,
        )
        for page_id, payload, canonical_id in fetch_sql_rows(sample_ledger, sql)
    ]
    assert_rows_equal(jobs.archived_pages(spark, sample_ledger), expected)
