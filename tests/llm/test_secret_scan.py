"""Tests for secret detection and redaction. All credentials in this file are fake."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import string
import uuid

from ledgermill.llm.secret_scan import find_secrets, redact_secrets
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_empty_documents_df,
    make_edge_case_rows,
    prose,
)

HEX_SECRET = "0123456789abcdef01234567"
AWS_ACCESS_KEY = "AKIA" + "MADEUP42" * 2
RANDOM_KEY = "x9Qz4LmP0vRt7YbK2cWd8HnJ"


def collect_secret_spans(spark, texts: list[str | None]) -> list[list[tuple]]:
    df = spark.createDataFrame(zip(texts), "text string")
    return [
        list(map(tuple, row[0])) for row in df.select(find_secrets("text")).collect()
    ]


def plain_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_use_code_point_offsets_and_respect_min_lengths(spark):
    cases = {
        '😀é API_KEY\' :  "abc.de"': [("assign", 3, 22)],
        "password=abcde passwd:\tabcdef to\u212aen=abcdef": [],
        f"token={HEX_SECRET}": [("assign", 0, 30), ("hex", 6, 30)],
        f"{HEX_SECRET[1:]} {AWS_ACCESS_KEY[:-1]}": [],
        f"é {AWS_ACCESS_KEY}": [("access", 2, 22)],
        "secret=token=abcdef": [("assign", 0, 19)],
        "": [],
        None: [],
    }
    actual = collect_secret_spans(spark, list(cases))
    assert [[span for span in spans if span[0] != "random"] for spans in actual] == [
        *cases.values()
    ]


def test_reports_full_assignment_but_redacts_only_value(spark):
    # This password is fake.
    text = 'é db_Password": "hunter2" ok'
    assert collect_secret_spans(spark, [text]) == [[("assign", 5, 24)]]
    redacted_df = redact_secrets(make_documents_df(spark, [(1, text)]))
    assert_rows_equal(
        redacted_df.select("text"), [('é db_Password": "[REDACTED]" ok',)]
    )


def test_pattern_spans_match_reference_scan(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "apikey",
        "=",
        ":",
        " ",
        "'",
        "abc",
        "é",
        "\n",
        HEX_SECRET[:12],
        "AKIA",
        "MADEUP42",
    ]
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(300)]
    texts.append(prose(1, 100_000) + f" {HEX_SECRET}")
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_keys_of_unknown_format(spark):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    keys = [
        "zz_" + "".join(rng.choices(alphabet, k=rng.randint(20, 60)))
        for _ in range(200)
    ]
    keys += [
        base64.b64encode(rng.randbytes(size)).decode()
        for size in [*range(20, 80), 10**5]
    ]
    actual = collect_secret_spans(spark, [f"use {key}, please" for key in keys])
    num_detected = sum(
        ("random", 4, 4 + len(key)) in spans for key, spans in zip(keys, actual)
    )
    assert num_detected >= 0.98 * len(keys)


def test_detects_single_case_random_keys_but_ignores_rare_words(spark):
    # These keys and words are synthetic test data.
    key = "qzkxvbnwjfplmxcdwqjz"
    keys = [
        key,
        f"{key.upper()}42",
        "QZKX-VBNW-JFPL-MXCD",
        f"hooks/production_service_{key}",
    ]
    words = [
        "einpfauaueinchpf",
        "SQLITE_DBCONFIG_DQS_DDL",
        "en-de-fr-es-nl-pl-cz-sv",
        "q" * 30,
    ]
    expected = [[("random", 0, len(key))] for key in keys] + [[]] * len(words)
    assert collect_secret_spans(spark, keys + words) == expected

    rng = random.Random(2)
    alphabets = [string.ascii_lowercase, string.ascii_uppercase] * 150
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 60))) for alphabet in alphabets
    ]
    assert sum(map(bool, collect_secret_spans(spark, keys))) >= 0.95 * len(keys)


def test_digests_identifiers_and_words_are_not_flagged_as_random(spark):
    digest = hashlib.sha256(b"made up")
    benign_texts = [
        digest.hexdigest().upper(),
        "0x" + digest.hexdigest()[:40],
        "commit/" + digest.hexdigest()[:40],
        "sha256-" + base64.b64encode(digest.digest()).decode(),
        str(uuid.UUID(bytes=digest.digest()[:16])),
        "parseHTTPResponseHeaders2 MAX_RETRY_COUNT_V2 x86_64-unknown-linux-gnu",
        "https://example.org/en/2021/03/04/ndthwh-erinst?page=12345678901234567890",
        "Donaudampfschifffahrtsgesellschaft thwhndntstshthwhndnt ====================",
        *map(prose, range(20)),
    ]
    assert all(
        span[0] != "random"
        for spans in collect_secret_spans(spark, benign_texts)
        for span in spans
    )


def test_redaction_replaces_only_secrets(spark):
    text_with_secrets = (
        f"é token = '{HEX_SECRET}zz' and {AWS_ACCESS_KEY}, or {RANDOM_KEY}"
    )
    redacted_text = "é token = '[REDACTED]' and [REDACTED], or [REDACTED]"
    benign_rows = [
        row for row in make_edge_case_rows() if not plain_spans(row[1] or "")
    ]
    docs_df = make_documents_df(
        spark, [*benign_rows, (1, text_with_secrets), (1, text_with_secrets)]
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text, len(text or ""))
        for doc_id, text in benign_rows + [(1, redacted_text)] * 2
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text", "n_chars"), expected)
    assert collect_secret_spans(spark, [redacted_text]) == [[]]
    assert (
        redact_secrets(make_empty_documents_df(spark).drop("n_chars")).collect() == []
    )
