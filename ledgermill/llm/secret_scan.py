"""Detect and redact credentials using known patterns and tokenization efficiency.

A BPE vocabulary encodes natural language in long tokens, but random strings almost character by
character. A low characters-per-token ratio therefore reveals keys that match no known format.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName
from ledgermill.llm.documents import sanitize_text
from ledgermill.llm.tokenizer import read_vocabulary
from ledgermill.llm.workers import kept_in_worker, apply_batch_udf

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Typical characters per token: 1.3 for random Base64, 1.7 for random hex, 3+ for code identifiers.
MAX_CHARS_PER_TOKEN = 2.0
PLACEHOLDER = "[REDACTED]"

# Maps each kind to (pattern, minimum secret length). The last capture group is the secret.
_SECRET_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
    "random": (r"([A-Za-z0-9+/_-]{16,}={0,2})", 16),
}

# Strings that look random but are public: hex digests and ledger addresses, subresource integrity
# values, UUIDs and ULIDs.
_PUBLIC_VALUE_PATTERN = re.compile(
    r"(?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*"
    r"|(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
    r"|[0-7][0-9A-HJKMNP-TV-Z]{25}"
)
# One delimited part of an identifier, path or date: single-case or camelCase words, optionally
# followed by digits.
_NAME_PART_PATTERN = re.compile(r"(?:[A-Z]*[a-z]+(?:[A-Z]+[a-z]{2,})*)?[A-Z]*[0-9]*")
_NAME_SEPARATOR_PATTERN = re.compile(r"[_+=-]")
# Single-case keys also look like identifiers, so their letter runs are checked. Runs under four
# letters are skipped because they tokenize poorly even in real identifiers.
_LETTER_RUN_PATTERN = re.compile(r"[a-z]{4,}|[A-Z]{4,}")
_MIN_LETTERS = 16
_MIN_DISTINCT_LETTERS = 8
# Rare words, especially short ones, can tokenize as poorly as keys by chance. The characters-per-
# token threshold is therefore lowered by a fixed percentage for each letter below this length.
_RELIABLE_LETTER_COUNT = 24
_THRESHOLD_PENALTY_PERCENT = 2.5

# Pre-tokenization pattern for byte-level BPE.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# BPE merging takes quadratic time, so long strings are tokenized in chunks.
_CHUNK_CHARS = 512


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_secrets(
    text: ColumnOrName,
    ranks_file: str = RANKS_FILE,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> Column:
    """Return the secrets in the full text as an array of (``kind``, ``start``, ``end``) structs.

    Offsets are zero-based code points, with ``end`` exclusive. The kinds are ``assign`` (a
    password, token or key assignment, from the keyword to the end of the value), ``access`` (a
    cloud access key id), ``hex`` (24 or more hex digits) and ``random`` (a string below
    ``max_chars_per_token`` that is not a digest or identifier). Spans of different kinds may
    overlap; they are sorted by start, then by kind in the order above.
    An identifier-like string is also ``random`` if 16 or more of its letters fall below the
    threshold, which is up to 20% lower under 24 letters, so keys that short can be missed.
    Null or empty text returns an empty array. Rows are scanned independently, without a shuffle.
    """
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    scan = _build_scanner(ranks_file, max_chars_per_token)
    return apply_batch_udf(
        lambda texts: pa.array(scan(texts), spans_type),
        sanitize_text(text),
        "array<struct<kind: string, start: long, end: long>>",
    )


def redact_secrets(
    docs: DataFrame,
    ranks_file: str = RANKS_FILE,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace every secret in ``text`` with a placeholder, preserving all rows and columns.

    Overlapping secrets are merged into one placeholder. If an ``n_chars`` column exists, it is
    updated for redacted rows. Rows without secrets, including those with null text, are unchanged.
    For assignments, only the value is replaced.
    """
    scan = _build_scanner(ranks_file, max_chars_per_token, values_only=True)

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [
            _redact_spans(text.as_py(), spans, placeholder) if spans else None
            for text, spans in zip(texts, scan(texts))
        ]
        return pa.array(redacted_texts, pa.string())

    redacted_col = apply_batch_udf(redact_batch, sanitize_text(), "string").alias(
        "redacted"
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    scanned_df = docs.select(F.struct("*").alias("row"), redacted_col)
    return scanned_df.select(row.alias("row")).select("row.*")


def _build_scanner(
    ranks_file: str, limit: float, values_only: bool = False
) -> Callable[[pa.Array], list[list[Span]]]:
    return partial(
        _scan, ranks=read_vocabulary(ranks_file), limit=limit, values_only=values_only
    )


def _scan(
    texts: pa.Array, ranks: str, limit: float, values_only: bool
) -> list[list[Span]]:
    encoding = _build_encoding(ranks)
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in _SECRET_RULES.items():
        regex = re.compile(pattern, re.ASCII)
        span_group = regex.groups if values_only else 0
        # Arrow's regex matching is much faster but returns no offsets, so it only prefilters rows.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in regex.finditer(texts[row].as_py()):
                secret = match[regex.groups]
                if len(secret) < min_length:
                    continue
                if kind != "random" or _looks_random(secret, encoding, limit):
                    spans_by_row[row].append(Span(kind, *match.span(span_group)))
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _looks_random(candidate: str, encoding: tiktoken.Encoding, limit: float) -> bool:
    if _PUBLIC_VALUE_PATTERN.fullmatch(candidate):
        return False
    segments = candidate.split("/")
    if all(map(_is_identifier, segments)):
        return any(
            _has_random_letters(segment, encoding, limit) for segment in segments
        )
    return len(candidate) < limit * _count_tokens(candidate, encoding)


def _has_random_letters(name: str, encoding: tiktoken.Encoding, limit: float) -> bool:
    """Return whether a name's letter runs, combined or individually, tokenize like a random key."""
    if _PUBLIC_VALUE_PATTERN.fullmatch(name):
        return False
    # Uppercase, digits and separators inflate any name's token count, so use lowercased letters.
    runs = [run.lower() for run in _LETTER_RUN_PATTERN.findall(name)]
    token_counts = [_count_tokens(run, encoding) for run in runs]
    for letters, num_tokens in [
        ("".join(runs), sum(token_counts)),
        *zip(runs, token_counts),
    ]:
        if len(letters) >= _MIN_LETTERS and len(set(letters)) >= _MIN_DISTINCT_LETTERS:
            limit_percent = 100 - _THRESHOLD_PENALTY_PERCENT * max(
                _RELIABLE_LETTER_COUNT - len(letters), 0
            )
            if 100 * len(letters) < limit_percent * limit * num_tokens:
                return True
    return False


def _count_tokens(text: str, encoding: tiktoken.Encoding) -> int:
    starts = range(0, len(text), _CHUNK_CHARS)
    chunks = (text[start : start + _CHUNK_CHARS] for start in starts)
    return sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)


def _is_identifier(name: str) -> bool:
    parts = _NAME_SEPARATOR_PATTERN.split(name)
    return bool(_PUBLIC_VALUE_PATTERN.fullmatch(name)) or all(
        map(_NAME_PART_PATTERN.fullmatch, parts)
    )


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    unredacted_parts, position = [], 0
    for span in spans:
        if span.start >= position:
            unredacted_parts.append(text[position : span.start])
        position = max(position, span.end)
    return placeholder.join([*unredacted_parts, text[position:]])


@kept_in_worker
def _build_encoding(ranks: str) -> tiktoken.Encoding:
    entries = map(str.split, ranks.splitlines())
    mergeable_ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "secrets",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=mergeable_ranks,
        special_tokens={},
    )
