"""Tests for token encoding, decoding and counting, checked against the tokenizers library."""

from __future__ import annotations

import json
import random
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermill.llm import bpe
from ledgermill.llm.token_counts import count_tokens
from ledgermill.llm.tokenizer import BYTE_BPE, WORD_BPE, Tokenizer, read_vocabulary
from ledgermill.settings import BROADCAST_BYTES
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_empty_documents_df,
    make_edge_case_rows,
    prose,
)
from tests.settings import session_settings

parametrize_vocabularies = pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
FRAGMENTS = [
    *" \n\t.,'!<|>\u00a0\u2003\u0301\x1cΣİéaZ7",
    " ",
    "  ",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@cache
def library(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(read_vocabulary(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@cache
def prefix_encoder(name: str) -> bpe.PrefixEncoder:
    return bpe.PrefixEncoder(json.loads(read_vocabulary(name))["model"])


@cache
def text_encoder(name: str):
    return Tokenizer(read_vocabulary(name)).text_encoder(prefix_encoder(name).encode)


@parametrize_vocabularies
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_reference_for_arbitrary_text(name, texts):
    encoded = text_encoder(name)(pa.array(texts)).to_pylist()
    assert encoded == [reference_token_ids(name, text) for text in texts]


def test_last_token_of_each_prefix_matches_reference():
    word = "internationalisationaaaaaaathethethe"
    expected = [
        reference_token_ids(BYTE_BPE, word[: end + 1])[-1] for end in range(len(word))
    ]
    assert prefix_encoder(BYTE_BPE).last_tokens(word) == expected


@pytest.mark.parametrize("seed", range(10))
def test_random_merge_rules_match_reference_even_if_some_are_unreachable(seed):
    rng = random.Random(seed)
    vocab = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 12:
        left, right = rng.choices([token for token in vocab if len(token) < 4], k=2)
        if left + right not in vocab:
            vocab[left + right] = len(vocab)
            merges.append((left, right))
    encoder = bpe.PrefixEncoder({"vocab": vocab, "merges": merges})
    reference_model = tokenizers.models.BPE(vocab, merges)
    for word in map("".join, product("ab", repeat=9)):
        assert encoder.encode(word) == [
            token.id for token in reference_model.tokenize(word)
        ]


@parametrize_vocabularies
def test_document_encoding_and_decoding_match_reference(spark, name):
    rows = make_edge_case_rows([prose(1)])
    encoded_df = make_documents_df(spark, rows).withColumn(
        "ids", bpe.encode("text", name)
    )
    token_ids = [reference_token_ids(name, text) for _, text in rows]
    decoded_texts = library(name).decode_batch(token_ids, skip_special_tokens=False)
    expected = zip([doc_id for doc_id, _ in rows], token_ids, decoded_texts)
    assert_rows_equal(
        encoded_df.select("doc_id", "ids", bpe.decode("ids", name)), expected
    )
    assert name != BYTE_BPE or decoded_texts == [text or "" for _, text in rows]


@parametrize_vocabularies
def test_decoding_skips_null_and_out_of_range_ids(spark, name):
    id_lists = [None, [], [None, -1, 10**6], [70, None, 10**6, 127, 71]]
    decoded_df = spark.createDataFrame(zip(id_lists), "ids array<int>").select(
        bpe.decode("ids", name)
    )
    assert collect_rows(decoded_df) == [("",)] * 3 + [
        (library(name).decode([70, 127, 71]),)
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert invalid_utf8_df.select(bpe.encode("text")).first()[0] == reference_token_ids(
        WORD_BPE, "a\ufffdb"
    )


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"), [(BYTE_BPE, 0), (BYTE_BPE, 50_000), (WORD_BPE, 2**25)]
)
def test_token_counts_match_reference_at_any_broadcast_threshold(
    spark, name, broadcast_bytes
):
    rows = make_edge_case_rows(list(map(prose, range(20))))
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in rows
    ]
    with session_settings(spark, {BROADCAST_BYTES.key: str(broadcast_bytes)}):
        assert_rows_equal(count_tokens(make_documents_df(spark, rows), name), expected)


def test_empty_or_null_input_has_no_tokens(spark):
    assert count_tokens(make_empty_documents_df(spark)).collect() == []
    assert (
        make_empty_documents_df(spark).select(bpe.decode(bpe.encode("text"))).collect()
        == []
    )
    assert_rows_equal(
        count_tokens(make_documents_df(spark, [(1, None), (2, "")])),
        [(1, 0, 0), (2, 0, 0)],
    )


def test_rejects_unsupported_pre_tokenizer_config():
    config = json.loads(read_vocabulary(BYTE_BPE))
    config["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="supported"):
        Tokenizer(json.dumps(config))
