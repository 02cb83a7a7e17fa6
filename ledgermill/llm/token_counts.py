"""Token counting without materializing token IDs. Each distinct pre-token is tokenized once.

A document's token count is the sum of frequency times subword count over its pre-tokens. Word
frequencies make the join on pre-token heavily skewed, so the most frequent pre-tokens are broadcast
in a size-limited table and joined map-side. Only the rare ones are shuffled.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.documents import sanitize_text
from ledgermill.llm.tokenizer import BYTE_BPE, load_tokenizer, read_vocabulary
from ledgermill.llm.workers import map_slices, apply_batch_udf
from ledgermill.settings import BROADCAST_BYTES
from ledgermill.storage.scratch import as_table

# Per-entry overhead in a task's hash table, excluding the pre-token's own bytes.
_ENTRY_BYTES = 100
_TOKEN_COUNTS_SCHEMA = "struct<common_tokens: long, rare: array<struct<pre_token: binary, frequency: int>>>"


def count_tokens(docs: DataFrame, tokenizer_file: str = BYTE_BPE) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    Counts match running the ``tokenizers`` library on the full text without adding special tokens.
    A special token that appears in the text counts as one token. Null text is treated as empty.
    Returns one row per input row, even for null or duplicate IDs. Other columns are ignored, and
    empty input produces empty output.
    """
    definition = read_vocabulary(tokenizer_file)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    vocabulary = as_table(_pieces_per_pre_token(texts, definition))
    common = docs.sparkSession.sparkContext.broadcast(
        _select_broadcast_pre_tokens(vocabulary)
    )

    counts = apply_batch_udf(
        partial(_count_batch_tokens, definition=definition, common=common),
        F.col("text"),
        _TOKEN_COUNTS_SCHEMA,
    )
    partial_counts = as_table(
        texts.select(
            "doc_id", F.octet_length("text").alias("n_bytes"), counts.alias("tally")
        )
        .select("doc_id", "n_bytes", "tally.*")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare_counts = (
        partial_counts.select("row", F.inline("rare"))
        .join(vocabulary, "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens"))
    )
    n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", F.col("n_bytes").cast("long"), n_tokens.alias("n_tokens")
    )


def _pieces_per_pre_token(texts: DataFrame, definition: str) -> DataFrame:
    """Return the corpus frequency (``uses``) and subword count (``pieces``) per ``pre_token``."""

    def count_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        pre_tokenized = load_tokenizer(definition).pre_tokenize(batch["text"])
        counts = np.bincount(pre_tokenized.codes().values.to_numpy())
        return pa.record_batch({"pre_token": pre_tokenized.pre_tokens, "uses": counts})

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        counts = map(load_tokenizer(definition).piece_count, pre_tokens.to_pylist())
        return pa.array(list(counts), pa.int64())

    return (
        map_slices(
            texts.select("text"), count_occurrences, "pre_token binary, uses long"
        )
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("pieces", apply_batch_udf(count_pieces, F.col("pre_token"), "long"))
    )


def _select_broadcast_pre_tokens(vocabulary: DataFrame) -> pa.Table:
    """Return subword counts for the most frequent pre-tokens per byte, up to the broadcast limit."""
    entry_size = F.octet_length("pre_token") + _ENTRY_BYTES
    # Four log-scale buckets per doubling, so at most a few hundred rows are collected.
    bucket = F.floor(4 * F.log2(F.col("uses") / entry_size))
    bucket_sizes = vocabulary.groupBy(bucket).agg(F.sum(entry_size)).collect()
    remaining_bytes = BROADCAST_BYTES.of(vocabulary.sparkSession)
    min_bucket = math.inf
    for bucket_id, bucket_bytes in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            break
        min_bucket = bucket_id
    return (
        vocabulary.where(bucket >= min_bucket).select("pre_token", "pieces").toArrow()
    )


def _count_batch_tokens(
    texts: pa.Array, definition: str, common: Broadcast
) -> pa.StructArray:
    """Return each text's token count for broadcast pre-tokens and the frequencies of the rest."""
    pre_tokenized = load_tokenizer(definition).pre_tokenize(texts)
    codes = pre_tokenized.codes()
    packed_pairs = (
        codes.value_parent_indices().to_numpy().astype(np.int64) << 32
        | codes.values.to_numpy()
    )
    unique_pairs, frequency = np.unique(packed_pairs, return_counts=True)
    text_idx = unique_pairs >> 32
    pre_token_idx = unique_pairs & 0xFFFF_FFFF
    lookup_idx = pc.index_in(pre_tokenized.pre_tokens, common.value["pre_token"])
    piece_counts = (
        common.value["pieces"].take(lookup_idx).fill_null(0).to_numpy()[pre_token_idx]
    )

    is_rare = piece_counts == 0
    rare = pa.StructArray.from_arrays(
        [
            pre_tokenized.pre_tokens.take(pre_token_idx[is_rare]),
            frequency[is_rare].astype(np.int32),
        ],
        ["pre_token", "frequency"],
    )
    offsets = np.searchsorted(text_idx[is_rare], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    common_tokens = np.bincount(text_idx, frequency * piece_counts, len(texts)).astype(
        np.int64
    )
    return pa.StructArray.from_arrays(
        [common_tokens, pa.ListArray.from_arrays(offsets, rare)],
        ["common_tokens", "rare"],
    )
