"""Near-duplicate detection using SimHash (Charikar, STOC 2002) over word shingles."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName
from ledgermill.llm.documents import to_keyed_rows, row_key, sanitize_text
from ledgermill.llm.groups import min_per_component
from ledgermill.llm.popcount_grid import link_fingerprints
from ledgermill.llm.workers import apply_scalar_udf
from ledgermill.operators.joins import lookup_join
from ledgermill.storage.scratch import as_table, save

SHINGLE_WORDS = 4
MAX_BITS = 4
_HASH_SEED = 42
# Largest batch that cannot overflow a uint16 vote counter.
_VOTE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text column as a bigint.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    the XXH64 hash of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts with no words hash to 0.
    """
    hash_func = partial(_fingerprint, shingle_words=shingle_words)
    return apply_scalar_udf(hash_func, sanitize_text(text).cast("binary"), "long")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_bits``.

    Returns one row per input row, including duplicates, with ``doc_id``, ``fingerprint``,
    ``component_id`` (the component's minimum ``doc_id``, null only if all its IDs are null),
    ``row_key`` and ``is_first`` (true for the component's minimum row key). Texts with no words are
    grouped like any others. Columns other than ``doc_id`` and ``text`` are ignored, and empty input
    produces empty output.
    """
    fingerprints = as_table(
        docs.select(row_key("text"), fingerprint("text", shingle_words).alias("id"))
    )
    # Duplicates are aggregated before the shuffle, so their count does not affect the join.
    nodes = save(
        fingerprints.groupBy("id").agg(
            F.min("row_key").alias("first"), F.count("*").alias("copies")
        )
    )
    duplicate_groups = (
        nodes.frame.join(
            min_per_component(nodes.frame, link_fingerprints(nodes, max_bits)),
            "id",
            "left",
        )
        .where((F.col("copies") > 1) | F.isnotnull("reached"))
        .select("id", F.coalesce("reached", "first").alias("first"))
    )
    min_row_key = F.coalesce("first", "row_key")
    return lookup_join(fingerprints, duplicate_groups, "id", "left").select(
        "row_key.doc_id",
        F.col("id").alias("fingerprint"),
        min_row_key["doc_id"].alias("component_id"),
        "row_key",
        (min_row_key == F.col("row_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the minimum ``doc_id``.

    All columns are preserved. Null IDs sort last, and ties are broken by a hash of the row contents.
    """
    duplicate_keys = save(
        group_near_duplicates(docs, shingle_words, max_bits)
        .groupBy("row_key", "is_first")
        .count()
        .where(~F.col("is_first") | (F.col("count") > 1))
        .drop("count"),
        repeated=F.count_if("is_first"),
    )
    flagged = lookup_join(
        to_keyed_rows(docs, "text"), duplicate_keys, "row_key", "left"
    )
    deduped = flagged.where(F.isnull("is_first")).select("row")
    if duplicate_keys.measures["repeated"]:
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduped = deduped.union(
            flagged.where("is_first")
            .groupBy("row_key")
            .agg(canonical_row)
            .select("row")
        )
    return deduped.select("row.*")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only recognize ASCII letters and whitespace.
    words = text.lower().split()
    if not words:
        return 0
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])
