"""Pack documents into training sequences so that similar documents share a context window.

Each document's tokens are feature-hashed into a vector, which a fixed random projection reduces to
four dimensions. Documents are concatenated in Hilbert curve order over that space, and the token
stream is split into fixed-length sequences. Only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.llm.documents import sanitize_text
from ledgermill.llm.hilbert import hilbert_keys
from ledgermill.llm.tokenizer import (
    BYTE_BPE,
    to_binary_array,
    flatten_bytes,
    load_tokenizer,
    read_vocabulary,
)
from ledgermill.llm.workers import kept_in_worker, map_slices, apply_batch_udf
from ledgermill.operators.joins import lookup_join
from ledgermill.storage.scratch import as_table

SEQUENCE_TOKENS = 1024
_NUM_FEATURES = 2048
_DIMENSIONS = 4
_AXIS_BITS = 15
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, curve_key long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str = BYTE_BPE,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Split documents into pieces that fill sequences of ``sequence_tokens`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields
    one token. Each piece has ``doc_id``, ``start`` (within the document), ``length``, ``ids``
    (little-endian uint32), ``doc_tokens``, ``sequence_id``, ``offset`` (within the sequence) and
    ``curve_key``. Ties on ``curve_key`` are broken by ``doc_id`` (nulls first) and then by a hash
    of the text, so the result doesn't depend on partitioning. Duplicate rows are each packed.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if sequence_tokens < 1 or end_id < 0:
        raise ValueError("A sequence needs room for a token, and ids aren't negative.")
    definition = read_vocabulary(tokenizer_file)
    # Until the split, token ids are stored and shuffled in the smallest dtype that fits them.
    id_type = np.min_scalar_type(max(load_tokenizer(definition).size, end_id))
    tokenize = partial(_tokenize, definition=definition, end_id=end_id, id_type=id_type)
    document_col = apply_batch_udf(
        tokenize, sanitize_text(), "ids binary, doc_tokens long, curve_key long"
    )
    tokenized_df = as_table(
        docs.select(
            "doc_id",
            F.xxhash64(sanitize_text()).alias("digest"),
            document_col.alias("document"),
        )
        .select(F.col("doc_id").cast("long"), "digest", "document.*")
        .withColumn("row", F.monotonically_increasing_id())
    )
    positioned_df = lookup_join(
        tokenized_df.drop("digest"), _compute_token_offsets(tokenized_df), "row"
    )
    split_batch = partial(
        _split_at_sequence_boundaries, sequence_tokens=sequence_tokens, id_type=id_type
    )
    return map_slices(positioned_df, split_batch, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one training-ready row per ``sequence_id``.

    ``ids`` is padded to ``sequence_tokens``, and ``n_tokens`` is the unpadded length. ``doc_ids``
    and ``offsets`` mark where each piece starts, for masking attention across documents.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * sequence_tokens, F.lit(pad_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _compute_token_offsets(tokenized_df: DataFrame) -> DataFrame:
    """Compute each ``row``'s ``position``: the number of tokens before it in Hilbert curve order.

    Only keys and token counts are sorted. The sort key is unique, so duplicate documents can't
    skew the range partitions.
    """
    sort_cols = ["curve_key", "doc_id", "digest", "row"]
    partitioned_df = tokenized_df.select(*sort_cols, "doc_tokens").repartitionByRange(
        *sort_cols
    )
    # Spark resamples range boundaries for every job, so materialize to keep the partitions stable.
    partitioned_df = as_table(
        partitioned_df.withColumn("range", F.spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("range").agg(F.sum("doc_tokens").alias("tokens"))
    partition_offset = F.sum("tokens").over(Window.orderBy("range")) - F.col("tokens")
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*sort_cols)
    )
    position = F.col("range_start") + running_total - F.col("doc_tokens")
    offsets_df = totals_df.select("range", partition_offset.alias("range_start"))
    return lookup_join(partitioned_df, offsets_df, "range").select(
        "row", position.alias("position")
    )


def _tokenize(
    texts: pa.Array, definition: str, end_id: int, id_type: np.dtype
) -> pa.StructArray:
    encoded = _build_encoder(definition)(texts)
    ids = encoded.values.to_numpy()
    offsets = encoded.offsets.to_numpy()
    keys = _curve_keys(np.split(ids, offsets[1:-1]), load_tokenizer(definition).size)
    terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    return pa.StructArray.from_arrays(
        [to_binary_array(terminated_ids, offsets), np.diff(offsets), keys],
        ["ids", "doc_tokens", "curve_key"],
    )


def _curve_keys(documents: list[np.ndarray], vocabulary_size: int) -> np.ndarray:
    token_to_feature, projection_matrix = _projection(vocabulary_size)
    points = np.zeros((len(documents), _DIMENSIONS))
    for point, ids in zip(points, documents):
        # Square roots of the frequencies have unit L2 norm and keep common tokens from dominating.
        frequencies = np.bincount(
            token_to_feature.take(ids), minlength=_NUM_FEATURES
        ) / max(len(ids), 1)
        point[:] = projection_matrix @ np.sqrt(frequencies)
    # Coordinates are roughly standard normal, so the logistic function makes them roughly uniform.
    grid_coords = (2**_AXIS_BITS - 1) / (1 + np.exp(-1.7 * points))
    return hilbert_keys(grid_coords, _AXIS_BITS)


def _split_at_sequence_boundaries(
    documents: pa.RecordBatch, sequence_tokens: int, id_type: np.dtype
) -> pa.RecordBatch:
    """Split documents wherever they cross a sequence boundary in the token stream."""
    position = documents["position"].to_numpy()
    doc_tokens = documents["doc_tokens"].to_numpy()
    first_sequence = position // sequence_tokens
    piece_counts = (position + doc_tokens - 1) // sequence_tokens - first_sequence + 1
    doc_idx = np.repeat(np.arange(len(documents)), piece_counts)
    sequence_id = (
        first_sequence[doc_idx]
        + np.arange(len(doc_idx))
        - np.searchsorted(doc_idx, doc_idx)
    )
    piece_start = np.maximum(position[doc_idx], sequence_id * sequence_tokens)
    length = (
        np.minimum(
            (position + doc_tokens)[doc_idx], (sequence_id + 1) * sequence_tokens
        )
        - piece_start
    )
    ids = flatten_bytes(documents["ids"])[0].view(id_type).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_idx),
            "start": piece_start - position[doc_idx],
            "length": length,
            "ids": to_binary_array(ids, np.append(0, length.cumsum())),
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": sequence_id,
            "offset": piece_start % sequence_tokens,
            "curve_key": documents["curve_key"].take(doc_idx),
        }
    )


@kept_in_worker
def _build_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = load_tokenizer(definition)
    return tokenizer.text_encoder(tokenizer.piece_ids)


@kept_in_worker
def _projection(vocabulary_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the token-to-feature mapping and projection matrix, identical in every task."""
    rng = np.random.RandomState(0)
    projection_matrix = rng.standard_normal((_DIMENSIONS, _NUM_FEATURES))
    return rng.randint(_NUM_FEATURES, size=vocabulary_size), projection_matrix
