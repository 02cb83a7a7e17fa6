"""Tests for sequence packing: token coverage, full sequences, and similarity ordering."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from ledgermill.llm.hilbert import hilbert_keys
from ledgermill.llm.packing import assemble_sequences, pack_documents
from ledgermill.llm.tokenizer import BYTE_BPE
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_empty_documents_df,
    make_edge_case_rows,
    prose,
)
from tests.llm.test_tokens import reference_token_ids
from tests.settings import LARGE_DATA_CONF, session_settings


def collect_sorted_pieces(pieces_df) -> list:
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_packed_pieces_fill_sequences_and_reconstruct_documents(spark):
    rows = make_edge_case_rows(list(map(prose, range(40))))
    packed_df = pack_documents(make_documents_df(spark, rows), sequence_tokens=256)
    pieces = collect_sorted_pieces(packed_df)
    token_stream = []
    unpacked_docs = []
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(len(token_stream), 256)
        assert 0 < piece.length == len(unpack_token_ids(piece)) <= 256 - piece.offset
        if piece.start == 0:
            unpacked_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            unpacked_docs[-1][0],
            len(unpacked_docs[-1][2]),
        )
        unpacked_docs[-1][2].extend(unpack_token_ids(piece))
        token_stream += unpack_token_ids(piece)
    expected = [
        (doc_id, [*reference_token_ids(BYTE_BPE, text), 0]) for doc_id, text in rows
    ]
    assert_rows_equal(
        unpacked_docs, [(doc_id, len(ids), ids) for doc_id, ids in expected]
    )
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(pieces))

    sequences = sorted(assemble_sequences(packed_df, 256, pad_id=70_000).collect())
    padding = [70_000] * (-len(token_stream) % 256)
    assert [
        token for row in sequences for token in unpack_token_ids(row)
    ] == token_stream + padding
    assert [offset for row in sequences for offset in row.offsets] == [
        piece.offset for piece in pieces
    ]

    with session_settings(spark, LARGE_DATA_CONF):
        repacked_df = pack_documents(
            make_documents_df(spark, rows[::-1], partitions=5), sequence_tokens=256
        )
        assert collect_sorted_pieces(repacked_df) == pieces


def test_packing_clusters_documents_by_topic(spark):
    rng = random.Random(0)
    topics = [
        "river boat water fish bridge shore",
        "bank loan price market trade money",
        "star planet orbit moon light space",
        "bread salt oven flour butter sugar",
    ]
    rows = [
        (n, " ".join(rng.choices(topics[n % 4].split(), k=100))) for n in range(200)
    ]
    topic_order = [
        piece.doc_id % 4
        for piece in collect_sorted_pieces(
            pack_documents(make_documents_df(spark, rows))
        )
    ]
    # In a random order the topic would change about 150 times.
    assert sum(a != b for a, b in pairwise(topic_order)) < 30


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(pack_documents(make_empty_documents_df(spark))).collect()
        == []
    )
