"""Exact byte-pair encoding in one pass over a word, by dynamic programming over its prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair is the BPE encoding of its own text (Berglund and van der Merwe, NCMA 2023).
Each prefix of a word thus has a unique last token: the token ending there that is compatible with
the last token of the preceding prefix. Running time is linear in word length, even for long words.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ledgermill.functions.columns import ColumnOrName, as_column
from ledgermill.llm.documents import sanitize_text
from ledgermill.llm.tokenizer import (
    WORD_BPE,
    load_tokenizer,
    read_vocabulary,
    token_bytes,
)
from ledgermill.llm.workers import kept_in_worker, apply_batch_udf, iter_slices

# Code point offset used to represent a symbol plus the end-of-word suffix as a single character.
_END_OF_WORD = 0x200
# The automaton and the decoder leave less worker memory for caches.
_PAIR_CACHE_SIZE = 2**17
_WORD_CACHE_SIZE = 2**19
_DECODE_BATCH_BYTES = 2**20


def encode(text: ColumnOrName, tokenizer_file: str = WORD_BPE) -> Column:
    """Encode a full text as token ids, matching the output of the ``tokenizers`` library.

    No special tokens are added, but those that appear in the text map to their ids. Null or empty
    text produces no ids. Rows are encoded independently, without a shuffle.
    """
    definition = read_vocabulary(tokenizer_file)
    return apply_batch_udf(
        lambda texts: _build_encoder(definition)(texts),
        sanitize_text(text),
        "array<int>",
    )


def decode(ids: ColumnOrName, tokenizer_file: str = WORD_BPE) -> Column:
    """Decode token ids, including special tokens, to the same text as the ``tokenizers`` library.

    A byte-level decoder restores the text; if the tokenizer file has no decoder, tokens are joined
    with spaces. Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    definition = read_vocabulary(tokenizer_file)
    return apply_batch_udf(
        lambda id_lists: _build_decoder(definition)(id_lists), as_column(ids), "string"
    )


def encode_and_decode(text: ColumnOrName, tokenizer_file: str = WORD_BPE) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text, using a single Python UDF."""
    definition = read_vocabulary(tokenizer_file)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = _build_encoder(definition)(texts)
        return pa.StructArray.from_arrays(
            [ids, _build_decoder(definition)(ids)], ["ids", "decoded"]
        )

    return apply_batch_udf(
        round_trip, sanitize_text(text), "ids array<int>, decoded string"
    )


class PrefixEncoder:
    """A BPE encoder that indexes a model's merges to encode words prefix by prefix."""

    def __init__(self, model: dict) -> None:
        if model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError(
                "Models that mark continuations or skip merges are not supported."
            )
        vocab = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        symbols = [token for token in vocab if len(token) == 1]
        token_texts = {vocab[symbol]: symbol for symbol in symbols}
        token_texts |= {
            vocab[symbol + self._suffix]: self._spell(symbol) for symbol in symbols
        }

        # Maps each token to the (rank, left, right) of the merge that produces it.
        self._origins = dict.fromkeys(token_texts, (-1, None, None))
        self._ranks: dict[tuple[int, int], int] = {}
        unresolved = set()
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = vocab[first], vocab[second], vocab[first + second]
            if left not in token_texts or right not in token_texts:
                unresolved |= {left, right} - token_texts.keys()
            # Skip unreachable merges, whose parts are never adjacent as earlier merges apply first.
            elif self._stay_apart(left, right):
                if token in unresolved:
                    raise ValueError(
                        "A merge uses a token that only a later merge makes."
                    )
                self._ranks[left, right] = rank
                self._origins[token] = (rank, left, right)
                token_texts[token] = token_texts[left] + token_texts[right]

        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._lengths = {
            token: len(token_text) for token, token_text in token_texts.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token, token_text in token_texts.items():
            self._automaton.add_word(token_text, (token, len(token_text)))
        self._automaton.make_automaton()

    def last_tokens(self, word: str) -> list[int]:
        """Return the last token in the encoding of each prefix of a pre-token."""
        last_ids = [None] * len(word)
        is_compatible = self._compatible
        # At each position the automaton reports the tokens that are suffixes of the prefix.
        for end, (token, length) in self._automaton.iter(self._spell(word)):
            if last_ids[end] is None and (
                length > end or is_compatible(last_ids[end - length], token)
            ):
                last_ids[end] = token
        return last_ids

    def encode(self, word: str) -> list[int]:
        """Encode a pre-token as ids by backtracking through the last tokens of its prefixes."""
        last_ids = self.last_tokens(word)
        ids = []
        end = len(word) - 1
        while end >= 0:
            ids.append(last_ids[end])
            end -= self._lengths[last_ids[end]]
        return ids[::-1]

    def _spell(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + _END_OF_WORD) if self._suffix else word

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the tokens' concatenated text as exactly these two tokens.

        Their merges are undone in reverse rank order. At each step, the pair at the boundary must
        not have a merge that takes priority over the one just undone. Rank ties go to the leftmost.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._origins[left]
            right_rank, right_start, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False


@kept_in_worker
def _build_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    encoder = PrefixEncoder(json.loads(definition)["model"])
    return load_tokenizer(definition).text_encoder(encoder.encode, _WORD_CACHE_SIZE)


@kept_in_worker
def _build_decoder(definition: str) -> Callable[[pa.ListArray], pa.Array]:
    config = json.loads(definition)
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError("Only a byte-level decoder, or none, is supported.")
    to_bytes, separator = (
        (token_bytes, b"") if config["decoder"] else (str.encode, b" ")
    )
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    unknown_id = max(id_to_token) + 1
    id_to_bytes = pa.array(
        [
            separator + to_bytes(id_to_token[n]) if n in id_to_token else b""
            for n in range(unknown_id + 1)
        ]
    )

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id)
        ids = pc.if_else(
            pc.less(ids, 0), unknown_id, pc.min_element_wise(ids, unknown_id)
        )
        offsets = [0, *id_lists.value_lengths().fill_null(0).to_numpy().cumsum()]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, id_to_bytes.take(ids)), b""
        )
        texts = [
            text[len(separator) :].decode(errors="replace")
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return lambda id_lists: pa.concat_arrays(
        map(decode_batch, iter_slices(id_lists, _DECODE_BATCH_BYTES))
    )
