"""Tokenizer loading and batch pre-tokenization that processes each distinct word only once.

Texts are split into chunks at guaranteed pre-token boundaries. Most chunks are plain Latin-script
words, which are already pre-tokens. The rest are deduplicated and passed through the ``tokenizers``
library's normalizer and pre-tokenizer, so the results follow its Unicode rules exactly.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from ledgermill.llm.workers import kept_in_worker

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Tokenizer pipelines for which chunking is safe: byte-level and lowercase word splitting.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(0x100)
)
_UNICODE_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_UNICODE)}

_BYTES = np.arange(0x100)
# The four excluded values are the UTF-8 lead bytes of all non-ASCII whitespace characters.
_STARTS_NON_WHITESPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_ENDS_WORD = np.isin(_BYTES, list(b",.!?;:\n"))
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_IS_ASCII_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
# UTF-8 encodes the non-ASCII letters in _LETTERS as 0xC3 followed by one of these bytes.
_ENDS_ACCENTED_LETTER = np.isin(_BYTES, [letter.encode()[-1] for letter in _LETTERS])

_WORD_CACHE_SIZE = 2**20
_MAX_CACHED_WORD_LENGTH = 32


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file, resolving a bare file name against ``TOKENIZER_DIR``.

    The contents (a few megabytes) are sent to the tasks, so only the driver needs the file.
    """
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_text(encoding="utf-8")


@dataclass(frozen=True)
class PreTokenized:
    """A dictionary-encoded batch of pre-tokenized texts.

    ``texts`` indexes into ``chunks``, which indexes into the distinct ``pre_tokens`` (bytes).
    """

    texts: pa.ListArray
    chunks: pa.ListArray
    pre_tokens: pa.Array

    def codes(self) -> pa.ListArray:
        """Return each text as a list of indices into ``pre_tokens``."""
        return _expand_indices(self.texts, self.chunks)

    def ids(self, piece_ids: pa.ListArray) -> pa.ListArray:
        """Return the token IDs of each text, given the token IDs of each pre-token."""
        return _expand_indices(self.texts, _expand_indices(self.chunks, piece_ids))


class Tokenizer:
    """Wrapper exposing the individual stages of a BPE tokenizer from the ``tokenizers`` library."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        steps = _get_stage_steps(config["normalizer"]) + _get_stage_steps(
            config["pre_tokenizer"]
        )
        specials_supported = all(map(_is_plain_special, config["added_tokens"]))
        is_supported = (
            steps in (_BYTE_LEVEL_STEPS, _LOWERCASE_WORD_STEPS) and specials_supported
        )
        if (
            not is_supported
            or config["model"]["type"] != "BPE"
            or config["model"]["dropout"]
        ):
            raise ValueError(
                "Only BPE with byte-level or lower-case word splitting is supported."
            )
        backend = tokenizers.Tokenizer.from_str(definition)
        self.size = backend.get_vocab_size()
        self._specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(map(re.escape, self._specials), key=len, reverse=True)
        self._around_specials = re.compile(
            b"(%s)" % (b"|".join(longest_first) or b"(?!)")
        ).split
        self._lower_cases = steps == _LOWERCASE_WORD_STEPS
        self._normalize = (
            backend.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = backend.pre_tokenizer.pre_tokenize_str
        self._pieces = backend.model.tokenize

    def pre_tokenize(self, texts: pa.Array) -> PreTokenized:
        """Split texts into pre-tokens, the units within which BPE merges are applied.

        Each special token is a separate pre-token.
        """
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = _chunk_starts(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        distinct_chunks = chunks.dictionary.cast(pa.string())
        is_word = np.asarray(
            pc.match_substring_regex(distinct_chunks, f"^ ?[{_LETTERS}]+$")
        )
        words = distinct_chunks.filter(is_word)
        if self._lower_cases:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        non_word_splits = map(
            self._split_chunk, chunks.dictionary.filter(~is_word).to_pylist()
        )
        word_splits = _to_list_array(np.arange(len(words) + 1), words.cast(pa.binary()))
        splits = pa.concat_arrays(
            [word_splits, pa.array(list(non_word_splits), word_splits.type)]
        )
        positions = np.where(
            is_word, is_word.cumsum(), len(words) + (~is_word).cumsum()
        )
        splits = splits.take(positions - 1)
        pre_tokens = splits.flatten().dictionary_encode()
        return PreTokenized(
            _to_list_array(
                np.searchsorted(chunk_offsets, text_offsets), chunks.indices
            ),
            _to_list_array(splits.offsets.to_numpy(), pre_tokens.indices),
            pre_tokens.dictionary,
        )

    def piece_count(self, pre_token: bytes) -> int:
        return (
            1
            if pre_token in self._specials
            else len(self._pieces(_bytes_to_unicode(pre_token)))
        )

    def piece_ids(self, word: str) -> list[int]:
        """Return the library's token IDs for a pre-token in the vocabulary's byte-level alphabet."""
        return [piece.id for piece in self._pieces(word)]

    def text_encoder(
        self, merge: Callable[[str], list[int]], cache_size: int = _WORD_CACHE_SIZE
    ) -> Callable[[pa.Array], pa.ListArray]:
        """Build a function that encodes texts as token IDs, using ``merge`` for each pre-token."""
        cache = _PreTokenCache(self._specials, merge, cache_size)

        def encode(texts: pa.Array) -> pa.ListArray:
            pre_tokenized = self.pre_tokenize(texts)
            packed = map(
                cache.__getitem__,
                pre_tokenized.pre_tokens.to_numpy(zero_copy_only=False),
            )
            ids, offsets = flatten_bytes(pa.array(list(packed), pa.binary()))
            return pre_tokenized.ids(_to_list_array(offsets // 4, ids.view(np.int32)))

        return encode

    def _split_chunk(self, chunk: bytes) -> list[bytes]:
        pre_tokens = []
        for part in self._around_specials(chunk):
            if part in self._specials:
                pre_tokens.append(part)
            else:
                words = self._split(self._normalize(part.decode()))
                pre_tokens += [token_bytes(word) for word, _ in words]
        return pre_tokens


class _PreTokenCache(dict):
    """Bounded cache mapping pre-tokens to their token IDs, packed as 32-bit integers."""

    def __init__(
        self,
        special_tokens: dict[bytes, int],
        merge: Callable[[str], list[int]],
        max_size: int,
    ) -> None:
        super().__init__(
            {
                token: np.int32(token_id).tobytes()
                for token, token_id in special_tokens.items()
            }
        )
        self._merge = merge
        self._room = max_size

    def __missing__(self, pre_token: bytes) -> bytes:
        # Evict the newest entries first, since frequent words tend to be cached early.
        if len(self) >= self._room:
            for _ in range(self._room // 4):
                self.popitem()
        ids = array("i", self._merge(_bytes_to_unicode(pre_token))).tobytes()
        if len(pre_token) <= _MAX_CACHED_WORD_LENGTH:
            self[pre_token] = ids
        return ids


@kept_in_worker
def load_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer from its JSON definition. The result is cached per process."""
    return Tokenizer(definition)


def token_bytes(token: str) -> bytes:
    """Decode a token from a byte-level vocabulary into raw bytes."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values`` between consecutive element offsets."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _chunk_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find chunk boundaries before a word's leading space and between a letter and punctuation."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _STARTS_NON_WHITESPACE[data[spaces + 1]]
    # A trailing space must not be treated as the leading space of the next text's first word.
    is_boundary[text_offsets - 1] = False
    candidates = np.flatnonzero((data[2:] < ord("A")) & (data[2:] != ord(" "))) + 2
    prev_bytes = data[candidates - 1]
    is_accented = (data[candidates - 2] == 0xC3) & _ENDS_ACCENTED_LETTER[prev_bytes]
    is_boundary[candidates] = _ENDS_WORD[data[candidates]] & (
        _IS_ASCII_LETTER[prev_bytes] | is_accented
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _bytes_to_unicode(pre_token: bytes) -> str:
    return codecs.charmap_decode(pre_token, "strict", _BYTE_TO_UNICODE)[0]


def _to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _expand_indices(
    index_lists: pa.ListArray, replacements: pa.ListArray
) -> pa.ListArray:
    """Replace each index ``i`` in ``index_lists`` with the elements of ``replacements[i]``."""
    # Arrow's take() is several times faster on short binary values than on short lists.
    packed = to_binary_array(
        replacements.values.to_numpy(), replacements.offsets.to_numpy()
    )
    data, offsets = flatten_bytes(packed.take(index_lists.values))
    return _to_list_array(
        offsets[index_lists.offsets.to_numpy()] // 4, data.view(np.int32)
    )


def _get_stage_steps(stage: dict | None) -> list[dict]:
    steps = (
        []
        if stage is None
        else stage.get("normalizers", stage.get("pretokenizers", [stage]))
    )
    return [{key: step[key] for key in step if key != "trim_offsets"} for step in steps]


def _is_plain_special(token: dict) -> bool:
    """Return whether an added token is matched literally and never spans a chunk boundary."""
    flags = (token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized"))
    return (
        not any(flags)
        and re.fullmatch(r"[\w<>|/\[\]-]+", token["content"], re.A) is not None
    )
