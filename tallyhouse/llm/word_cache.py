"""Byte-level BPE encoding with a cache, so that each distinct word is tokenized only once.

A byte-level BPE tokenizer pre-tokenizes text with a fixed pattern before merging bytes. The pattern
always splits at whitespace after a visible character, and at punctuation after a letter or digit.
The *words* between those boundaries get the same token ids in any context, so they can be cached.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.texts import (
    PASSAGE_LENGTH,
    chunked,
    iter_decoded_texts,
    binary_array_from_offsets,
)

CHUNK_LENGTH = 1 << 22
# The cache is cleared once it exceeds this size.
MAX_CACHE_BYTES = 48 << 20
# Uncached words are sent to the tokenizer in batches of this size, concatenated where possible.
WORDS_PER_CALL = 256

_WORD_BOUNDARY = re.compile(r"(?<=\S)[\t-\r ]|(?<=[^\W_])[.,;:!?/、。，]")
# Byte-level version: there is a boundary where a byte's allowed flags match the next byte's flags.
_SPACE, _PUNCTUATION = 1, 2
_BOUNDARY_FLAGS = bytes(
    _SPACE * (chr(byte) in string.whitespace) + _PUNCTUATION * (byte in b".,;:!?/")
    for byte in range(256)
)
_ALLOWED_BOUNDARY_FLAGS = bytes(
    _SPACE * (byte > 0x20) + _PUNCTUATION * bytes([byte]).isalnum()
    for byte in range(256)
)
_NON_ASCII_SPACES = [
    int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0x3001)) if c.isspace()
]


def is_one_word(text: str) -> bool:
    return not _WORD_BOUNDARY.search(f"a{text}")


class WordCache:
    """A cache of token ids per word.

    ``encode`` returns the concatenated token ids of a list of texts. ``token_sizes`` holds the
    length of each token in bytes.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[int]],
        token_sizes: np.ndarray,
        dtype: str,
    ):
        self._encode = encode
        self._sizes = token_sizes
        self._dtype = dtype
        self._forget()

    def packed_ids(self, texts: pa.Array, end_id: int) -> Iterator[bytes]:
        """Return each text's packed token ids followed by ``end_id``. Null is treated as empty."""
        ids_by_row = [[] for _ in range(len(texts))]
        parts = (
            (row, part)
            for row, text in enumerate(iter_decoded_texts(texts))
            for part in _iter_passages(text)
        )
        for rows, passages in chunked(parts, CHUNK_LENGTH):
            words, passage_offsets = _split_into_words(passages)
            for row, ids in zip(
                rows, _concat_by_offsets(self._look_up(words), passage_offsets)
            ):
                ids_by_row[row].append(ids.as_py())
        end_bytes = np.array(end_id, self._dtype).tobytes()
        return (b"".join([*ids, end_bytes]) for ids in ids_by_row)

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.large_binary())

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        cache_indices = np.full(len(distinct_words) + 1, -1)
        cache_indices[pc.index_in(self._words, distinct_words).fill_null(-1)] = (
            np.arange(len(self._words))
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        # Words with stable boundaries can be concatenated. The others must be encoded separately.
        is_stable = _has_stable_boundaries(distinct_words.take(misses))
        for group, concatenate in (
            (misses[is_stable], True),
            (misses[~is_stable], False),
        ):
            cache_indices[group] = len(self._words) + np.arange(len(group))
            self._learn(distinct_words.take(group), concatenate)
        return self._ids.take(cache_indices[:-1]).take(dict_encoded.indices)

    def _learn(self, words: pa.Array, concatenate: bool) -> None:
        """Encode and cache ``words``, using token byte lengths to find where each one's ids end."""
        id_batches = [np.zeros(0, self._dtype)]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            texts = _concat_by_offsets(batch, [0, len(batch)]) if concatenate else batch
            id_batches.append(
                np.array(self._encode([t.as_py().decode() for t in texts]), self._dtype)
            )
        ids = np.concatenate(id_batches)
        word_offsets = np.cumsum(np.append(0, pc.binary_length(words)))
        id_offsets = np.searchsorted(np.cumsum(self._sizes[ids]), word_offsets, "right")
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, binary_array_from_offsets(ids, id_offsets * ids.itemsize)]
        )


def _iter_passages(text: str) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        boundary = _WORD_BOUNDARY.search(text, start + PASSAGE_LENGTH)
        end = boundary.start() if boundary else len(text)
        yield text[start:end].encode()
        start = end


def _split_into_words(passages: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the offsets of each passage within it."""
    data = b"".join(passages)
    allowed_flags, flags = (
        np.frombuffer(data.translate(table), np.uint8)
        for table in (_ALLOWED_BOUNDARY_FLAGS, _BOUNDARY_FLAGS)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = allowed_flags[:-1] & flags[1:]
    starts = np.flatnonzero(is_start)
    is_start[
        starts[_follows_non_ascii_space(np.frombuffer(data, np.uint8), starts)]
    ] = False
    passage_boundaries = np.cumsum([0, *map(len, passages)])
    is_start[passage_boundaries] = True
    starts = np.flatnonzero(is_start)
    return binary_array_from_offsets(data, starts), np.searchsorted(
        starts, passage_boundaries
    )


def _has_stable_boundaries(words: pa.Array) -> np.ndarray:
    """Return whether each word starts with whitespace and ends with a visible character."""
    data = np.frombuffer(
        _concat_by_offsets(words, [0, len(words)])[0].as_py(), np.uint8
    )
    offsets = np.cumsum(np.append(0, pc.binary_length(words)))
    flags, allowed_flags = (
        np.frombuffer(table, np.uint8)
        for table in (_BOUNDARY_FLAGS, _ALLOWED_BOUNDARY_FLAGS)
    )
    is_stable = (
        flags[data[offsets[:-1]]] & allowed_flags[data[offsets[1:] - 1]]
    ) == _SPACE
    is_stable[_follows_non_ascii_space(data, offsets[1:])] = False
    return is_stable


def _follows_non_ascii_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices of the ``offsets`` that directly follow non-ASCII whitespace."""
    candidates = np.flatnonzero(data[offsets - 1] >= 0x80)
    last, second_last, third_last = (
        data.take(offsets[candidates] - lookback, mode="clip").astype(np.int32)
        for lookback in (1, 2, 3)
    )
    last_two = second_last << 8 | last
    return candidates[
        np.isin(last_two, _NON_ASCII_SPACES)
        | np.isin(third_last << 16 | last_two, _NON_ASCII_SPACES)
    ]


def _concat_by_offsets(parts: pa.Array, offsets) -> pa.Array:
    groups = pa.LargeListArray.from_arrays(offsets, parts)
    return pc.binary_join(groups, pa.scalar(b"", parts.type))
