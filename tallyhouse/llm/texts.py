"""Helpers for processing a batch of texts within a task, in chunks of bounded size."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterable, Iterator, Sized
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PASSAGE_LENGTH = 1 << 16
CHUNK_LENGTH = 1 << 17

# Character classes are bit flags, so the classes in a word can be combined with bitwise OR.
SPACE = 0
LOWER = 1
UPPER = 2
MARK = 4
DIGIT = 8
STOP = 16
PUNCTUATION = 32
SYMBOL = 64
LETTER = LOWER | UPPER
# Characters that end a sentence, and Unicode punctuation characters that are rare in prose.
SENTENCE_TERMINATORS = ".!?…。！？؟।"
MARKUP_SYMBOLS = "#%&*@\\_{}•"

_ASCII_SPACE = re.compile(rb"\s")


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_decoded_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and invalid UTF-8 as U+FFFD."""
    return (text.decode(errors="replace") for text in iter_utf8_bytes(texts))


def iter_word_lists(text: bytes) -> Iterator[list[bytes]]:
    """Yield one word list per passage, splitting on ASCII whitespace and lowercasing A to Z."""
    start = 0
    while start < len(text):
        separator = _ASCII_SPACE.search(text, start + PASSAGE_LENGTH)
        end = separator.end() if separator else len(text)
        if words := text[start:end].lower().split():
            yield words
        start = end


def chunked(
    items: Iterable[tuple[int, Sized]], target_length: int
) -> Iterator[tuple[np.ndarray, list]]:
    """Batch (row index, item) pairs into (row indices, items) totalling about ``target_length``."""
    row_indices, chunk, total_length = [], [], 0
    for row_index, item in items:
        row_indices.append(row_index)
        chunk.append(item)
        total_length += len(item)
        if total_length >= target_length:
            yield np.array(row_indices), chunk
            row_indices, chunk, total_length = [], [], 0
    if row_indices:
        yield np.array(row_indices), chunk


def get_lengths(items: list) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def get_start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def binary_array_from_offsets(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a zero-copy binary array by slicing ``data`` at consecutive 64-bit offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def multiplicative_hash(values: np.ndarray) -> np.ndarray:
    """Hash each value so that the high bits of the result depend on all of its bits."""
    values = values.astype(np.uint64, copy=False)
    return (values ^ (values >> 29)) * np.uint64(0x9E3779B97F4A7C15)


class CharacterChunk(NamedTuple):
    """Concatenated passages, each padded with a space on both sides."""

    rows: np.ndarray  # source row index of each passage
    lengths: np.ndarray  # length of each passage
    codes: np.ndarray  # lowercased code points
    kinds: np.ndarray


def iter_character_chunks(texts: Iterable[str]) -> Iterator[CharacterChunk]:
    """Yield the code points and character classes of all texts. Empty texts have no passages."""
    passages = (
        (row, f" {passage} ")
        for row, text in enumerate(texts)
        for passage in _iter_passages(text)
    )
    for rows, chunk in chunked(passages, CHUNK_LENGTH):
        codes = np.frombuffer("".join(chunk).encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        unique_codes = np.flatnonzero(np.bincount(codes))
        lower_lookup, class_lookup = (
            np.zeros(unique_codes[-1] + 1, dtype) for dtype in (np.uint32, np.uint8)
        )
        lower_lookup[unique_codes] = [
            ord(chr(code).lower()[0]) for code in unique_codes
        ]
        class_lookup[unique_codes] = [
            _classify_character(chr(code)) for code in unique_codes
        ]
        yield CharacterChunk(
            rows, get_lengths(chunk), lower_lookup.take(codes), class_lookup.take(codes)
        )


def _iter_passages(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = start + PASSAGE_LENGTH
        if end < len(text):
            end = (
                max(text.rfind(space, start + 1, end) for space in string.whitespace)
                + 1
                or end
            )
        yield text[start:end]
        start = end


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character in SENTENCE_TERMINATORS:
        return STOP
    if character in MARKUP_SYMBOLS:
        return SYMBOL
    category = unicodedata.category(character)[0]
    return {"M": MARK, "N": DIGIT, "P": PUNCTUATION}.get(category, SYMBOL)
