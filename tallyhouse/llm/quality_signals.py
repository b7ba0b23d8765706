"""Quality classifier inputs: counts for the labelling functions, hashed features for the scorer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm import texts as T
from tallyhouse.llm.stop_words import STOP_WORDS

# All signals are word counts except the last two, which count characters.
SIGNAL_NAMES = (
    "words",
    "stop_words",
    "alphabetic",
    "shouted",
    "with_symbol",
    "with_run",
    "sentence_ends",
    "stutters",
    "echoes",
    "repeated_triples",
    "characters",
    "letters",
)
REPEAT_WINDOW = 4
LONG_WORD_LENGTH = 12


class WordFeatures(NamedTuple):
    """Per-word feature arrays for one chunk. Repetition is detected across each full text."""

    row: np.ndarray
    spelling: np.ndarray  # hash of the word's letters and digits
    length: np.ndarray
    letters: np.ndarray
    kinds: np.ndarray  # bitwise OR of the word's character classes
    last_kind: np.ndarray
    with_run: np.ndarray  # contains the same punctuation mark or symbol twice in a row
    stutter: np.ndarray  # equals the previous word
    echo: np.ndarray  # equals one of the previous REPEAT_WINDOW words
    repeated_triple: np.ndarray  # ends a trigram seen earlier in the text


class _RepetitionTracker:
    """Detects repeated words and trigrams within a text, carrying state across chunks."""

    def __init__(self):
        self._last_rows = np.zeros(0, np.int64)
        self._last_words = np.zeros(0, np.uint64)
        # Sorted trigram hashes of the latest text. The max-value sentinel keeps searches in bounds.
        self._none = self._triples = np.array([2**64 - 1], np.uint64)

    def find(
        self, rows: np.ndarray, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of words matching the word at each lag, and of previously seen trigrams."""
        current_chunk = slice(len(self._last_rows), None)
        # Salt the hashes with the row index so that words from different texts never match.
        words = np.append(
            self._last_words,
            T.multiplicative_hash(word_hashes + T.multiplicative_hash(rows)),
        )
        rows = np.append(self._last_rows, rows)
        lagged = [
            _lag_within_group(words, offset, rows)
            for offset in range(1, REPEAT_WINDOW + 1)
        ]
        trigrams = (
            T.multiplicative_hash(T.multiplicative_hash(words) + lagged[0]) + lagged[1]
        )[current_chunk]
        unique_trigrams, first_indices = np.unique(trigrams, return_index=True)
        is_unseen = (
            self._triples[np.searchsorted(self._triples, unique_trigrams)]
            != unique_trigrams
        )
        is_repeated = np.ones(len(trigrams), bool)
        is_repeated[first_indices[is_unseen]] = False

        seen_trigrams = self._triples if rows[0] == rows[-1] else self._none
        new_trigrams = unique_trigrams[
            is_unseen & (rows[current_chunk][first_indices] == rows[-1])
        ]
        self._triples = np.insert(
            seen_trigrams, np.searchsorted(seen_trigrams, new_trigrams), new_trigrams
        )
        tail_indices = np.flatnonzero(rows == rows[-1])[-REPEAT_WINDOW:]
        self._last_rows, self._last_words = rows[tail_indices], words[tail_indices]
        return (words == lagged)[:, current_chunk], is_repeated


def extract_word_features(texts: Iterable[str]) -> Iterator[WordFeatures]:
    tracker = _RepetitionTracker()
    for rows, lengths, char_codes, char_classes in T.iter_character_chunks(texts):
        boundaries = np.flatnonzero(np.diff(char_classes != T.SPACE)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        if not len(starts):
            continue
        word_rows = rows[np.searchsorted(np.cumsum(lengths), starts, "right")]
        is_word_char = (char_classes & (T.LETTER | T.MARK | T.DIGIT)) != 0
        is_repeated_symbol = (
            ~is_word_char
            & (char_classes != T.SPACE)
            & (char_codes == np.roll(char_codes, 1))
        )
        word_hashes = _hash_words(char_codes * is_word_char, starts)
        lag_matches, is_repeated_trigram = tracker.find(word_rows, word_hashes)
        yield WordFeatures(
            row=word_rows,
            spelling=word_hashes,
            length=ends - starts,
            letters=np.add.reduceat(
                (char_classes & T.LETTER) != 0, starts, dtype=np.int32
            ),
            kinds=np.bitwise_or.reduceat(char_classes, starts),
            last_kind=char_classes[ends - 1],
            with_run=np.logical_or.reduceat(is_repeated_symbol, starts),
            stutter=lag_matches[0],
            echo=np.any(lag_matches, axis=0),
            repeated_triple=is_repeated_trigram,
        )


def _hash_words(char_codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each word by summing its character bigram hashes. Code 0 means no character."""
    bigrams = (char_codes + np.roll(char_codes, 1) * np.uint32(0x01000193)) * np.uint32(
        0x9E3779B1
    )
    hashes = (bigrams ^ (bigrams >> 15)) * char_codes
    return np.add.reduceat(hashes, starts, dtype=np.uint32).astype(np.uint64)


def _lag_within_group(
    values: np.ndarray, offset: int, group_ids: np.ndarray
) -> np.ndarray:
    """Return the value ``offset`` positions earlier in the same group, or 0 if there is none."""
    shifted = np.zeros_like(values)
    shifted[offset:] = values[:-offset] * (group_ids[offset:] == group_ids[:-offset])
    return shifted


def count_signals(texts: Iterable[str], n_texts: int) -> np.ndarray:
    """Return a count matrix with one row per entry in ``SIGNAL_NAMES`` and one column per text."""
    stop_word_hashes = next(extract_word_features([" ".join(STOP_WORDS)])).spelling
    totals = np.zeros((len(SIGNAL_NAMES), n_texts), np.int64)
    for words in extract_word_features(texts):
        signals = {
            "words": np.ones(len(words.row), bool),
            "stop_words": np.isin(words.spelling, stop_word_hashes),
            "alphabetic": words.letters > 0,
            "shouted": ((words.kinds & T.LETTER) == T.UPPER) & (words.letters > 1),
            "with_symbol": (words.kinds & T.SYMBOL) != 0,
            "with_run": words.with_run,
            "sentence_ends": words.last_kind == T.STOP,
            "stutters": words.stutter,
            "echoes": words.echo,
            "repeated_triples": words.repeated_triple,
            "characters": words.length,
            "letters": words.letters,
        }
        row_starts = np.flatnonzero(np.diff(words.row, prepend=-1))
        for total, name in zip(totals, SIGNAL_NAMES):
            total[words.row[row_starts]] += np.add.reduceat(
                signals[name], row_starts, dtype=np.int64
            )
    return totals


def compute_hashed_features(words: WordFeatures, feature_bits: int) -> np.ndarray:
    """Return six hashed feature indices for each word.

    The features are the word hash, word shape, shape bigram, length bigram, repetition flags, and
    whether the word continues a repeated phrase.
    """
    shape = (words.last_kind * np.uint64(256) + words.kinds) * np.uint64(
        2
    ) + words.with_run
    length = np.minimum(words.length, LONG_WORD_LENGTH).astype(np.uint64)
    features = [
        words.spelling,
        shape,
        shape + (_lag_within_group(shape, 1, words.row) << 20),
        length + (_lag_within_group(length, 1, words.row) << 8),
        (words.stutter * 4 + words.echo * 2 + words.repeated_triple).astype(np.uint64),
        (
            words.repeated_triple
            & _lag_within_group(words.repeated_triple, 1, words.row)
        ).astype(np.uint64),
    ]
    namespaced = [
        feature * np.uint64(len(features)) + np.uint64(i)
        for i, feature in enumerate(features)
    ]
    return (
        T.multiplicative_hash(T.multiplicative_hash(np.stack(namespaced)))
        >> np.uint64(64 - feature_bits)
    ).astype(np.intp)
