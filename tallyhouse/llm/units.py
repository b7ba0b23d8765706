"""Count the units of texts, such as words or byte n-grams, and sum per-unit values for each text.

The unit table grows with the corpus and stays distributed. A bounded number of its most frequent
rows are broadcast and looked up while the texts are scanned. Occurrences of all other units are
joined with the table. This keeps the sums exact without shuffling texts or frequent units.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import texts as T

# Words never contain a newline, so it can serve as both the end-of-text marker and left padding.
END_MARKER = b"\n"
# Counting benefits from large chunks, in which units repeat. Lookups do not.
GRAMS_PER_TALLY = 1 << 22
WORDS_PER_TALLY = 1 << 19
UNITS_PER_LOOKUP = 1 << 16
# Longer words always go through the join, which bounds the broadcast in bytes as well as rows.
MAX_BROADCAST_UNIT_LENGTH = 32

# A chunk of passages: each passage's row index, each passage's unit count, and the flattened units.
Chunk = tuple[np.ndarray, np.ndarray, np.ndarray]


class UnitTokenizer(NamedTuple):
    """A strategy for splitting texts into units. Every text yields at least its end marker."""

    spark_type: str
    cut: Callable[[Iterable[bytes], int], Iterator[Chunk]]
    tally: Callable[
        [Iterable[bytes]], Iterator[Sequence]
    ]  # distinct units and counts, per chunk


def word_tokenizer() -> UnitTokenizer:
    """Return a tokenizer that splits on ASCII whitespace, lowercases A-Z and adds an end marker."""

    def iter_passages(texts: Iterable[bytes]) -> Iterator[tuple[int, list[bytes]]]:
        for row, text in enumerate(texts):
            yield from (
                (row, words) for words in chain(T.iter_word_lists(text), [[END_MARKER]])
            )

    def tokenize(texts: Iterable[bytes], chunk_size: int) -> Iterator[Chunk]:
        for rows, passages in T.chunked(iter_passages(texts), chunk_size):
            yield rows, T.get_lengths(passages), np.fromiter(
                chain.from_iterable(passages), object
            )

    def count_words(texts: Iterable[bytes]) -> Iterator[Sequence]:
        arrays = (
            (row, pa.array(words, pa.binary())) for row, words in iter_passages(texts)
        )
        for _, passages in T.chunked(arrays, WORDS_PER_TALLY):
            yield pc.value_counts(pa.concat_arrays(passages)).flatten()

    return UnitTokenizer("binary", tokenize, count_words)


def byte_ngram_tokenizer(context_length: int) -> UnitTokenizer:
    """Return a tokenizer that emits each byte with the ``context_length`` bytes before it.

    Texts are first split into words as in ``word_tokenizer`` and rejoined with single spaces.
    """

    def iter_windows(text: bytes) -> Iterator[np.ndarray]:
        body = b" ".join(map(b" ".join, T.iter_word_lists(text))) + END_MARKER
        windows = np.ndarray(
            len(body),
            "<i8",
            END_MARKER * context_length + body + bytes(8),
            strides=(1,),
        )
        for start in range(0, len(body), T.PASSAGE_LENGTH):
            yield windows[start : start + T.PASSAGE_LENGTH]

    def tokenize(texts: Iterable[bytes], chunk_size: int) -> Iterator[Chunk]:
        parts = (
            (row, part) for row, text in enumerate(texts) for part in iter_windows(text)
        )
        for rows, passages in T.chunked(parts, chunk_size):
            ngrams = np.concatenate(passages)
            ngrams &= 256 ** (context_length + 1) - 1
            yield rows, T.get_lengths(passages), ngrams

    def count_ngrams(texts: Iterable[bytes]) -> Iterator[Sequence]:
        for *_, ngrams in tokenize(texts, GRAMS_PER_TALLY):
            ngrams.sort()
            run_starts = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1]))
            yield ngrams[run_starts], np.diff(run_starts, append=len(ngrams))

    return UnitTokenizer("long", tokenize, count_ngrams)


def count_units(docs: DataFrame, tokenizer: UnitTokenizer) -> DataFrame:
    """Count each ``unit``'s occurrences in training rows (not ``held_out``) and in all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held_out in (False, True):
                mask = batch["held_out"].to_numpy(zero_copy_only=False) == held_out
                for units, counts in tokenizer.tally(
                    compress(T.iter_utf8_bytes(batch["text"]), mask)
                ):
                    n_train = pc.multiply(counts, int(not held_out))
                    yield pa.record_batch(
                        {"unit": units, "n_train": n_train, "n_all": counts}
                    )

    return (
        docs.select("text", "held_out")
        .mapInArrow(
            count_partition, f"unit {tokenizer.spark_type}, n_train long, n_all long"
        )
        .groupBy("unit")
        .agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all"))
    )


class UnitSums:
    """Sum the ``values`` columns of a unit table over the units of each text.

    The table must be materialized and contain every unit that occurs in the texts.
    """

    def __init__(
        self,
        table: DataFrame,
        tokenizer: UnitTokenizer,
        values: Sequence[str],
        max_broadcast_rows: int,
    ):
        is_short = (
            F.octet_length(F.col("unit").cast("string")) <= MAX_BROADCAST_UNIT_LENGTH
        )
        should_broadcast = (
            F.col("n_all") >= _find_min_broadcast_count(table, max_broadcast_rows)
        ) & is_short
        frequent_units = table.where(should_broadcast).select("unit", *values).toArrow()
        # A lookup miss returns index -1, which selects this trailing column of zeros.
        value_matrix = np.array(
            [np.append(frequent_units[name].to_numpy(), 0.0) for name in values]
        )
        unit_index = pd.Index(frequent_units["unit"].to_numpy())
        self._head = table.sparkSession.sparkContext.broadcast(
            (unit_index, value_matrix)
        )
        self._tail = table.where(~should_broadcast).select("unit", *values)
        self._units = tokenizer
        self._values = list(values)

    def begin(self, text: Column) -> Column:
        """Return a struct of ``n_units``, partial sums over frequent units, and ``rare`` units."""
        broadcast_lookup = self._head
        tokenizer = self._units
        values = self._values
        sum_fields = ", ".join(f"{name} double" for name in values)

        @F.arrow_udf(f"n_units long, {sum_fields}, rare array<{tokenizer.spark_type}>")
        def sum_frequent_units(texts: pa.Array) -> pa.Array:
            unit_index, value_matrix = broadcast_lookup.value
            n_units, n_rare = np.zeros((2, len(texts)), np.int64)
            totals = np.zeros((len(values), len(texts)))
            rare_units = []
            for rows, lengths, units in tokenizer.cut(
                T.iter_utf8_bytes(texts), UNITS_PER_LOOKUP
            ):
                indices = unit_index.get_indexer(units)
                starts = T.get_start_offsets(lengths)
                for total, column in zip(totals, value_matrix):
                    np.add.at(total, rows, np.add.reduceat(column[indices], starts))
                np.add.at(n_units, rows, lengths)
                np.add.at(
                    n_rare, rows, np.add.reduceat(indices < 0, starts, dtype=np.int64)
                )
                rare_units.append(units[indices < 0])
            offsets = np.cumsum([0, *n_rare], dtype=np.int32)
            rare_lists = pa.ListArray.from_arrays(offsets, np.concatenate(rare_units))
            rare_lists = rare_lists.cast(
                pa.list_(pa.binary() if rare_units[0].dtype == object else pa.int64())
            )
            field_names = ["n_units", *values, "rare"]
            return pa.StructArray.from_arrays(
                [n_units, *totals, rare_lists], field_names
            )

        return sum_frequent_units(text)

    def finish(self, partial_df: DataFrame, column: str) -> DataFrame:
        """Return the complete sums per ``row_id`` by adding the values of the rare units.

        ``partial_df`` must be materialized and hold the result of ``begin`` in ``column``.
        """
        frequent_sums = partial_df.select(
            "row_id", *(f"{column}.{name}" for name in self._values)
        )
        rare_units = partial_df.select(
            "row_id", F.explode(f"{column}.rare").alias("unit")
        )
        return (
            frequent_sums.unionByName(rare_units.join(self._tail, "unit").drop("unit"))
            .groupBy("row_id")
            .agg(*(F.sum(name).alias(name) for name in self._values))
        )


def _find_min_broadcast_count(table: DataFrame, max_rows: int) -> int:
    """Return the smallest power-of-two count that at most ``max_rows`` units reach.

    The result is at least 2, because a unit that occurs only once is not worth broadcasting.
    """
    histogram = table.groupBy(F.length(F.bin("n_all"))).count().collect()
    n_rows = 0
    for bit_length, count in sorted(histogram, reverse=True):
        n_rows += count
        if n_rows > max_rows:
            return 1 << bit_length
    return 2
