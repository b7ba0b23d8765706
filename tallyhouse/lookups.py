"""Semi-joins and anti-joins of a very large table against the keys of a much smaller batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.wallclock import seconds_between, timestamp_ntz_literal
from tallyhouse.scratch import materialize

# A key has at most four id or timestamp columns, so this many take under 100 MB per executor.
MAX_BROADCAST_KEYS = 500_000
# Maximum number of ranges pushed down to the scan; together they cover all keys. With several
# dozen, the scan's generated code is too long for the JVM to compile and runs 20 times slower.
MAX_RANGES = 12
# Every row is tested against each range, so only split at gaps that skip this fraction of the scan.
MIN_GAP_FRACTION = 1 / 500
# For large key sets, the ranges are derived from the min and max of at most this many buckets.
MAX_SLICES = 100_000
# Bloom filter sizing: 64-bit words per row, target bits per key, and the minimum bits per key below
# which the filter is useless. The filter has at most MAX_BROADCAST_KEYS // 2 rows.
BLOOM_WORDS = 16
BLOOM_BITS_PER_KEY = 16
MIN_BLOOM_BITS_PER_KEY = 2


def build_key_filter(
    keys_df: DataFrame, on: Sequence[str], growing: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a table with ``keys_df`` on the ``on`` columns.

    The keys are counted first. Up to ``MAX_BROADCAST_KEYS`` are broadcast, so the table is only
    scanned; adaptive query execution would choose a broadcast only after shuffling it. Larger key
    sets are deduplicated and shuffle-joined with the rows that pass a Bloom filter of the keys.
    The key ranges of ``growing``, a non-null id or timestamp column, are pushed down to the scan,
    so the data between them is skipped using Parquet statistics.
    """
    n_keys = keys_df.count()
    in_ranges = (
        _build_range_predicate(keys_df, growing, n_keys) if growing else F.lit(True)
    )
    keys = _broadcast_if_small(keys_df.select(*on), n_keys)
    bloom = _BloomFilter(keys_df.select(*on), n_keys)

    def filter_by_keys(rows: DataFrame) -> DataFrame:
        rows = rows.filter(in_ranges)
        candidates = bloom.join(rows, "left_semi") if bloom.helps_with(rows) else rows
        return null_safe_filter_join(
            candidates, keys, on, "left_semi", non_null=growing
        )

    return filter_by_keys


def without_keys(
    rows: DataFrame, unwanted: DataFrame, on: Sequence[str], growing: str | None = None
) -> DataFrame:
    """Anti-join ``rows`` with ``unwanted``, without a shuffle if the keys can be broadcast.

    Larger key sets use a Bloom filter. Rows that it rules out are not shuffled, and a join on the
    key columns alone recovers its few false positives. If there are too many keys even for a Bloom
    filter, the rows within the unwanted ranges of ``growing`` are shuffled.
    """
    n_keys = unwanted.count()
    keys = _broadcast_if_small(unwanted.select(*on), n_keys)
    if n_keys <= MAX_BROADCAST_KEYS:
        return null_safe_filter_join(rows, keys, on, "left_anti")
    bloom = _BloomFilter(unwanted.select(*on), n_keys)
    if bloom.helps_with(rows):
        candidate_keys = bloom.join(rows.select(*on), "left_semi")
        false_positives = materialize(
            null_safe_filter_join(candidate_keys, keys, on, "left_anti")
        )
        return bloom.join(rows, "left_anti").union(
            build_key_filter(false_positives, on)(rows)
        )
    if not growing:
        return null_safe_filter_join(rows, keys, on, "left_anti")
    in_ranges = _build_range_predicate(unwanted, growing, n_keys)
    out_of_range = rows.filter(~in_ranges | F.isnull(growing))
    return out_of_range.union(
        null_safe_filter_join(rows.filter(in_ranges), keys, on, "left_anti")
    )


def semi_join_without_shuffle(
    rows: DataFrame, targets: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join without shuffling ``rows``, even if ``targets`` is too large to broadcast.

    Only the distinct keys are joined, and rows with unmatched keys are then filtered out. Falls
    back to a regular semi-join if there are more unmatched keys than a Bloom filter can hold.
    """
    unmatched_keys = materialize(
        rows.select(*on).distinct().join(targets, list(on), "left_anti")
    )
    if unmatched_keys.count() < _bloom_capacity(MAX_BROADCAST_KEYS // 2):
        return without_keys(rows, unmatched_keys, on)
    return rows.join(targets, list(on), "left_semi").select(rows.columns)


def _bloom_capacity(n_rows: int) -> int:
    return n_rows * 64 * BLOOM_WORDS // MIN_BLOOM_BITS_PER_KEY


class _BloomFilter:
    """A Bloom filter of the keys, stored as a broadcast table of bounded size.

    Spark only injects its own runtime Bloom filter when one join side has a selective predicate.
    """

    def __init__(self, keys: DataFrame, n_keys: int):
        self._keys, self._n_keys = keys, n_keys
        target_rows = n_keys * BLOOM_BITS_PER_KEY // (64 * BLOOM_WORDS) + 1
        self._n_rows = min(target_rows, MAX_BROADCAST_KEYS // 2)

    def helps_with(self, rows: DataFrame) -> bool:
        """Return whether the filter should be applied to ``rows``.

        The keys must be too many to broadcast but within the filter's capacity. The key types must
        also match, because different types hash differently.
        """
        is_suitable_size = (
            MAX_BROADCAST_KEYS < self._n_keys <= _bloom_capacity(self._n_rows)
        )
        return (
            is_suitable_size
            and rows.select(self._keys.columns).dtypes == self._keys.dtypes
        )

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        """Return the rows that may match a key (semi-join) or that cannot match (anti-join)."""
        row_index, word_index, mask = self._place()
        all_bits_set = F.col("_bloom_words")[word_index].bitwiseAND(mask) == mask
        return rows.join(
            F.broadcast(self._table),
            (row_index == F.col("_bloom_row")) & all_bits_set,
            how,
        )

    def _place(self) -> tuple[Column, Column, Column]:
        """Return a key's row index, word index, and the mask of the three bits that it sets."""
        key_hash = f"xxhash64({', '.join(self._keys.columns)})"
        row_index = f"pmod(shiftright({key_hash}, 30), {self._n_rows})"
        word_index = f"int(pmod(shiftright({key_hash}, 18), {BLOOM_WORDS}))"
        bits = (
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return F.expr(row_index), F.expr(word_index), F.expr(" | ".join(bits))

    @cached_property
    def _table(self) -> DataFrame:
        positions = self._keys.select(*self._place()).toDF("_bloom_row", "word", "bits")
        words = [F.expr(f"bit_or(if(word = {i}, bits, 0))") for i in range(BLOOM_WORDS)]
        return materialize(
            positions.groupBy("_bloom_row").agg(F.array(words).alias("_bloom_words"))
        )


def _build_range_predicate(keys: DataFrame, growing: str, n_keys: int) -> Column:
    """Build a predicate on ``growing`` that covers all keys with a few tight ranges.

    The key span is split at its widest gaps, so an outlier adds a range instead of widening one.
    """
    kind = dict(keys.dtypes)[growing]
    values = keys.select(F.col(growing).alias("value")).dropna()
    if n_keys <= MAX_BROADCAST_KEYS:
        lows = highs = np.unique(values.toArrow()["value"].to_numpy())
    else:
        lows, highs = _get_bucket_min_max(values, kind, n_keys)
    predicates = [
        f"{growing} >= CAST('{low}' AS {kind}) AND {growing} <= CAST('{high}' AS {kind})"
        for low, high in _merge_ranges(lows, highs)
    ]
    # Combine pairwise into a balanced tree, because a long OR chain is slow to plan.
    while len(predicates) > 1:
        predicates = [
            f"({' OR '.join(predicates[i : i + 2])})"
            for i in range(0, len(predicates), 2)
        ]
    return F.expr(predicates[0]) if predicates else F.lit(False)


def _merge_ranges(lows: np.ndarray, highs: np.ndarray) -> list[tuple]:
    """Merge ascending ranges across all but their widest gaps."""
    if not len(lows):
        return []
    starts = lows.astype(np.uint64)
    ends = highs.astype(np.uint64)
    gaps = starts[1:] - ends[:-1]
    widest = np.argsort(gaps)[::-1][: MAX_RANGES - 1]
    covered_span = ends[-1:] - starts[:1] - gaps[widest].sum()
    split_indices = np.sort(widest[gaps[widest] > covered_span * MIN_GAP_FRACTION])
    return list(
        zip(lows[np.append(0, split_indices + 1)], highs[np.append(split_indices, -1)])
    )


def _get_bucket_min_max(
    values: DataFrame, kind: str, n_values: int
) -> list[np.ndarray]:
    """Return each bucket's min and max, widening buckets until at most ``MAX_SLICES`` remain."""
    value = F.col("value")
    is_timestamp = kind == "timestamp_ntz"
    numeric_value = (
        seconds_between(timestamp_ntz_literal("1970-01-01 00:00:00"), value)
        if is_timestamp
        else value
    )
    shift = 0 if n_values <= MAX_SLICES else (n_values // MAX_SLICES).bit_length() + 8
    while True:
        buckets = values.groupBy(
            F.shiftright(numeric_value.cast("bigint"), shift).alias("slice")
        )
        bounds = (
            buckets.agg(F.min(value), F.max(value))
            .drop("slice")
            .limit(MAX_SLICES + 1)
            .toArrow()
        )
        if len(bounds) <= MAX_SLICES:
            return [np.sort(column.to_numpy()) for column in bounds.columns]
        shift = min(shift + 8, 63)


def _broadcast_if_small(keys: DataFrame, n_keys: int) -> DataFrame:
    return F.broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys.distinct()


def null_safe_filter_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    non_null: str | None = None,
) -> DataFrame:
    """Run a null-safe semi- or anti-join. The ``non_null`` key uses faster, plain equality."""
    keys = other.select([F.col(name).alias(f"_{name}") for name in on])

    def build_join_condition(name: str) -> Column:
        left, right = F.col(name), keys[f"_{name}"]
        return left == right if name == non_null else left.eqNullSafe(right)

    return rows.join(keys, [*map(build_join_condition, on)], how)
