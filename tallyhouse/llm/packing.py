"""Build training batches that minimize padding for a given number of length buckets."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.repeats import repeat_rows
from tallyhouse.llm.tokens import Vocabulary
from tallyhouse.scratch import write_and_reload
from tallyhouse.skew import skew_join, sum_before, with_running_aggregates


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` padded lengths that minimize the total number of pad tokens.

    Uses dynamic programming over the observed lengths, since an optimal boundary is always one of
    them. ``cost[j]`` is the minimum padded size of the ``j`` shortest lengths, and each iteration
    allows one more bucket. Ties are broken in favor of lower boundaries.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = cum_counts * np.array([0, *lengths])
    splits = [np.zeros(len(cum_counts), int)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_cost, cost = cost, cost.copy()
        splits.append(np.zeros(len(cum_counts), int))
        for end, length in enumerate(lengths, start=1):
            candidate_costs = (
                prev_cost[:end] + (cum_counts[end] - cum_counts[:end]) * length
            )
            splits[-1][end], cost[end] = candidate_costs.argmin(), candidate_costs.min()
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = splits.pop()[end]
    return boundaries[::-1]


def pack_into_batches(
    docs: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    vocabulary_path: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text`` and assign all tokens to batches, returning one row per sequence.

    Each text and its end token are split into sequences of up to ``max_length`` tokens, without
    truncation. A sequence is assigned to the first ``bucket`` whose ``padded_length`` fits it. Each
    bucket is shuffled using ``seed`` and split into batches of as many padded sequences as
    ``token_budget`` allows, so only its last batch can be partial. ``batch_id`` and ``slot`` are
    zero-based.

    Tokens are materialized once and shuffled once; ranking uses only ids. The result is independent
    of input order and partitioning. A null or empty text produces a single end token, a null
    ``doc_id`` is preserved, duplicate rows are each packed and distinguished by ``copy``, and other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    if not (n_buckets >= 1 and 1 <= max_length <= token_budget):
        raise ValueError(
            "Packing needs a bucket, and a token budget of at least max_length."
        )
    vocabulary = Vocabulary(docs.sparkSession, vocabulary_path)
    sequences = write_and_reload(_split_into_sequences(docs, vocabulary, max_length))
    distinct_sequences = write_and_reload(
        sequences.groupBy("doc_id", "digest", "token_start", "n_tokens").agg(
            F.min("row_id").alias("row_id"), F.count("*").alias("n_copies")
        )
    )
    # Safe to collect: there is one row per length, so at most max_length rows.
    length_stats = (
        distinct_sequences.groupBy("n_tokens")
        .agg(F.sum("n_copies"), F.max("n_copies"))
        .collect()
    )
    histogram = {length: count for length, count, _ in length_stats}
    copies = repeat_rows(
        distinct_sequences,
        "row_id",
        max((max_copies for *_, max_copies in length_stats), default=0),
    )
    boundaries = find_optimal_boundaries(histogram, n_buckets) or [max_length]
    assignments = _place(copies, histogram, boundaries, token_budget, seed)
    return skew_join(
        assignments, sequences.select("row_id", "packed"), ["row_id"]
    ).select(
        *assignments.drop("row_id").columns,
        vocabulary.unpack(F.col("packed")).alias("token_ids"),
    )


def build_padded_batches(sequences: DataFrame, pad_id: int) -> DataFrame:
    """Aggregate ``pack_into_batches`` output into one row per batch with padded ``input_ids``."""
    padding = F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens"))
    padded_sequence = F.struct(
        "slot", "doc_id", "n_tokens", F.concat("token_ids", padding).alias("ids")
    )
    return (
        sequences.groupBy("batch_id", "bucket", "padded_length")
        .agg(F.sort_array(F.collect_list(padded_sequence)).alias("members"))
        .withColumns(
            {
                "doc_ids": F.col("members.doc_id"),
                "lengths": F.col("members.n_tokens"),
                "input_ids": F.col("members.ids"),
            }
        )
        .drop("members")
    )


def _split_into_sequences(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    token_width = vocabulary.width
    n_tokens = (F.length("packed") / token_width).cast("int")
    token_start = F.explode(
        F.sequence(F.lit(0), n_tokens - 1, F.lit(max_length))
    ).alias("token_start")
    token_slice = F.col("packed").substr(
        F.col("token_start") * token_width + 1, F.lit(max_length * token_width)
    )
    return (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("digest"),
            vocabulary.encode(F.col("text")).alias("packed"),
        )
        .select("*", token_start)
        .withColumn("packed", token_slice)
        .withColumns({"n_tokens": n_tokens, "row_id": F.monotonically_increasing_id()})
    )


def _place(
    sequences: DataFrame,
    histogram: Mapping[int, int],
    boundaries: list[int],
    token_budget: int,
    seed: int,
) -> DataFrame:
    """Assign batches by rank within each bucket, without moving a bucket to a single partition."""
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    for length, count in histogram.items():
        bucket_sizes[np.searchsorted(boundaries, length)] += count
    batch_sizes = token_budget // np.array(boundaries)
    n_batches = -(-bucket_sizes // batch_sizes)

    def lookup_by_bucket(values):
        return F.array(*(F.lit(int(value)).cast("long") for value in values))[
            F.col("bucket")
        ]

    key_columns = ["doc_id", "digest", "token_start", "copy"]
    bucket = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("n_tokens"))
    )
    ranked = with_running_aggregates(
        sequences.withColumns(
            {"bucket": bucket, "draw": F.xxhash64(F.lit(seed), *key_columns)}
        ),
        ["bucket"],
        ["draw", *key_columns],
        position=sum_before(F.lit(1)),
    ).withColumn("capacity", lookup_by_bucket(batch_sizes))
    batch_id = lookup_by_bucket(np.cumsum(n_batches) - n_batches) + F.expr(
        "position div capacity"
    )
    return ranked.select(
        "row_id",
        batch_id.alias("batch_id"),
        (F.col("position") % F.col("capacity")).cast("int").alias("slot"),
        "bucket",
        lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        "doc_id",
        "copy",
        "token_start",
        "n_tokens",
    )
