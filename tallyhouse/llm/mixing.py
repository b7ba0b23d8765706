"""Mix data sources to target weights using Poisson sampling with replacement."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.repeats import repeat_rows
from tallyhouse.scratch import write_and_reload

# Broadcast the rates table only if its measured size is within this limit.
MAX_BROADCAST_BYTES = 32 << 20
RATE_ROW_BYTES = 64
ADDED_COLUMNS = ["copy", "n_copies", "target_weight", "repetition_rate", "shuffle_key"]


def poisson_quantile(uniform: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Return the smallest count whose Poisson CDF exceeds ``uniform``.

    The PMF is built from ratios of consecutive terms in log space to avoid underflow for any mean.
    The support is truncated to ``half_width`` around the mean, since the probability of counts
    outside that range is below the resolution of a 53-bit uniform sample.
    """
    counts = np.zeros(len(uniform), np.int64)
    for rate in np.unique(mean[mean > 0]):
        half_width = 10 * math.sqrt(rate) + 20
        support = np.arange(
            max(0, math.floor(rate - half_width)), math.ceil(rate + half_width)
        )
        log_pmf = np.concatenate([[0], np.cumsum(math.log(rate) - np.log(support[1:]))])
        cdf = np.cumsum(np.exp(log_pmf - log_pmf.max()))
        mask = mean == rate
        counts[mask] = support[np.searchsorted(cdf / cdf[-1], uniform[mask], "right")]
    return counts


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, ``target_weight`` and required ``repetition_rate`` of each ``source``.

    ``weights`` are normalized to sum to 1 over the sources present in ``docs``, and unlisted
    sources are excluded. If omitted, each source is weighted by its size to the power
    ``1 / temperature``. The mixture is ``epochs`` times the size of the input. A document's
    ``size`` defaults to its character count plus one for the end-of-text marker. A null source is
    treated as a regular source.
    """
    numeric_args = [epochs, *(weights or {}).values()]
    if not (temperature > 0 and all(0 <= value < math.inf for value in numeric_args)):
        raise ValueError(
            "Weights and epochs must be finite and at least 0, temperature above 0."
        )
    size = F.coalesce(F.length("text"), F.lit(0)) + 1 if size is None else size
    sources = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(size).cast("double").alias("size")
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = docs.sparkSession.createDataFrame(
            weight_rows, "named string, weight double"
        )
        sources = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("named")), "left"
        )
    sources = write_and_reload(sources.filter("size > 0"))
    total_weight, total_size = sources.agg(F.sum("weight"), F.sum("size")).first()
    target_weight = F.col("weight") / F.lit(total_weight)
    return sources.filter("weight > 0").select(
        "source",
        "size",
        target_weight.alias("target_weight"),
        (target_weight * epochs * F.lit(total_size) / F.col("size")).alias(
            "repetition_rate"
        ),
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Repeat each document a Poisson-distributed number of times and shuffle all copies.

    The mean is the rate of the document's source in ``rates``, which defaults to
    ``compute_repetition_rates(docs)``, so sources match their target weights in expectation. Some
    documents get zero copies even at rates above 1. Sampling uses a hash of ``seed``, ``doc_id``
    and ``text``, so it is deterministic across reruns and task retries.

    Input columns are preserved and ``ADDED_COLUMNS`` are appended, replacing any with the same
    name. The output is partitioned and sorted within partitions by ``shuffle_key``, a per-copy
    hash. Rows with null ids or null, empty or long texts are sampled normally and copied in full.
    Duplicate rows get the same counts and keys, so their copies are adjacent. Empty input returns
    an empty DataFrame.
    """
    rates = compute_repetition_rates(docs) if rates is None else rates
    rates = rates.select("source", "target_weight", "repetition_rate")
    row_bytes = F.coalesce(F.octet_length("source"), F.lit(0)) + RATE_ROW_BYTES
    n_bytes, max_rate = rates.agg(F.sum(row_bytes), F.max("repetition_rate")).first()
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        rates = F.broadcast(rates)

    @F.arrow_udf("long")
    def sample_copy_counts(uniform: pa.Array, mean: pa.Array) -> pa.Array:
        return pa.array(
            poisson_quantile(uniform.to_numpy(), mean.fill_null(0).to_numpy())
        )

    hashed_docs = docs.drop(*ADDED_COLUMNS).select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    uniform = F.shiftrightunsigned("draw", 11) / F.lit(2.0**53)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for the filter on n_copies.
    n_copies = sample_copy_counts.asNondeterministic()(uniform, "repetition_rate")
    joined = hashed_docs.join(
        rates, F.col("row.source").cast("string").eqNullSafe(F.col("source"))
    )
    return (
        repeat_rows(joined.withColumn("n_copies", n_copies), "draw", max_rate or 0)
        .withColumn("shuffle_key", F.xxhash64("draw", "copy"))
        .select("row.*", *ADDED_COLUMNS)
        .hint("rebalance", "shuffle_key")
        .sortWithinPartitions("shuffle_key")
    )
