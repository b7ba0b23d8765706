"""Deterministic sampling based only on ids and a seed, so reruns and task retries agree."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import score
from tallyhouse.functions.questions import SCALE_ANSWERS
from tallyhouse.keys import ORG
from tallyhouse.lookups import MAX_BROADCAST_KEYS
from tallyhouse.operators.extracts import normalize_responses
from tallyhouse.operators.ratings import segment_histograms
from tallyhouse.scratch import materialize
from tallyhouse.skew import (
    skew_join,
    repartition_evenly,
    sum_before,
    with_running_aggregates,
)
from tallyhouse.sources.tables import SurveyTables

# Ids compress so well that size-based partitioning would give one task millions of rows to sort.
ROWS_PER_TASK = 500_000


def stratified_response_sample(
    tables: SurveyTables, one_in: int = 10, seed: int = 0, slice_rows: int = 2_000
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of the n responses in each tenant and segment.

    Each stratum is ordered by a hash of the id, and the first responses are selected. To avoid
    sorting a whole stratum, the hash range is split into slices of about ``slice_rows`` rows.
    Cumulative row counts determine each slice's quota, and only slices with a positive quota are
    ranked. Smaller strata form a single slice. The sampling weights of a stratum sum to its size.

    Responses are shuffled once, into enough partitions that each task sorts about
    ``ROWS_PER_TASK`` rows.
    """
    stratum_key = [ORG, "has_segment", "segment_key"]
    slice_key = [*stratum_key, "slice"]
    responses = normalize_responses(tables["responses"]).select(
        "response_id",
        ORG,
        F.col("segment_id").isNotNull().alias("has_segment"),
        F.coalesce("segment_id", F.lit(0)).alias("segment_key"),
        "submitted",
    )
    n_rows = responses.count()

    def left_join_lookup(
        df: DataFrame, lookup_df: DataFrame, join_key: list[str]
    ) -> DataFrame:
        can_broadcast = n_rows // slice_rows <= MAX_BROADCAST_KEYS
        return skew_join(
            df, F.broadcast(lookup_df) if can_broadcast else lookup_df, join_key, "left"
        )

    stratum_sizes = responses.groupBy(stratum_key).agg(F.count("*").alias("size"))
    large_strata = materialize(stratum_sizes.where(F.col("size") > slice_rows))
    is_large = F.isnotnull("size")
    id_hash = F.xxhash64(F.lit(seed), "response_id")
    sliced = left_join_lookup(responses, large_strata, stratum_key).withColumn(
        "slice",
        F.zeroifnull(
            F.floor((id_hash / 2.0**64 + 0.5) * F.ceil(F.col("size") / slice_rows))
        ),
    )
    sample_size = F.ceil(F.col("size") / one_in)
    slice_counts = sliced.where(is_large).groupBy(*slice_key, "size").count()
    slice_quotas = (
        with_running_aggregates(
            slice_counts, stratum_key, ["slice"], n_before=sum_before(F.col("count"))
        )
        .select(*slice_key, (sample_size - F.col("n_before")).alias("n_wanted"))
        .where(F.col("n_wanted") > 0)
    )
    n_partitions = max(
        responses.sparkSession.sparkContext.defaultParallelism,
        n_rows // ROWS_PER_TASK + 1,
    )
    rank_window = Window.partitionBy(slice_key).orderBy(id_hash, "response_id")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stratum_size = F.coalesce("size", F.count("*").over(unbounded_window))
    return (
        left_join_lookup(sliced, slice_quotas, slice_key)
        .where(~is_large | F.isnotnull("n_wanted"))
        .repartition(n_partitions, *slice_key)
        .withColumns({"rank": F.row_number().over(rank_window), "size": stratum_size})
        .where(F.col("rank") <= F.coalesce("n_wanted", sample_size))
        .select(
            "response_id",
            ORG,
            F.when(F.col("has_segment"), F.col("segment_key")).alias("segment_id"),
            "submitted",
            (F.col("size") / sample_size).alias("weight"),
        )
    )


def bootstrap_score_interval(
    tables: SurveyTables,
    resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute a percentile bootstrap confidence interval for each segment's score.

    Sampling n answers with replacement is equivalent to one multinomial draw from the segment's
    ten-bin histogram, so the cost of a resample is independent of n.
    """
    values = np.array(SCALE_ANSWERS)
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_interval(segment_id: int, counts: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng([seed, int(segment_id) % 2**64])
        n, nonzero_mask = counts.sum(), counts > 0
        means = (
            rng.multinomial(n, counts[nonzero_mask] / n, resamples)
            @ values[nonzero_mask]
            / n
        )
        return np.quantile(means, quantiles, method="nearest")

    @F.pandas_udf("array<double>")
    def interval_udf(segment_ids: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series(map(compute_interval, segment_ids, counts), dtype=object)

    return (
        repartition_evenly(segment_histograms(tables), "segment_id")
        .withColumn("interval", interval_udf("segment_id", "counts"))
        .select(
            "segment_id",
            ORG,
            "n_answers",
            score(),
            F.col("interval")[0].alias("score_low"),
            F.col("interval")[1].alias("score_high"),
        )
    )
