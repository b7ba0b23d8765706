"""Cross-tenant benchmarks by question. A single question may be shared by every tenant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import clamp, score, snap_to_zero, totals
from tallyhouse.keys import ORG
from tallyhouse.operators.cooccurrence import build_cooccurrence_terms
from tallyhouse.operators.ratings import (
    RATING_COLUMNS,
    segment_ratings,
    aggregate_valid_answers,
)
from tallyhouse.scratch import materialize
from tallyhouse.skew import skew_join, sum_after, sum_before, with_running_aggregates
from tallyhouse.sources.tables import SurveyTables

MIN_ANSWERS = 5


def tenant_question_scores(
    tables: SurveyTables, min_answers: int = MIN_ANSWERS
) -> DataFrame:
    return (
        aggregate_valid_answers(tables)
        .groupBy(ORG, "question_id")
        .agg(*totals(*RATING_COLUMNS))
        .filter(F.col("n_answers") >= min_answers)
        .select(ORG, "question_id", "n_answers", score())
    )


def question_benchmark(
    tables: SurveyTables, min_answers: int = MIN_ANSWERS
) -> DataFrame:
    """Compute the mean and exact quartiles of scores per question, weighting tenants equally."""
    ranked = with_running_aggregates(
        tenant_question_scores(tables, min_answers),
        ["question_id"],
        ["score", ORG],
        n_below=sum_before(F.lit(1)),
        n_above=sum_after(F.lit(1)),
    )

    def quantile(percent: int) -> Column:
        # Linear interpolation gives weight only to the one or two scores next to the position.
        position = (F.col("n_below") + F.col("n_above")) * (percent / 100)
        weight = F.greatest(1 - F.abs(F.col("n_below") - position), F.lit(0))
        return F.sum(weight * F.col("score")).alias(f"p{percent}")

    return ranked.groupBy("question_id").agg(
        F.count("*").alias("n_organizations"),
        *totals("n_answers"),
        F.avg("score").alias("mean_score"),
        *map(quantile, (25, 50, 75)),
    )


def org_benchmark_rank(
    tables: SurveyTables, min_answers: int = MIN_ANSWERS
) -> DataFrame:
    """Return each tenant's score per question, with the peer mean and its percentile mid-rank."""
    scores = materialize(tenant_question_scores(tables, min_answers))
    tenant_score = F.col("score")
    n_tied = F.col("n_tied")
    score_stats = with_running_aggregates(
        scores.groupBy("question_id", "score").agg(F.count("*").alias("n_tied")),
        ["question_id"],
        ["score"],
        n_below=sum_before(n_tied),
        n_above=sum_after(n_tied),
        sum_below=sum_before(n_tied * tenant_score),
        sum_above=sum_after(n_tied * tenant_score),
    )
    n_peers = F.col("n_below") + F.col("n_above") + n_tied - 1
    peer_sum = F.col("sum_below") + F.col("sum_above") + (n_tied - 1) * tenant_score
    return skew_join(scores, score_stats, ["question_id", "score"]).select(
        *scores.columns,
        n_peers.alias("n_peers"),
        F.try_divide(peer_sum, n_peers).alias("peer_score"),
        F.try_divide(F.col("n_below") + (n_tied - 1) / 2, n_peers).alias("standing"),
    )


def question_correlation(tables: SurveyTables, min_segments: int = 10) -> DataFrame:
    """Compute the Pearson correlation of each question pair over the segments that answered both.

    Each segment is a sparse vector of scores over the question bank. Questions with fewer than
    ``min_segments`` segments cannot appear in the result, so they are filtered out first.
    """
    scores = materialize(
        segment_ratings(tables, "question_id").select(
            "segment_id", "question_id", score()
        )
    )
    eligible_questions = (
        scores.groupBy("question_id").count().filter(F.col("count") >= min_segments)
    )
    vectors = (
        skew_join(scores, eligible_questions, ["question_id"], "left_semi")
        .groupBy("segment_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("question_id", "score"))).alias(
                "scores"
            )
        )
    )
    a, b = F.col("first.score"), F.col("second.score")
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        build_cooccurrence_terms(vectors.drop("segment_id"), "scores")
        .groupBy(
            F.col("first.question_id").alias("question_a"),
            F.col("second.question_id").alias("question_b"),
        )
        .agg(
            F.count("*").alias("n_segments"),
            F.when(has_variance, snap_to_zero(clamp(pearson, -1.0, 1.0))).alias(
                "correlation"
            ),
        )
        .filter(F.col("n_segments") >= min_segments)
    )
