"""Answer distributions: response counts per answer value, including no answer.

All invitations are counted, submitted or not, and form the denominator of each share. Answers
outside the list of values get no column, so a survey's shares can sum to less than 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import totals
from tallyhouse.functions.questions import (
    ALLOWED_ANSWERS,
    NO_ANSWER_BUCKET,
    answer_bucket,
    is_numeric,
)
from tallyhouse.keys import ORG, SEGMENT_KEY, SURVEY_KEY
from tallyhouse.operators.extracts import (
    normalize_responses,
    segment_dimension,
    survey_dimension,
)
from tallyhouse.operators.ratings import count_participation
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import SurveyTables

ALL_ANSWERS = sorted(
    {answer for allowed in ALLOWED_ANSWERS.values() for answer in allowed}
)


def buckets(values: Sequence[int]) -> list[str]:
    return [*map(str, dict.fromkeys(values)), NO_ANSWER_BUCKET]


def count_answers(responses: DataFrame, values: Sequence[int]) -> DataFrame:
    """Return one row per survey with participation counts and an ``n_<bucket>`` per bucket."""
    predicates = [*(f"= {value:d}" for value in dict.fromkeys(values)), "IS NULL"]
    counts = [
        F.expr(f"count_if(answer {predicate}) AS `n_{bucket}`")
        for predicate, bucket in zip(predicates, buckets(values))
    ]
    return (
        normalize_responses(responses)
        .groupBy(SURVEY_KEY)
        .agg(*count_participation(), *counts)
    )


def add_survey_details(counts: DataFrame, tables: SurveyTables) -> DataFrame:
    """Add question type and survey day, dropping rows with no matching survey in their tenant."""
    surveys = survey_dimension(tables).select(
        *SURVEY_KEY, "question_type", "survey_day"
    )
    return counts.join(surveys, SURVEY_KEY)


def survey_histograms(tables: SurveyTables) -> DataFrame:
    """Build answer histograms, aggregating first so the join sees only one row per survey."""
    return add_survey_details(count_answers(tables["responses"], ALL_ANSWERS), tables)


def with_shares(histograms: DataFrame) -> DataFrame:
    """Add ``share_<bucket>`` for each count of a histogram over ``ALL_ANSWERS``."""
    shares = [
        f"n_{bucket} / n_responses AS share_{bucket}" for bucket in buckets(ALL_ANSWERS)
    ]
    return histograms.selectExpr("*", *shares)


def answer_counts(histograms: DataFrame, question_type: str) -> DataFrame:
    return _select_distribution(histograms, question_type, "n")


def answer_shares(histograms: DataFrame, question_type: str) -> DataFrame:
    return _select_distribution(with_shares(histograms), question_type, "share")


def _select_distribution(
    histograms: DataFrame, question_type: str, prefix: str
) -> DataFrame:
    bucket_cols = [
        f"{prefix}_{bucket}" for bucket in buckets(ALLOWED_ANSWERS[question_type])
    ]
    surveys = histograms.filter(F.col("question_type") == question_type)
    return surveys.select(*SURVEY_KEY, "survey_day", *bucket_cols)


def answer_distribution(
    tables: SurveyTables, values: Sequence[int] = ALL_ANSWERS
) -> DataFrame:
    """Return counts and shares for the given answer values, one row per survey and bucket."""
    counts = [F.col(f"`n_{bucket}`").alias(bucket) for bucket in buckets(values)]
    survey_days = tables["surveys"].selectExpr(
        ORG, "id AS survey_id", "date(created_at) AS survey_day"
    )
    return (
        count_answers(tables["responses"], values)
        .join(survey_days, SURVEY_KEY)
        .unpivot(
            [*SURVEY_KEY, "survey_day", "n_responses"], counts, "bucket", "n_answers"
        )
        .selectExpr(
            *SURVEY_KEY,
            "bucket",
            "survey_day",
            "n_answers",
            "n_answers / n_responses AS share",
        )
    )


def segment_answer_distribution(tables: SurveyTables) -> DataFrame:
    """Return answer shares per question and segment across surveys, with tenant-wide shares."""
    question_key = [ORG, "question_id"]
    counts = materialize(
        normalize_responses(tables["responses"])
        .groupBy(*SURVEY_KEY, "segment_id", "answer")
        .agg(F.count("*").alias("n_answers"))
        .join(survey_dimension(tables).filter(is_numeric()), SURVEY_KEY)
        .groupBy(*question_key, "segment_id", answer_bucket())
        .agg(*totals("n_answers"))
        .join(segment_dimension(tables).select(SEGMENT_KEY), SEGMENT_KEY)
    )

    def share_within(*partition_cols: str):
        # Each window partition holds one row per bucket, so at most twelve rows.
        return F.col("n_answers") / F.sum("n_answers").over(
            Window.partitionBy(*partition_cols)
        )

    org_shares = (
        counts.groupBy(*question_key, "bucket")
        .agg(*totals("n_answers"))
        .select(*question_key, "bucket", share_within(*question_key).alias("org_share"))
    )
    shares = counts.withColumn("share", share_within(*question_key, "segment_id"))
    return shares.join(org_shares, [*question_key, "bucket"]).select(
        *question_key, "segment_id", "bucket", "n_answers", "share", "org_share"
    )
