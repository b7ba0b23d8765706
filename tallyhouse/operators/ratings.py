"""Pre-aggregated inputs for the analyses.

A *valid answer* is a submitted answer from 1 to 10 to a scale question of the response's own
tenant. Responses are aggregated before being joined to surveys, so large surveys do not skew the
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total, totals
from tallyhouse.functions.questions import SCALE_ANSWERS, is_scale, valid_rating
from tallyhouse.keys import ORG, SEGMENT_KEY, SURVEY_KEY
from tallyhouse.operators.extracts import (
    dated_surveys,
    filter_dimension,
    normalize_responses,
    drop_null_rows,
    get_response_links,
    segment_dimension,
    survey_dimension,
)
from tallyhouse.sources.tables import SurveyTables

PARTICIPATION_COLUMNS = ["n_responses", "n_submitted"]
RATING_COLUMNS = ["n_answers", "rating_sum", "rating_squares"]


def count_participation() -> list[Column]:
    """Return the aggregate expressions for ``PARTICIPATION_COLUMNS``."""
    return [F.count("*").alias("n_responses"), total("submitted").alias("n_submitted")]


def sum_ratings(rating: Column | None = None) -> list[Column]:
    """Return the aggregate expressions for ``RATING_COLUMNS``: count, sum and sum of squares."""
    rating = valid_rating() if rating is None else rating
    return [
        F.count(rating).alias("n_answers"),
        total(rating).alias("rating_sum"),
        total(rating * rating).alias("rating_squares"),
    ]


def scale_surveys(tables: SurveyTables) -> DataFrame:
    return survey_dimension(tables).filter(is_scale()).drop("prompt", "question_type")


def rated_responses(tables: SurveyTables) -> DataFrame:
    return normalize_responses(tables["responses"]).filter(valid_rating().isNotNull())


def aggregate_valid_answers(tables: SurveyTables, *group_cols: str) -> DataFrame:
    """Aggregate ``RATING_COLUMNS`` by survey and ``group_cols``, then join survey attributes."""
    ratings = (
        rated_responses(tables).groupBy(*SURVEY_KEY, *group_cols).agg(*sum_ratings())
    )
    return ratings.join(scale_surveys(tables), SURVEY_KEY)


def segment_ratings(tables: SurveyTables, *group_cols: Column | str) -> DataFrame:
    """Return ``RATING_COLUMNS`` and label per existing segment and survey-level ``group_cols``."""
    ratings = (
        aggregate_valid_answers(tables, "segment_id")
        .groupBy(*SEGMENT_KEY, *group_cols)
        .agg(*totals(*RATING_COLUMNS))
    )
    return ratings.join(segment_dimension(tables), SEGMENT_KEY)


def segment_histograms(tables: SurveyTables) -> DataFrame:
    """Return ``RATING_COLUMNS`` and a valid-answer histogram (``counts``) per existing segment."""
    counts = [
        total(F.when(F.col("answer") == v, F.col("n_answers"))) for v in SCALE_ANSWERS
    ]
    return (
        aggregate_valid_answers(tables, "segment_id", "answer")
        .groupBy(SEGMENT_KEY)
        .agg(*totals(*RATING_COLUMNS), F.array(counts).alias("counts"))
        .join(segment_dimension(tables).select(SEGMENT_KEY), SEGMENT_KEY)
    )


def survey_participation(tables: SurveyTables, *group_cols: Column | str) -> DataFrame:
    """Return ``PARTICIPATION_COLUMNS`` and ``created_at`` per dated survey and ``group_cols``."""
    counts = (
        normalize_responses(tables["responses"])
        .groupBy(*SURVEY_KEY, *group_cols)
        .agg(*count_participation())
    )
    return counts.join(dated_surveys(tables), SURVEY_KEY)


def collect_response_tags(tables: SurveyTables) -> DataFrame:
    """Collect each response's filter ids into a sorted ``tags`` array.

    Join the result on tenant and response to exclude other tenants' filters. Duplicates are removed
    before the shuffle, so array length is bounded by the tenant's number of filters.
    """
    return (
        drop_null_rows(get_response_links(tables["filterships"]), "response_id")
        .join(filter_dimension(tables), "filter_id")
        .groupBy(ORG, "response_id")
        .agg(F.sort_array(F.collect_set("filter_id")).alias("tags"))
    )


def with_tags(responses: DataFrame, tables: SurveyTables) -> DataFrame:
    """Add a ``tags`` array to each response, empty for untagged responses."""
    tagged = responses.join(collect_response_tags(tables), [ORG, "response_id"], "left")
    return tagged.withColumn("tags", F.coalesce("tags", F.array()))


def tag_set_participation(tables: SurveyTables) -> DataFrame:
    """Aggregate ``PARTICIPATION_COLUMNS`` by tenant and non-empty set of ``tags``.

    People keep their tags across surveys, so there are far fewer tag sets than responses.
    """
    tagged = normalize_responses(tables["responses"]).join(
        collect_response_tags(tables), [ORG, "response_id"]
    )
    return tagged.groupBy(ORG, "tags").agg(*count_participation())


def tag_set_ratings(tables: SurveyTables) -> DataFrame:
    """Aggregate ``PARTICIPATION_COLUMNS`` and ``RATING_COLUMNS`` by tenant and non-empty tag set."""
    scale_flags = scale_surveys(tables).select(
        *SURVEY_KEY, F.lit(True).alias("is_scale")
    )
    return (
        normalize_responses(tables["responses"])
        .join(scale_flags, SURVEY_KEY, "left")
        .join(collect_response_tags(tables), [ORG, "response_id"])
        .groupBy(ORG, "tags")
        .agg(
            *count_participation(),
            *sum_ratings(F.when(F.col("is_scale"), valid_rating())),
        )
    )
