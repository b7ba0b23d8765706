"""Score metrics computed from valid answers, with every answer weighted equally."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sample_variance, score, totals
from tallyhouse.functions.questions import SCALE_ANSWERS
from tallyhouse.functions.wallclock import truncate_to_date, period_start
from tallyhouse.keys import LABEL_PAIR_KEY, ORG, SEGMENT_KEY, SURVEY_KEY
from tallyhouse.operators.extracts import (
    drop_null_rows,
    response_tags,
    segment_dimension,
)
from tallyhouse.operators.ratings import (
    RATING_COLUMNS,
    rated_responses,
    scale_surveys,
    segment_ratings,
    sum_ratings,
    aggregate_valid_answers,
)
from tallyhouse.scratch import materialize
from tallyhouse.skew import skew_join
from tallyhouse.sources.tables import SurveyTables

# Inclusive rating thresholds for the net score (share of promoters minus share of detractors).
MIN_PROMOTER_SCORE = 9
MAX_DETRACTOR_SCORE = 6


def survey_score_summary(tables: SurveyTables) -> DataFrame:
    """Compute the mean, median, mode, standard deviation and net score of each scale survey.

    All statistics are exact and derived from the survey's ten-bin rating histogram.
    """
    counts = {value: F.col(f"n_{value}") for value in SCALE_ANSWERS}
    n = F.col("n_answers")

    def value_at(position: Column) -> Column:
        below_position = [
            (cum_count < position).cast("int")
            for cum_count in accumulate(counts.values())
        ]
        return SCALE_ANSWERS[0] + sum(below_position)

    median = (value_at(F.ceil(n / 2)) + value_at(F.floor(n / 2) + 1)) / 2
    max_count = F.greatest(*counts.values())
    mode = F.coalesce(
        *[F.when(count == max_count, value) for value, count in counts.items()]
    )
    promoters = sum(
        count for value, count in counts.items() if value >= MIN_PROMOTER_SCORE
    )
    detractors = sum(
        count for value, count in counts.items() if value <= MAX_DETRACTOR_SCORE
    )
    variance = sample_variance(n, F.col("rating_sum"), F.col("rating_squares"))
    return (
        rated_responses(tables)
        .groupBy(SURVEY_KEY)
        .agg(
            *sum_ratings(),
            *[F.count_if(F.col("answer") == v).alias(f"n_{v}") for v in counts],
        )
        .join(scale_surveys(tables), SURVEY_KEY)
        .select(
            "survey_id",
            ORG,
            "n_answers",
            score().alias("mean_score"),
            median.alias("median_score"),
            mode.alias("mode_score"),
            F.sqrt(variance).alias("score_stddev"),
            ((promoters - detractors) / n).alias("net_score"),
        )
    )


def segment_ranking(
    tables: SurveyTables, top_n: int = 3, min_answers: int = 5
) -> DataFrame:
    """Rank each tenant's top and bottom segments per quarter, breaking ties by lowest id."""
    quarter = period_start("created_at", "quarter").alias("quarter_start")
    sort_key = F.when(F.col("side") == "top", -F.col("score")).otherwise(F.col("score"))
    partition_cols = [ORG, "quarter_start", "side"]
    # Spark also applies the rank limit before the shuffle, so no task receives a full partition.
    rank_window = Window.partitionBy(partition_cols).orderBy(sort_key, "segment_id")
    return (
        drop_null_rows(segment_ratings(tables, quarter), "quarter_start")
        .filter(F.col("n_answers") >= min_answers)
        .select("*", score(), F.explode(F.lit(["top", "bottom"])).alias("side"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            *partition_cols,
            "place",
            "segment_id",
            "segment_label",
            "n_answers",
            "score",
        )
    )


def latest_segment_scorecard(tables: SurveyTables) -> DataFrame:
    """Return each segment's latest survey score with its historical and organization scores."""
    answers = materialize(
        drop_null_rows(aggregate_valid_answers(tables, "segment_id"), "created_at")
    )
    surveys = answers.groupBy(SURVEY_KEY).agg(*totals(*RATING_COLUMNS))
    segments = (
        answers.groupBy(SEGMENT_KEY)
        .agg(
            F.max(F.struct("created_at", "survey_id", "n_answers", "rating_sum")).alias(
                "latest"
            ),
            F.sum("n_answers").alias("n_ever"),
            F.sum("rating_sum").alias("sum_ever"),
        )
        .join(segment_dimension(tables), SEGMENT_KEY)
        .select(*SEGMENT_KEY, "latest.*", "n_ever", "sum_ever")
    )
    org_scores = surveys.select(*SURVEY_KEY, score().alias("org_score"))
    return skew_join(segments, org_scores, SURVEY_KEY).select(
        "segment_id",
        *SURVEY_KEY,
        truncate_to_date("created_at").alias("survey_day"),
        "n_answers",
        score().alias("latest_score"),
        F.expr(
            "try_divide(sum_ever - rating_sum, n_ever - n_answers) AS earlier_score"
        ),
        "org_score",
    )


def weighted_segment_filter_scores(tables: SurveyTables) -> DataFrame:
    """Compute the score of each label pair, counting each response once and excluding drafts."""
    tags = (
        drop_null_rows(response_tags(tables), "filter_label")
        .drop("filter_id")
        .distinct()
    )
    return (
        rated_responses(tables)
        .join(tags, [ORG, "response_id"])
        .groupBy(*SURVEY_KEY, "segment_id", "filter_label")
        .agg(*sum_ratings())
        .join(scale_surveys(tables), SURVEY_KEY)
        .join(drop_null_rows(segment_dimension(tables), "segment_label"), SEGMENT_KEY)
        .groupBy(LABEL_PAIR_KEY)
        .agg(F.count_distinct("survey_id").alias("n_surveys"), *totals(*RATING_COLUMNS))
        .select(*LABEL_PAIR_KEY, "n_surveys", "n_answers", score())
    )
