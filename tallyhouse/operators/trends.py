"""Participation and score trends over time.

Windows over days or months have partitions bounded by the date range. Windows over a tenant's
surveys have no such bound, so they use the skew-safe ``with_running_aggregates``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import (
    participation_rate,
    score,
    snap_to_zero,
    total,
    totals,
)
from tallyhouse.functions.questions import is_scale
from tallyhouse.functions.wallclock import truncate_to_date, period_start
from tallyhouse.keys import ORG, SURVEY_KEY
from tallyhouse.operators.extracts import (
    dated_surveys,
    normalize_responses,
    drop_null_rows,
    survey_dimension,
)
from tallyhouse.operators.ratings import (
    PARTICIPATION_COLUMNS,
    count_participation,
    segment_ratings,
    sum_ratings,
    survey_participation,
    aggregate_valid_answers,
)
from tallyhouse.skew import max_before, min_after, sum_before, with_running_aggregates
from tallyhouse.sources.tables import SurveyTables

SURVEY_SORT_COLUMNS = ["created_at", "survey_id"]


def _months_between(start: Column | str, end: Column | str) -> Column:
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def monthly_engagement_trend(tables: SurveyTables) -> DataFrame:
    """Compute each tenant's monthly participation and score, gap-filling inactive months."""
    month_window = Window.partitionBy(ORG).orderBy("month_start")
    months_to_next = _months_between(
        "month_start", F.lead("month_start").over(month_window)
    )
    measures = ["n_surveys", *PARTICIPATION_COLUMNS, "n_answers", "rating_sum"]
    return (
        normalize_responses(tables["responses"])
        .groupBy(SURVEY_KEY)
        .agg(*count_participation(), *sum_ratings())
        .join(drop_null_rows(survey_dimension(tables), "created_at"), SURVEY_KEY)
        .groupBy(ORG, period_start("created_at", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_surveys"),
            *totals(*PARTICIPATION_COLUMNS),
            *[
                total(F.when(is_scale(), F.col(c))).alias(c)
                for c in ("n_answers", "rating_sum")
            ],
        )
        .withColumn("span", F.coalesce(months_to_next, F.lit(1)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            ORG,
            F.add_months("month_start", "offset").alias("month_start"),
            *[
                F.when(F.col("offset") == 0, F.col(c)).otherwise(0).alias(c)
                for c in measures
            ],
        )
        .select(
            ORG,
            "month_start",
            "n_surveys",
            "n_responses",
            participation_rate(),
            score(),
        )
        .withColumn("previous_score", F.lag("score").over(month_window))
    )


def rolling_segment_scores(tables: SurveyTables, weeks: int = 13) -> DataFrame:
    """Compute each segment's score per survey day and over the trailing ``weeks`` ending on it."""
    rolling_window = (
        Window.partitionBy("segment_id")
        .orderBy(F.unix_date("survey_day"))
        .rangeBetween(1 - 7 * weeks, Window.currentRow)
    )
    n_rolling = F.sum("n_answers").over(rolling_window)
    return drop_null_rows(segment_ratings(tables, "survey_day"), "survey_day").select(
        "segment_id",
        "survey_day",
        ORG,
        score().alias("day_score"),
        n_rolling.alias("n_rolling"),
        (F.sum("rating_sum").over(rolling_window) / n_rolling).alias("rolling_score"),
    )


def question_score_change(tables: SurveyTables) -> DataFrame:
    """Compare each survey's score with the tenant's previous survey on the same question."""
    question_key = [ORG, "question_id"]
    survey_scores = with_running_aggregates(
        drop_null_rows(aggregate_valid_answers(tables), "created_at").select(
            *question_key, *SURVEY_SORT_COLUMNS, "n_answers", score()
        ),
        question_key,
        SURVEY_SORT_COLUMNS,
        previous=max_before(F.struct(*SURVEY_SORT_COLUMNS, "score")),
    )
    return survey_scores.select(
        "survey_id",
        *question_key,
        "n_answers",
        "score",
        F.col("previous.survey_id").alias("previous_survey_id"),
        F.datediff(
            truncate_to_date("created_at"), truncate_to_date("previous.created_at")
        ).alias("days_since"),
        (F.col("score") - F.col("previous.score")).alias("score_change"),
    )


def participation_decline_streaks(
    tables: SurveyTables, min_declines: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_declines`` survey-over-survey drops in participation."""
    rate = participation_rate().alias("rate")
    survey_struct = F.struct(*SURVEY_SORT_COLUMNS, "rate")
    surveys = with_running_aggregates(
        survey_participation(tables).select(ORG, *SURVEY_SORT_COLUMNS, rate),
        [ORG],
        SURVEY_SORT_COLUMNS,
        position=sum_before(F.lit(1)),
        previous=max_before(survey_struct),
        following=min_after(survey_struct),
    )
    is_decline = F.coalesce(F.col("rate") < F.col("previous.rate"), F.lit(False))
    next_is_decline = F.coalesce(F.col("following.rate") < F.col("rate"), F.lit(False))
    flag_cols = [is_decline.alias("is_end"), F.isnull("following").alias("ongoing")]
    # Streak starts and ends alternate, so the boundary row before an end is that streak's start.
    boundaries = with_running_aggregates(
        surveys.filter(is_decline != next_is_decline).select(
            *SURVEY_KEY, "position", "rate", *flag_cols
        ),
        [ORG],
        ["position"],
        start=max_before(F.struct("position", "survey_id", "rate")),
    )
    n_declines = F.col("position") - F.col("start.position")
    return boundaries.filter(F.col("is_end") & (n_declines >= min_declines)).select(
        ORG,
        F.col("start.survey_id").alias("start_survey_id"),
        F.col("survey_id").alias("end_survey_id"),
        n_declines.alias("n_falls"),
        F.col("start.rate").alias("start_rate"),
        F.col("rate").alias("end_rate"),
        "ongoing",
    )


def score_change_decomposition(tables: SurveyTables) -> DataFrame:
    """Decompose each quarter-over-quarter score change into within-segment and mix effects.

    A segment's weight is its share of the quarter's answers, so the division can be deferred until
    after summing over segments. This avoids joining the quarterly totals back.
    """

    def period_totals(lag: int, period: str) -> list[Column]:
        return [
            total(F.when(F.col("lag") == lag, F.col("n_answers"))).alias(f"n_{period}"),
            total(F.when(F.col("lag") == lag, F.col("rating_sum"))).alias(
                f"sum_{period}"
            ),
        ]

    def weighted_mean(value: Column, period: str) -> Column:
        return F.try_divide(F.sum(F.col(f"n_{period}") * value), F.sum(f"n_{period}"))

    raw_previous, raw_current = (
        F.try_divide(f"sum_{period}", f"n_{period}") for period in ("before", "now")
    )
    previous = F.coalesce(raw_previous, raw_current)
    current = F.coalesce(raw_current, raw_previous)
    within_effect = (
        weighted_mean(current - previous, "before")
        + weighted_mean(current - previous, "now")
    ) / 2
    mix_effect = (
        weighted_mean(current + previous, "now")
        - weighted_mean(current + previous, "before")
    ) / 2
    quarter = F.add_months(period_start("created_at", "quarter"), 3 * F.col("lag"))
    quarterly_scores = (
        drop_null_rows(aggregate_valid_answers(tables, "segment_id"), "created_at")
        .withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy(ORG, quarter.alias("quarter_start"), "segment_id")
        .agg(*period_totals(0, "now"), *period_totals(1, "before"))
        .groupBy(ORG, "quarter_start")
        .agg(
            F.try_divide(F.sum("sum_now"), F.sum("n_now")).alias("score"),
            F.try_divide(F.sum("sum_before"), F.sum("n_before")).alias(
                "previous_score"
            ),
            snap_to_zero(within_effect).alias("within_effect"),
            snap_to_zero(mix_effect).alias("mix_effect"),
        )
    )
    return drop_null_rows(quarterly_scores, "score", "previous_score")


def tenant_cohort_retention(tables: SurveyTables) -> DataFrame:
    """Compute monthly retention by tenant cohort, where active means having sent a survey."""
    surveys = dated_surveys(tables)
    month = period_start("created_at", "month")
    last_month = surveys.agg(F.max(month)).scalar()
    offsets = F.sequence(F.lit(0), _months_between("cohort_month", "last_month"))
    return (
        surveys.select(ORG, month.alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(ORG)))
        .groupBy(
            "cohort_month",
            _months_between("cohort_month", "month").alias("months_after"),
        )
        .count()
        .groupBy("cohort_month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("months_after", "count"))).alias(
                "active"
            )
        )
        .withColumn("last_month", last_month)
        .withColumn("months_after", F.explode(offsets))
        .selectExpr(
            "cohort_month",
            "months_after",
            "active[0] AS cohort_size",
            "coalesce(try_element_at(active, months_after), 0) AS n_active",
        )
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )
