"""Predict participation in each tenant's latest survey from its earlier surveys.

Both models are logistic regressions on recent and long-run participation, question type and send
time. The latest survey may still be open, so predictions are scaled by the share of submissions
that typically arrive within the time elapsed so far.

To prevent target leakage, the latest survey's outcomes are masked before features are built, and
both training examples and predictions use history from earlier days only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.measures import participation_rate, total, totals
from tallyhouse.functions.questions import BOOLEAN, TEXT
from tallyhouse.functions.wallclock import seconds_between, timestamp_ntz_literal
from tallyhouse.keys import ORG, SURVEY_KEY
from tallyhouse.lookups import build_key_filter
from tallyhouse.models.logistic import fit_logistic, logit, smoothed_rate, sigmoid
from tallyhouse.operators.extracts import (
    normalize_responses,
    drop_null_rows,
    survey_dimension,
)
from tallyhouse.operators.ratings import (
    PARTICIPATION_COLUMNS,
    count_participation,
    with_tags,
)
from tallyhouse.scratch import materialize
from tallyhouse.skew import skew_join
from tallyhouse.sources.tables import SurveyTables

# Prior strength: at this many invitations, the observed rate and the parent group's weigh equally.
PRIOR_INVITATIONS = 10.0

# The data cutoff is inferred from the last event, so assume every survey was open this long or more.
MIN_SECONDS_OPEN = 3 * 3600

# Keep rates this far from 0 and 1, where the logit is undefined.
RATE_MARGIN = 0.001

# First and last hour of the working day, inclusive.
OFFICE_HOURS = (6, 18)

# Invitation and submission counts visible to the models. Both are zero for the latest survey.
_HISTORY_COLUMNS = ["n_seen", "n_seen_submitted"]
_PROFILE_KEY = [*SURVEY_KEY, "unit", "profile"]


def participation_forecast(tables: SurveyTables) -> DataFrame:
    """Return the forecast and actual participation rates for each tenant's latest survey."""
    surveys = _build_survey_history(tables)
    final_rate = fit_logistic(
        surveys, _survey_features(), F.col("n_seen_submitted"), F.col("n_seen")
    )
    return surveys.filter("is_latest").select(
        *SURVEY_KEY,
        "n_earlier",
        participation_rate().alias("actual_rate"),
        (final_rate * _estimate_arrival_share(surveys)).alias("forecast_rate"),
    )


def submission_propensity(tables: SurveyTables) -> DataFrame:
    """Predict the submission probability of each invitation to a tenant's latest survey.

    The data has no respondent id, but a respondent's segment and tags are stable. The history of
    that *profile* serves as a proxy for their own, with the segment's and tenant's as fallbacks.
    """
    surveys = _build_survey_history(tables)
    responses = materialize(
        with_tags(normalize_responses(tables["responses"]), tables).select(
            "response_id",
            *SURVEY_KEY,
            "submitted",
            F.xxhash64(ORG, "segment_id").alias("unit"),
            F.xxhash64(ORG, F.isnull("segment_id"), "segment_id", "tags").alias(
                "profile"
            ),
        )
    )
    history = _build_profile_history(responses, surveys)
    survey_details = surveys.drop("survey_day", *_HISTORY_COLUMNS)
    examples = history.join(survey_details, SURVEY_KEY)
    latest_surveys = survey_details.filter("is_latest")
    filter_latest = build_key_filter(latest_surveys, SURVEY_KEY)
    unit_rate = _smoothed_history_rate(
        "unit_history", _smoothed_history_rate("ever", 0.5)
    )
    features = [
        *_survey_features(),
        logit(unit_rate),
        logit(_smoothed_history_rate("profile_history", unit_rate)),
    ]
    final_rate = fit_logistic(
        examples, features, F.col("n_seen_submitted"), F.col("n_seen")
    )
    held_out = filter_latest(history).join(latest_surveys, SURVEY_KEY)
    predictions = held_out.select(
        *_PROFILE_KEY,
        (final_rate * _estimate_arrival_share(surveys)).alias("probability"),
    )
    return skew_join(filter_latest(responses), predictions, _PROFILE_KEY).select(
        "response_id", *SURVEY_KEY, "submitted", "probability"
    )


def _build_survey_history(tables: SurveyTables) -> DataFrame:
    """Return one row per dated survey with responses, with its tenant's totals from prior days."""
    detail_cols = ["created_at", "survey_day", "question_type"]
    has_valid_delay = F.col("submitted_at") >= F.col("created_at")
    log_delay = F.when(
        has_valid_delay, F.log1p(seconds_between("created_at", "submitted_at"))
    )
    dated_surveys = drop_null_rows(survey_dimension(tables), "created_at")
    surveys = materialize(
        skew_join(normalize_responses(tables["responses"]), dated_surveys, SURVEY_KEY)
        .groupBy(*SURVEY_KEY, *detail_cols)
        .agg(
            *count_participation(),
            F.max("submitted_at").alias("last_submitted_at"),
            F.count(log_delay).alias("n_delays"),
            total(log_delay).alias("log_delay_sum"),
            total(log_delay**2).alias("log_delay_squares"),
        )
    )
    tenant_stats = surveys.groupBy(ORG).agg(
        F.max(F.struct("created_at", "survey_id")).survey_id.alias("latest_id"),
        (F.count("*") - 1).alias("n_earlier"),
    )
    is_latest = (F.col("survey_id") == F.col("latest_id")).alias("is_latest")
    surveys = _mask_latest_outcomes(
        skew_join(surveys, tenant_stats, [ORG]).select("*", is_latest)
    )
    prior_totals = _add_prior_totals(
        surveys, ORG, {"ever": None, "recent": 6, "last": 2}
    )
    return materialize(skew_join(surveys, prior_totals, [ORG, "survey_day"]))


def _build_profile_history(responses: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return one row per survey and profile, with prior totals for the profile and its segment.

    A profile has at most one row per survey, so its window needs no daily pre-aggregation.
    """
    counts = responses.groupBy(_PROFILE_KEY).agg(*count_participation())
    masked = _mask_latest_outcomes(
        counts.join(surveys.drop(*PARTICIPATION_COLUMNS), SURVEY_KEY)
    )
    profiles = materialize(
        masked.select(*_PROFILE_KEY, "survey_day", *_HISTORY_COLUMNS)
    )
    unit_totals = _add_prior_totals(profiles, "unit", {"unit_history": None})
    window = Window.partitionBy("profile").orderBy("day_no")
    prior_totals = _sum_history_over(window.rangeBetween(Window.unboundedPreceding, -1))
    history = skew_join(profiles, unit_totals, ["unit", "survey_day"])
    history = history.withColumn("day_no", F.unix_date("survey_day"))
    return materialize(
        history.withColumn("profile_history", prior_totals).drop("day_no")
    )


def _sum_history_over(window: WindowSpec) -> Column:
    return F.struct(
        [F.coalesce(F.sum(c).over(window), F.lit(0)).alias(c) for c in _HISTORY_COLUMNS]
    )


def _mask_latest_outcomes(df: DataFrame) -> DataFrame:
    masked = [
        F.when(F.col("is_latest"), 0).otherwise(F.col(name))
        for name in PARTICIPATION_COLUMNS
    ]
    return df.withColumns(dict(zip(_HISTORY_COLUMNS, masked)))


def _add_prior_totals(
    df: DataFrame, key: str, lookbacks: dict[str, int | None]
) -> DataFrame:
    """Return one row per key and day, with a struct of prior totals for each lookback.

    A lookback is a number of preceding survey days, or ``None`` for all of them. Rows are
    pre-aggregated by day, so a window partition holds at most one row per calendar day.
    """
    window = Window.partitionBy(key).orderBy("survey_day")

    def sum_prior_days(lookback: int | None) -> Column:
        return _sum_history_over(
            window.rowsBetween(-lookback if lookback else Window.unboundedPreceding, -1)
        )

    daily_totals = df.groupBy(key, "survey_day").agg(*totals(*_HISTORY_COLUMNS))
    history_cols = [
        sum_prior_days(lookback).alias(name) for name, lookback in lookbacks.items()
    ]
    return daily_totals.select(key, "survey_day", *history_cols)


def _smoothed_history_rate(history_col: str, prior: Column | float) -> Column:
    """Return the rate of an ``_add_prior_totals`` struct, shrunk toward the parent group's rate."""
    history = F.col(history_col)
    rate = smoothed_rate(
        history.n_seen_submitted, history.n_seen, prior, PRIOR_INVITATIONS
    )
    return RATE_MARGIN + (1 - 2 * RATE_MARGIN) * rate


def _survey_features() -> list[Column]:
    all_time_rate = _smoothed_history_rate("ever", 0.5)
    recent_rate = _smoothed_history_rate("recent", all_time_rate)
    return [
        logit(all_time_rate),
        logit(recent_rate),
        logit(_smoothed_history_rate("last", recent_rate)),
        F.col("question_type").eqNullSafe(TEXT),
        F.col("question_type").eqNullSafe(BOOLEAN),
        F.weekday("survey_day") >= 5,
        ~F.hour("created_at").between(*OFFICE_HOURS),
    ]


def _estimate_arrival_share(surveys: DataFrame) -> Column:
    """Estimate the share of a survey's submissions received by the cutoff (log-logistic fit)."""
    is_earlier = ~F.col("is_latest")
    moments = [
        total(F.when(is_earlier, F.col(c)))
        for c in ("n_delays", "log_delay_sum", "log_delay_squares")
    ]
    last_event = F.max(
        F.greatest("created_at", F.when(is_earlier, F.col("last_submitted_at")))
    )
    cutoff, n, log_sum, log_squares = surveys.agg(
        last_event.cast("string"), *moments
    ).first()
    if not n:
        return F.lit(1.0)
    variance = max(log_squares / n - (log_sum / n) ** 2, 1.0)
    location = round(log_sum / n, 6)
    scale = round(math.sqrt(3 * variance) / math.pi, 6)
    seconds_open = seconds_between("created_at", timestamp_ntz_literal(cutoff))
    return sigmoid(
        (F.log(F.greatest(seconds_open, F.lit(MIN_SECONDS_OPEN))) - location) / scale
    )
