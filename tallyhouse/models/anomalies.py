"""Detect surveys that are outliers within their tenant, for review before reports are sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import participation_rate, totals
from tallyhouse.functions.questions import (
    BOOLEAN,
    answer_in_range,
    is_numeric,
    is_scale,
    valid_rating,
)
from tallyhouse.functions.wallclock import seconds_between
from tallyhouse.keys import ORG, SURVEY_KEY
from tallyhouse.operators.extracts import normalize_responses, survey_dimension
from tallyhouse.operators.ratings import count_participation
from tallyhouse.scratch import materialize
from tallyhouse.skew import skew_join
from tallyhouse.sources.tables import SurveyTables

# A tenant's within-survey variance is smoothed with this many pseudo-responses at the signal's
# typical variance, so that a zero-variance history does not turn a tiny change into an anomaly.
PRIOR_RESPONSES = 10

# The typical within-survey variance of each signal.
TYPICAL_VARIANCE = {
    "participation": 0.25,
    "score": 4.0,
    "yes_share": 0.25,
    "delay": 4.0,
    "faults": 0.25,
}


def _signal_columns() -> dict[str, Column]:
    """Return the per-response value of each signal, or null where the signal does not apply."""
    is_submitted = F.col("submitted") == 1
    predates_survey = F.col("submitted_at") < F.col("created_at")
    is_invalid = is_numeric() & ~F.coalesce(answer_in_range(), F.lit(False))
    is_valid_boolean = (
        is_submitted & (F.col("question_type") == BOOLEAN) & answer_in_range()
    )
    return {
        "participation": F.col("submitted"),
        "score": F.when(is_scale(), valid_rating()),
        "yes_share": F.when(is_valid_boolean, F.col("answer")),
        "delay": F.when(
            ~predates_survey, F.log1p(seconds_between("created_at", "submitted_at"))
        ),
        "faults": F.when(
            is_submitted, F.when(predates_survey | is_invalid, 1).otherwise(0)
        ),
    }


def unusual_survey_detection(
    tables: SurveyTables, threshold: float = 4.0, min_other_surveys: int = 5
) -> DataFrame:
    """Return a z-score per signal for each survey with responses, listing outliers in ``reasons``.

    The signals are participation, score, share of yes answers, log time to submit, and share of
    invalid submissions (blank, out of range, or dated before the survey). Each is compared with
    the tenant's *other* surveys (leave-one-out), so an outlier cannot bias its own baseline. At
    least ``min_other_surveys`` of them are required.

    The expected variance has two components, estimated by one-way ANOVA: the variance between the
    tenant's surveys, and the sampling variance of a survey of this size. This avoids flagging small
    surveys for noise, or large ones for normal variation.
    """
    signals = _signal_columns()
    moments = [
        F.struct(
            F.lit(name).alias("signal"),
            F.count(value).cast("double").alias("n"),
            F.sum(value).cast("double").alias("value_sum"),
            F.sum(value * value).cast("double").alias("square_sum"),
        )
        for name, value in signals.items()
    ]
    survey_columns = [*SURVEY_KEY, "survey_day", "n_responses", "participation_rate"]
    n, value_sum = F.col("n"), F.col("value_sum")
    survey_stats = materialize(
        skew_join(
            normalize_responses(tables["responses"]),
            survey_dimension(tables),
            SURVEY_KEY,
        )
        .groupBy(*SURVEY_KEY, "survey_day")
        .agg(*count_participation(), F.array(moments).alias("moments"))
        .withColumn("participation_rate", participation_rate())
        .select(*survey_columns, F.inline("moments"))
        .filter(n > 0)
    ).withColumns(
        {"surveys": F.lit(1), "n_squared": n * n, "explained": value_sum**2 / n}
    )
    additive_columns = [
        "surveys",
        "n",
        "n_squared",
        "value_sum",
        "square_sum",
        "explained",
    ]
    tenant_stats = survey_stats.groupBy(ORG, "signal").agg(
        F.struct(totals(*additive_columns)).alias("tenant")
    )
    z_scores = [
        F.expr(f"max(z) FILTER (WHERE signal = '{name}') AS {name}_z")
        for name in signals
    ]
    flagged_signals = [F.when(F.abs(f"{name}_z") > threshold, name) for name in signals]
    reasons = F.array_compact(F.array(flagged_signals))
    return (
        skew_join(survey_stats, tenant_stats, [ORG, "signal"])
        .withColumn(
            "z", F.when(F.col("tenant.surveys") > max(min_other_surveys, 2), _z_score())
        )
        .groupBy(survey_columns)
        .agg(*z_scores)
        .withColumns(
            {"reasons": F.array_join(reasons, ","), "unusual": F.size(reasons) > 0}
        )
    )


def _z_score() -> Column:
    def leave_one_out(name: str) -> Column:
        return F.col(f"tenant.{name}") - F.col(name)

    prior_variance = F.create_map(
        [F.lit(item) for pair in TYPICAL_VARIANCE.items() for item in pair]
    )
    k = leave_one_out("surveys")
    n = leave_one_out("n")
    baseline_mean = F.try_divide(leave_one_out("value_sum"), n)
    concentration = F.try_divide(leave_one_out("n_squared"), n * n)
    residual_ss = leave_one_out("square_sum") - leave_one_out("explained")
    within_variance = (
        residual_ss + PRIOR_RESPONSES * prior_variance[F.col("signal")]
    ) / (n - k + PRIOR_RESPONSES)
    excess_ss = (
        leave_one_out("explained") - n * baseline_mean**2 - (k - 1) * within_variance
    )
    between_variance = F.greatest(
        F.try_divide(excess_ss, n * (1 - concentration)), F.lit(0.0)
    )
    variance = (
        between_variance * (1 + concentration)
        + within_variance / F.col("n")
        + F.try_divide(within_variance, n)
    )
    return F.round(
        (F.col("value_sum") / F.col("n") - baseline_mean) / F.sqrt(variance), 6
    )
