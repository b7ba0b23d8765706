"""Predict tenant churn: which tenants will stop sending surveys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import clamp, total, totals
from tallyhouse.functions.wallclock import (
    SECONDS_PER_DAY,
    seconds_between,
    timestamp_ntz_literal,
)
from tallyhouse.keys import ORG, SURVEY_KEY
from tallyhouse.models.logistic import fit_logistic, logit, smoothed_rate
from tallyhouse.operators.extracts import dated_surveys, normalize_responses
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import SurveyTables

# A tenant is active at a cutoff if it sent a survey in the last ACTIVE_DAYS. It has churned
# (lapsed) if it sends none between GRACE_DAYS and HORIZON_DAYS after the cutoff.
ACTIVE_DAYS = 56
GRACE_DAYS = 84
HORIZON_DAYS = 140

# Interval between training cutoffs, which go back to the start of the history. HORIZON_DAYS must
# be a multiple of it.
CUTOFF_SPACING_DAYS = 28

# Surveys newer than this are still collecting answers, so their participation is unreliable.
LABEL_DELAY_DAYS = 3

# Short histories are smoothed with this many pseudo-invitations at the prior rate, and with one
# typical gap between surveys.
PRIOR_INVITATIONS = 20.0
TYPICAL_GAP_DAYS = 14


def tenant_churn_risk(tables: SurveyTables) -> DataFrame:
    """Predict churn risk for each tenant that was active one horizon before the latest survey.

    ``lapsed`` is the observed outcome. To avoid leakage, the model is trained on earlier cutoffs
    whose full horizon had elapsed by then, and submissions after a cutoff count as not yet made.
    """
    snapshots = materialize(_build_cutoff_features(_aggregate_daily_activity(tables)))

    def response_rate(period: str, prior: Column | float) -> Column:
        return smoothed_rate(
            F.col(f"submitted_{period}"),
            F.col(f"invited_{period}"),
            prior,
            PRIOR_INVITATIONS,
        )

    lifetime_rate = response_rate("ever", 0.5)
    mean_gap = (F.col("tenure") - F.col("silence") + TYPICAL_GAP_DAYS) / F.col(
        "n_surveys"
    )
    features = [
        logit(lifetime_rate),
        logit(response_rate("lately", lifetime_rate)) - logit(lifetime_rate),
        logit(response_rate("last_month", lifetime_rate)) - logit(lifetime_rate),
        clamp(F.col("silence") / mean_gap - 1, 0.0, 3.0),
        F.log(mean_gap),
        F.log1p("tenure"),
        F.log1p(F.col("invited_ever") / F.col("n_surveys")),
    ]
    is_test = F.col("cutoff") == HORIZON_DAYS
    risk = fit_logistic(snapshots.filter(~is_test), features, F.col("lapsed"), F.lit(1))
    return snapshots.filter(is_test).select(ORG, "lapsed", risk.alias("risk"))


def _aggregate_daily_activity(tables: SurveyTables) -> DataFrame:
    """Count surveys and invitations per tenant, grouped by send age and submission age.

    Ages and cutoffs are both measured in whole days before the latest survey, so every event falls
    on the correct side of every cutoff.
    """
    surveys = dated_surveys(tables)
    (latest_created_at,) = surveys.agg(F.max("created_at").cast("string")).first()

    def age_in_days(timestamp_col: str) -> Column:
        seconds = seconds_between(
            timestamp_col, timestamp_ntz_literal(latest_created_at)
        )
        return F.floor(seconds / SECONDS_PER_DAY)

    survey_ages = surveys.select(*SURVEY_KEY, age_in_days("created_at").alias("sent"))
    return (
        normalize_responses(tables["responses"])
        .select(
            *SURVEY_KEY,
            age_in_days("submitted_at").alias("answered"),
            F.lit(1).alias("n_responses"),
        )
        .join(survey_ages, SURVEY_KEY)
        .unionByName(
            survey_ages.withColumn("n_surveys", F.lit(1)), allowMissingColumns=True
        )
        .groupBy(ORG, "sent", "answered")
        .agg(*totals("n_surveys", "n_responses"))
    )


def _build_cutoff_features(activity: DataFrame) -> DataFrame:
    """Build point-in-time features and the churn label for each cutoff and active tenant.

    Each survey is exploded to only the few cutoffs near it. Its contribution to the lifetime totals
    is recorded at the first cutoff where it is known and carried forward by running sums, so the
    cost does not depend on how far apart the surveys are.
    """
    step = CUTOFF_SPACING_DAYS
    sent_age = F.col("sent")
    age_at_cutoff = sent_age - F.col("cutoff")
    is_answered = F.col("answered") >= F.col("cutoff")
    settled_age = sent_age - LABEL_DELAY_DAYS
    counted_age = F.least(settled_age, F.col("answered"))
    periods = {
        "lately": age_at_cutoff.between(LABEL_DELAY_DAYS, ACTIVE_DAYS - 1),
        "last_month": age_at_cutoff.between(LABEL_DELAY_DAYS, ACTIVE_DAYS // 2 - 1),
    }

    def next_cutoff(day: Column) -> Column:
        return F.floor(day / step) * step

    def is_first_cutoff(day: Column) -> Column:
        return F.col("cutoff") == next_cutoff(day)

    def count_responses(condition: Column) -> Column:
        return total(F.when(condition, F.col("n_responses")))

    latest = next_cutoff(sent_age - ACTIVE_DAYS) + step
    earliest = next_cutoff(sent_age + HORIZON_DAYS)
    nearby_cutoffs = F.array_union(
        F.sequence(latest, earliest, F.lit(step)), F.array(next_cutoff(counted_age))
    )
    # A tenant has one row per cutoff, so the date range bounds the size of its window partition.
    running_window = Window.partitionBy(ORG).orderBy(F.desc("cutoff"))
    cumulative_columns = ("n_surveys", "invited_ever", "submitted_ever")
    is_test_or_train = (F.col("cutoff") == HORIZON_DAYS) | (
        F.col("cutoff") >= 2 * HORIZON_DAYS
    )
    return (
        activity.withColumn("cutoff", F.explode(nearby_cutoffs))
        .groupBy(ORG, "cutoff")
        .agg(
            F.min(F.when(age_at_cutoff >= 0, age_at_cutoff)).alias("silence"),
            F.max(sent_age).alias("first_sent"),
            total(F.when(is_first_cutoff(sent_age), F.col("n_surveys"))).alias(
                "n_surveys"
            ),
            count_responses(is_first_cutoff(settled_age)).alias("invited_ever"),
            count_responses(is_first_cutoff(counted_age) & is_answered).alias(
                "submitted_ever"
            ),
            *[
                count_responses(in_period).alias(f"invited_{name}")
                for name, in_period in periods.items()
            ],
            *[
                count_responses(in_period & is_answered).alias(f"submitted_{name}")
                for name, in_period in periods.items()
            ],
            (~F.bool_or(age_at_cutoff.between(-HORIZON_DAYS, -GRACE_DAYS - 1)))
            .cast("int")
            .alias("lapsed"),
        )
        .withColumns(
            {name: F.sum(name).over(running_window) for name in cumulative_columns}
        )
        .withColumn(
            "tenure", F.max("first_sent").over(running_window) - F.col("cutoff")
        )
        .filter((F.col("silence") < ACTIVE_DAYS) & is_test_or_train)
        .drop("first_sent")
    )
