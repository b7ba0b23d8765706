"""Submission timing metrics. Surveys without a known send time are excluded."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import participation_rate, total, totals
from tallyhouse.functions.wallclock import (
    SECONDS_PER_DAY,
    truncate_to_date,
    next_weekly_run,
    seconds_between,
)
from tallyhouse.keys import ORG, SURVEY_KEY
from tallyhouse.operators.extracts import (
    dated_surveys,
    normalize_responses,
    drop_null_rows,
)
from tallyhouse.operators.ratings import PARTICIPATION_COLUMNS, survey_participation
from tallyhouse.skew import skew_join, sum_after, sum_before, with_running_aggregates
from tallyhouse.sources.tables import SurveyTables

LATE_AFTER_SECONDS = 7 * SECONDS_PER_DAY


def submission_delays(tables: SurveyTables) -> DataFrame:
    """Return each submission with its ``delay`` in whole seconds, null if before the send time."""
    submissions = drop_null_rows(
        normalize_responses(tables["responses"]), "submitted_at"
    )
    has_valid_delay = F.col("submitted_at") >= F.col("created_at")
    return skew_join(submissions, dated_surveys(tables), SURVEY_KEY).withColumn(
        "delay", F.when(has_valid_delay, seconds_between("created_at", "submitted_at"))
    )


def response_latency(tables: SurveyTables) -> DataFrame:
    """Compute exact delay quantiles and counts of early and late submissions per survey."""
    delay, n = F.col("delay"), F.col("n")
    n_valid = F.when(delay.isNotNull(), n)
    ranked = with_running_aggregates(
        submission_delays(tables)
        .groupBy(*SURVEY_KEY, delay)
        .agg(F.count("*").alias("n")),
        SURVEY_KEY,
        ["delay"],
        n_faster=sum_before(n_valid),
        n_slower=sum_after(n_valid),
    )

    def delay_percentile(percent: int) -> Column:
        cum_count = F.col("n_faster") + n
        reaches_percentile = 100 * cum_count >= percent * (
            cum_count + F.col("n_slower")
        )
        return F.min(F.when(reaches_percentile, delay)).alias(f"p{percent}_seconds")

    return ranked.groupBy("survey_id", ORG).agg(
        total(n).alias("n_submitted"),
        total(F.when(delay.isNull(), n)).alias("n_early"),
        total(F.when(delay > LATE_AFTER_SECONDS, n)).alias("n_late"),
        delay_percentile(50),
        delay_percentile(90),
        F.max(delay).alias("max_seconds"),
    )


def submission_curve(tables: SurveyTables, days: int = 14) -> DataFrame:
    """Compute each tenant's cumulative participation 1, 2, ... ``days`` days after sending."""
    delay = F.col("submitted_at") - F.col("created_at")
    cum_counts = [
        F.count_if(delay <= F.lit(timedelta(days=day + 1))) for day in range(days)
    ]
    return (
        normalize_responses(tables["responses"])
        .join(dated_surveys(tables), SURVEY_KEY)
        .groupBy(ORG)
        .agg(F.count("*").alias("n_responses"), F.array(cum_counts).alias("by_day"))
        .select(ORG, "n_responses", F.posexplode("by_day").alias("day", "n_submitted"))
        .select(
            ORG,
            (F.col("day") + 1).alias("days_after"),
            *PARTICIPATION_COLUMNS,
            participation_rate(),
        )
    )


def send_time_participation(tables: SurveyTables) -> DataFrame:
    """Compute participation by send weekday and hour, with the same tenants' baseline rate."""
    send_time_cols = {
        "send_weekday": F.weekday("created_at") + 1,
        "send_hour": F.hour("created_at"),
    }
    surveys = survey_participation(tables).withColumns(
        send_time_cols | {"n_surveys": F.lit(1)}
    )
    return _aggregate_with_expected_rate(surveys, list(send_time_cols))


def survey_fatigue(tables: SurveyTables) -> DataFrame:
    """Compute participation by whole weeks since the tenant's previous survey day.

    Useful for choosing a survey cadence. ``expected_rate`` is the same tenants' baseline rate over
    all surveys after their first survey day.
    """
    # Window partitions are bounded: at most one row per tenant per day.
    tenant_window = Window.partitionBy(ORG)
    gap_days = F.datediff("day", F.lag("day").over(tenant_window.orderBy("day")))
    daily_totals = (
        survey_participation(tables)
        .groupBy(ORG, truncate_to_date("created_at").alias("day"))
        .agg(F.count("*").alias("n_surveys"), *totals(*PARTICIPATION_COLUMNS))
        .withColumn("weeks_since", F.floor(gap_days / 7).cast("int"))
    )
    return _aggregate_with_expected_rate(
        drop_null_rows(daily_totals, "weeks_since"), ["weeks_since"]
    )


def _aggregate_with_expected_rate(
    surveys: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Aggregate across tenants by the low-cardinality ``group_cols`` and add ``expected_rate``."""
    tenant_window = Window.partitionBy(ORG)
    baseline_rate = F.sum("n_submitted").over(tenant_window) / F.sum(
        "n_responses"
    ).over(tenant_window)
    return (
        surveys.groupBy(ORG, *group_cols)
        .agg(*totals("n_surveys", *PARTICIPATION_COLUMNS))
        .withColumn("n_expected", F.col("n_responses") * baseline_rate)
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("n_organizations"),
            *totals("n_surveys", *PARTICIPATION_COLUMNS, "n_expected"),
        )
        .select(
            *group_cols,
            "n_organizations",
            "n_surveys",
            "n_responses",
            participation_rate(),
            (F.col("n_expected") / F.col("n_responses")).alias("expected_rate"),
        )
    )


def weekly_participation_backfill(
    tables: SurveyTables, weekday: str = "Tuesday", hour: int = 17
) -> DataFrame:
    """Backfill survey participation as of the first weekly run and each with new submissions."""
    first_run = next_weekly_run("created_at", weekday, hour)
    next_run = next_weekly_run("submitted_at", weekday, hour).alias("next_run")
    # Attribute all invitations to the first run, and submissions to the first run to include them.
    increment_schema = "struct<run_day: date, n_invited: bigint, n_new: bigint>"
    increments = F.array(
        F.struct(first_run, "n_responses", F.lit(0)).cast(increment_schema),
        F.struct(F.greatest(first_run, "next_run"), F.lit(0), "n_submitted").cast(
            increment_schema
        ),
    )
    # Window partitions are bounded: at most one row per survey per week.
    cumulative_window = Window.partitionBy(SURVEY_KEY).orderBy("run_day")
    return (
        survey_participation(tables, next_run)
        .select(*SURVEY_KEY, F.inline(increments))
        .groupBy(*SURVEY_KEY, "run_day")
        .agg(*totals("n_invited", "n_new"))
        .select(
            *SURVEY_KEY,
            "run_day",
            F.sum("n_invited").over(cumulative_window).alias("n_responses"),
            "n_new",
            F.sum("n_new").over(cumulative_window).alias("n_submitted"),
        )
        .select("*", participation_rate())
    )
