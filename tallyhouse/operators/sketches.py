"""Approximate cross-tenant aggregates based on mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import totals
from tallyhouse.functions.wallclock import truncate_to_date, period_start
from tallyhouse.keys import ORG
from tallyhouse.operators.extracts import (
    filter_dimension,
    drop_null_rows,
    get_response_links,
)
from tallyhouse.operators.timing import submission_delays
from tallyhouse.sources.tables import SurveyTables

# 2 ** 14 HyperLogLog registers: at most about 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def approx_tag_reach(tables: SurveyTables) -> DataFrame:
    """Estimate the number of distinct responses per tag label.

    Links are pre-aggregated into one sketch per filter before any join.
    """
    return (
        drop_null_rows(get_response_links(tables["filterships"]), "response_id")
        .groupBy("filter_id")
        .agg(
            F.count("*").alias("n_links"),
            F.hll_sketch_agg("response_id", SKETCH_PRECISION).alias("responses"),
        )
        .join(drop_null_rows(filter_dimension(tables), "filter_label"), "filter_id")
        .groupBy("filter_label")
        .agg(
            *totals("n_links"),
            _estimate_distinct_count("responses").alias("approx_responses"),
        )
    )


def daily_activity(tables: SurveyTables) -> DataFrame:
    """Aggregate submissions by day, with HLL sketches of the active tenants and segments."""
    return (
        drop_null_rows(tables["responses"], ORG, "submitted_at")
        .groupBy(truncate_to_date("submitted_at").alias("day"))
        .agg(
            F.count("*").alias("n_submitted"),
            F.hll_sketch_agg(ORG, SKETCH_PRECISION).alias("organizations"),
            F.hll_sketch_agg("segment_id", SKETCH_PRECISION).alias("segments"),
        )
    )


def activity_by_period(daily_df: DataFrame) -> DataFrame:
    """Roll up ``daily_activity`` into active tenants and segments per day, month and overall."""
    periods = {
        "day": F.col("day"),
        "month": F.trunc("day", "month"),
        "all": F.lit(None),
    }
    period_by_grain = F.create_map(
        [col for grain, start in periods.items() for col in (F.lit(grain), start)]
    )
    return (
        daily_df.select("*", F.explode(period_by_grain).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            *totals("n_submitted"),
            _estimate_distinct_count("organizations").alias("approx_organizations"),
            _estimate_distinct_count("segments").alias("approx_segments"),
        )
        .drop("period")
    )


def approx_latency_quantiles(tables: SurveyTables) -> DataFrame:
    """Estimate the p50, p90 and p99 submission latency by the month the survey was sent."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "delay", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        drop_null_rows(submission_delays(tables), "delay")
        .groupBy(period_start("created_at", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_submitted"),
            *[
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )
