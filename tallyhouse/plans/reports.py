"""Report datasets and their underlying extracts, for all tenants in a source directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.questions import BOOLEAN, SCALE
from tallyhouse.functions.wallclock import timestamp_ntz_literal
from tallyhouse.operators import distributions, extracts, report
from tallyhouse.sources.files import read_tables


def survey_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every survey with its question, question type and date."""
    return extracts.survey_catalog(read_tables(spark, source_dir))


def segment_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every tenant's segments with their labels."""
    return extracts.segment_dimension(read_tables(spark, source_dir))


def filter_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every tenant's tags with their labels."""
    return extracts.filter_dimension(read_tables(spark, source_dir))


def response_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every invitation with its submitted flag, question type and survey date."""
    return extracts.response_facts(read_tables(spark, source_dir))


def response_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the tags assigned to responses, with their label and tenant."""
    return extracts.response_tags(read_tables(spark, source_dir))


def tagged_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one denormalized row per response and tag, for drilling into the segment report."""
    return extracts.tagged_responses(read_tables(spark, source_dir))


def org_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each survey's organization-wide participation."""
    return report.org_participation(read_tables(spark, source_dir))


def cell_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return response counts, submission counts and answer sums per survey, tag and segment."""
    return report.cell_totals(read_tables(spark, source_dir))


def cell_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each cell's totals, participation and cell-level score, which the report omits."""
    return report.cell_metrics(read_tables(spark, source_dir))


def segment_filter_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the all-time score for each pair of segment label and tag label."""
    return report.segment_filter_scores(read_tables(spark, source_dir))


def segment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return participation, pooled score and organization-wide rate per survey, tag and segment."""
    return report.segment_report(read_tables(spark, source_dir))


def segment_report_as_of(
    spark: SparkSession, source_dir: str, moment: datetime | None = None
) -> DataFrame:
    """Return the segment report as of ``moment`` (default: a week before the latest submission)."""
    tables = read_tables(spark, source_dir)
    if moment is None:
        week_before = F.max("submitted_at") - F.lit(timedelta(weeks=1))
        (moment,) = tables["responses"].agg(week_before.cast("string")).first()
    return report.segment_report_as_of(tables, timestamp_ntz_literal(moment))


def boolean_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the counts of no, yes and unanswered invitations for each yes/no survey."""
    return distributions.answer_counts(_read_histograms(spark, source_dir), BOOLEAN)


def boolean_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the shares of no, yes and unanswered invitations for each yes/no survey."""
    return distributions.answer_shares(_read_histograms(spark, source_dir), BOOLEAN)


def scale_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invitation counts by rating, including unanswered, for each 1-to-10 survey."""
    return distributions.answer_counts(_read_histograms(spark, source_dir), SCALE)


def scale_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invitation shares by rating, including unanswered, for each 1-to-10 survey."""
    return distributions.answer_shares(_read_histograms(spark, source_dir), SCALE)


def answer_distribution(
    spark: SparkSession,
    source_dir: str,
    values: Sequence[int] = distributions.ALL_ANSWERS,
) -> DataFrame:
    """Return counts and shares of the answer ``values`` (default: 0 to 10) for all survey types."""
    return distributions.answer_distribution(read_tables(spark, source_dir), values)


def _read_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    return distributions.survey_histograms(read_tables(spark, source_dir))
