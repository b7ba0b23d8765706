"""Entry points that run read-only analyses on a source directory with default settings.

Call the underlying operators directly to set thresholds or use tables from another source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import (
    benchmarks,
    changes,
    distributions,
    overlaps,
    participation,
    privacy,
    quality,
    sampling,
    scores,
    sketches,
    tags,
    timing,
    trends,
)
from tallyhouse.sources.files import read_tables


def label_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every segment and tag with its usage counts, including unused ones."""
    return quality.label_directory(read_tables(spark, source_dir))


def label_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate labels that the report merges and spelling variants that it splits."""
    return quality.label_collisions(read_tables(spark, source_dir))


def reference_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit each foreign key for null, orphaned and cross-tenant references."""
    return quality.reference_integrity_audit(read_tables(spark, source_dir))


def report_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each tenant's responses that are excluded from the segment report, by reason."""
    return quality.report_coverage(read_tables(spark, source_dir))


def duplicate_tag_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cells inflated by duplicate tag rows, with reported and corrected metrics."""
    return quality.duplicate_tag_impact(read_tables(spark, source_dir))


def segment_report_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the segment report rows that the change log inserts, deletes or updates."""
    return changes.segment_report_diff(read_tables(spark, source_dir))


def participation_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute participation at every aggregation level of survey, segment and tag."""
    return participation.participation_cube(read_tables(spark, source_dir))


def segment_participation_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find segments whose participation differs significantly from the organization's."""
    return participation.segment_participation_gaps(read_tables(spark, source_dir))


def segment_answer_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each question's answer distribution by segment, across a tenant's surveys."""
    return distributions.segment_answer_distribution(read_tables(spark, source_dir))


def survey_score_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute summary statistics and the net score of each 1-to-10 survey."""
    return scores.survey_score_summary(read_tables(spark, source_dir))


def segment_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank each tenant's top three and bottom three segments per quarter."""
    return scores.segment_ranking(read_tables(spark, source_dir))


def latest_segment_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each segment's latest survey score with its historical and organization scores."""
    return scores.latest_segment_scorecard(read_tables(spark, source_dir))


def weighted_segment_filter_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the score of each label pair, weighting every valid answer equally."""
    return scores.weighted_segment_filter_scores(read_tables(spark, source_dir))


def small_cell_suppression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cells, suppressing metrics based on fewer than five submissions."""
    return privacy.small_cell_suppression(read_tables(spark, source_dir))


def complementary_suppression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppress cells and totals until no small group's answers can be inferred."""
    return privacy.complementary_suppression(read_tables(spark, source_dir))


def tag_score_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each tag's score with the rest of its tenant, including a t-statistic."""
    return tags.tag_score_gap(read_tables(spark, source_dir))


def tag_pair_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the participation rate and score for each pair of co-occurring tags."""
    return tags.tag_pair_scores(read_tables(spark, source_dir))


def overlapping_tag_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find groups of tags that cover largely the same responses."""
    return overlaps.overlapping_tag_groups(read_tables(spark, source_dir))


def frequent_tag_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find tag combinations frequent enough to report separately."""
    return tags.frequent_tag_sets(read_tables(spark, source_dir))


def monthly_engagement_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each tenant's monthly participation and score, gap-filling inactive months."""
    return trends.monthly_engagement_trend(read_tables(spark, source_dir))


def rolling_segment_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each segment's score over a rolling 13-week window."""
    return trends.rolling_segment_scores(read_tables(spark, source_dir))


def question_score_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the change in a question's score since the tenant last asked it."""
    return trends.question_score_change(read_tables(spark, source_dir))


def participation_decline_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find streaks of consecutive surveys in which a tenant's participation declined."""
    return trends.participation_decline_streaks(read_tables(spark, source_dir))


def score_change_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each quarter-over-quarter score change into within-segment and mix effects."""
    return trends.score_change_decomposition(read_tables(spark, source_dir))


def tenant_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention by tenant cohort, where active means having sent a survey."""
    return trends.tenant_cohort_retention(read_tables(spark, source_dir))


def question_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute cross-tenant benchmarks for each question, weighting every tenant equally."""
    return benchmarks.question_benchmark(read_tables(spark, source_dir))


def org_benchmark_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank each tenant against the other tenants that asked the same question."""
    return benchmarks.org_benchmark_rank(read_tables(spark, source_dir))


def question_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute correlations between question scores across segments."""
    return benchmarks.question_correlation(read_tables(spark, source_dir))


def response_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute submission latency statistics for each survey."""
    return timing.response_latency(read_tables(spark, source_dir))


def submission_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute cumulative participation over the two weeks after sending."""
    return timing.submission_curve(read_tables(spark, source_dir))


def send_time_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute participation by send weekday and hour, controlling for tenant mix."""
    return timing.send_time_participation(read_tables(spark, source_dir))


def survey_fatigue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute participation by time since the previous survey, controlling for tenant mix."""
    return timing.survey_fatigue(read_tables(spark, source_dir))


def weekly_participation_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the participation that each past weekly run would have reported."""
    return timing.weekly_participation_backfill(read_tables(spark, source_dir))


def approx_tag_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct responses per tag label across tenants."""
    return sketches.approx_tag_reach(read_tables(spark, source_dir))


def approx_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate submission latency quantiles per month across tenants."""
    return sketches.approx_latency_quantiles(read_tables(spark, source_dir))


def stratified_response_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a reproducible, weighted 10% response sample covering every tenant and segment."""
    return sampling.stratified_response_sample(read_tables(spark, source_dir))


def bootstrap_score_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each segment's score."""
    return sampling.bootstrap_score_interval(read_tables(spark, source_dir))
