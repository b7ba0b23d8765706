"""Entry points that fit each model to a source directory with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import anomalies, churn, clusters, effects, turnout, weighting
from tallyhouse.sources.files import read_tables


def nonresponse_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute weights that calibrate answers to the invitation totals by survey and segment."""
    return weighting.nonresponse_weights(read_tables(spark, source_dir))


def adjusted_segment_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate segment scores, controlling for which surveys each segment answered."""
    return effects.adjusted_segment_scores(read_tables(spark, source_dir))


def tag_score_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each tag's effect on the score, controlling for the other tags."""
    return effects.tag_score_drivers(read_tables(spark, source_dir))


def segment_score_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict a segment's score for a question, evaluated on a holdout set."""
    return effects.segment_score_prediction(read_tables(spark, source_dir))


def segment_profile_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group segments into five clusters by their rating distribution."""
    return clusters.segment_profile_clusters(read_tables(spark, source_dir))


def submission_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict which invitations to each tenant's latest survey will result in a submission."""
    return turnout.submission_propensity(read_tables(spark, source_dir))


def participation_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast participation for each tenant's latest survey."""
    return turnout.participation_forecast(read_tables(spark, source_dir))


def tenant_churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict which tenants will stop sending surveys, backtested on the last twenty weeks."""
    return churn.tenant_churn_risk(read_tables(spark, source_dir))


def unusual_survey_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect surveys whose answers, timing or participation are anomalous for their tenant."""
    return anomalies.unusual_survey_detection(read_tables(spark, source_dir))
