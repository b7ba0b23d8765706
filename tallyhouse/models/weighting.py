"""Raking (iterative proportional fitting) of answer counts to invitation totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import score
from tallyhouse.keys import SEGMENT_KEY, SURVEY_KEY
from tallyhouse.operators.extracts import normalize_responses, drop_null_rows
from tallyhouse.operators.ratings import count_participation, scale_surveys, sum_ratings
from tallyhouse.scratch import materialize
from tallyhouse.skew import skew_join
from tallyhouse.sources.tables import SurveyTables


def nonresponse_weights(tables: SurveyTables, n_iterations: int = 10) -> DataFrame:
    """Compute a nonresponse weight for the valid answers of each survey and segment.

    Each iteration scales the weights so that weighted answers sum to the invitation count, first
    per survey and then per segment. Surveys and segments with no valid answers cannot be weighted
    up, so their invitations are excluded from all target totals.
    """
    cells = (
        drop_null_rows(normalize_responses(tables["responses"]), "segment_id")
        .groupBy(*SURVEY_KEY, "segment_id")
        .agg(*count_participation(), *sum_ratings())
        .join(scale_surveys(tables), SURVEY_KEY)
        .select(*SURVEY_KEY, "segment_id", "n_responses", "n_answers", score())
    )
    return _rake(materialize(cells), n_iterations)


def _rake(cells: DataFrame, n_iterations: int) -> DataFrame:
    """Fit the survey and segment factors iteratively and return their product as the weight."""
    answered_cells = cells.filter(F.col("n_answers") > 0)
    for margin in (SURVEY_KEY, SEGMENT_KEY):
        cells = skew_join(
            cells, answered_cells.select(margin).distinct(), margin, "left_semi"
        )
    cells = materialize(cells)

    def compute_factors(
        df: DataFrame, margin: list[str], input_col: str, output_col: str
    ) -> DataFrame:
        factor = F.sum("n_responses") / F.sum(F.col("n_answers") * F.col(input_col))
        return df.groupBy(margin).agg(factor.alias(output_col))

    segment_weighted = cells.withColumn("segment_factor", F.lit(1.0))
    weighted = segment_weighted.withColumn("survey_factor", F.lit(1.0))
    for _ in range(n_iterations):
        survey_factors = compute_factors(
            segment_weighted, SURVEY_KEY, "segment_factor", "survey_factor"
        )
        survey_weighted = skew_join(cells, survey_factors, SURVEY_KEY)
        segment_factors = materialize(
            compute_factors(
                survey_weighted, SEGMENT_KEY, "survey_factor", "segment_factor"
            )
        )
        segment_weighted = skew_join(cells, segment_factors, SEGMENT_KEY)
        weighted = skew_join(survey_weighted, segment_factors, SEGMENT_KEY)
    return (
        weighted.filter(F.col("n_answers") > 0)
        .withColumn("weight", F.col("survey_factor") * F.col("segment_factor"))
        .select(*SURVEY_KEY, "segment_id", "n_answers", "score", "weight")
    )
