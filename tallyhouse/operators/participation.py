"""Participation rollups and per-segment significance tests."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import participation_rate, totals
from tallyhouse.keys import CELL_KEY, FILTER_KEY, ORG, SEGMENT_KEY, SURVEY_KEY
from tallyhouse.operators.extracts import (
    filter_dimension,
    normalize_responses,
    drop_null_rows,
    segment_dimension,
)
from tallyhouse.operators.ratings import PARTICIPATION_COLUMNS, count_participation
from tallyhouse.operators.report import join_response_links, survey_totals
from tallyhouse.skew import skew_join
from tallyhouse.sources.tables import SurveyTables

# Two-tailed critical value of the standard normal distribution at the 5% significance level.
CRITICAL_Z = 1.96


def participation_cube(tables: SurveyTables) -> DataFrame:
    """Compute participation for every subset of the survey, segment and tag dimensions.

    A response has one survey and one segment but many tags. Counts are therefore additive only
    across surveys and segments, so levels with and without the tag use separate base aggregates.
    """

    def roll_up(base_df: DataFrame, *fixed_cols: str) -> DataFrame:
        grouping_sets = [
            [ORG, *survey, *segment, *fixed_cols]
            for survey, segment in product([[], ["survey_id"]], [[], ["segment_id"]])
        ]
        id_cols = ["survey_id", "segment_id", *fixed_cols]
        level_names = [
            F.when(F.grouping(name) == 0, name.removesuffix("_id")) for name in id_cols
        ]
        null_id_flags = [
            (F.grouping(name) == 0) & F.col(name).isNull() for name in id_cols
        ]
        return (
            base_df.groupingSets(grouping_sets, ORG, *id_cols)
            .agg(
                *totals(*PARTICIPATION_COLUMNS),
                F.concat_ws("+", *level_names).alias("level"),
                F.greatest(*null_id_flags).alias("lacks_id"),
            )
            .filter(~F.col("lacks_id"))
        )

    grouped_responses = normalize_responses(tables["responses"]).groupBy(
        *SURVEY_KEY, "segment_id"
    )
    cell_counts = (
        join_response_links(tables).groupBy(CELL_KEY).agg(*count_participation())
    )
    levels = roll_up(grouped_responses.agg(*count_participation())).unionByName(
        roll_up(cell_counts.join(filter_dimension(tables), FILTER_KEY), "filter_id"),
        allowMissingColumns=True,
    )
    level = F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level")
    return levels.select(
        ORG,
        level,
        "survey_id",
        "segment_id",
        "filter_id",
        *PARTICIPATION_COLUMNS,
        participation_rate(),
    )


def segment_participation_gaps(
    tables: SurveyTables, critical_z: float = CRITICAL_Z
) -> DataFrame:
    """Run a z-test of each segment's survey participation against the organization-wide rate."""
    org_rates = survey_totals(tables["responses"]).select(
        *SURVEY_KEY, participation_rate().alias("org_rate")
    )
    segments = (
        drop_null_rows(normalize_responses(tables["responses"]), "survey_id")
        .groupBy(*SURVEY_KEY, "segment_id")
        .agg(*count_participation())
        .join(segment_dimension(tables), SEGMENT_KEY)
    )
    org_rate = F.col("org_rate")
    standard_error = F.sqrt(org_rate * (1 - org_rate) / F.col("n_responses"))
    z_score = F.try_divide(participation_rate() - org_rate, standard_error)
    test_result = F.when(z_score < -critical_z, "below").when(
        z_score > critical_z, "above"
    )
    return skew_join(segments, org_rates, SURVEY_KEY).select(
        *SURVEY_KEY,
        "segment_id",
        "segment_label",
        "n_responses",
        participation_rate(),
        "org_rate",
        z_score.alias("z_score"),
        test_result.otherwise("within").alias("verdict"),
    )
