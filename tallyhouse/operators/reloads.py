"""Change detection between reloaded and stored responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.keys import SURVEY_KEY
from tallyhouse.lookups import build_key_filter
from tallyhouse.sources.schemas import RESPONSE_FIELDS
from tallyhouse.sources.tables import SurveyTables

UNCHANGED = "same"


def _difference_conditions() -> dict[str, Column]:
    """Return the condition for each difference type, in descending order of severity."""

    def has_changed(field: str) -> Column:
        return ~F.col(f"stored_{field}").eqNullSafe(F.col(f"reloaded_{field}"))

    was_submitted, is_submitted = (
        F.col(f"{prefix}_submitted_at").isNotNull() for prefix in ("stored", "reloaded")
    )
    return {
        "unknown": F.isnull("is_stored"),
        "moved": has_changed("organization_id")
        | has_changed("survey_id")
        | has_changed("segment_id"),
        "lost": was_submitted & ~is_submitted,
        "gained": is_submitted & ~was_submitted,
        "reanswered": has_changed("question_response_integer"),
        "retimed": has_changed("submitted_at"),
    }


def compare_reloads(tables: SurveyTables) -> DataFrame:
    """Return each reloaded ``id`` with its most severe ``difference`` and both sets of fields.

    A reload is far smaller than the stored table, so the stored table is filtered to the reloaded
    ids before the join.
    """

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "id", *(F.col(f).alias(f"{prefix}_{f}") for f in RESPONSE_FIELDS)
        )

    reloaded = tables["response_reloads"]
    stored = build_key_filter(reloaded, ["id"], growing="id")(tables["responses"])
    difference = F.coalesce(
        *(
            F.when(condition, diff_type)
            for diff_type, condition in _difference_conditions().items()
        )
    )
    return (
        prefix_columns(stored, "stored")
        .withColumn("is_stored", F.lit(True))
        .join(prefix_columns(reloaded, "reloaded"), "id", "right")
        .withColumn("difference", F.coalesce(difference, F.lit(UNCHANGED)))
        .drop("is_stored")
    )


def count_differences(diff_df: DataFrame) -> DataFrame:
    """Count each survey's reloaded rows by difference type, including null tenants and surveys."""
    diff_types = [*_difference_conditions(), UNCHANGED]
    return diff_df.groupBy(
        [F.col(f"reloaded_{name}").alias(name) for name in SURVEY_KEY]
    ).agg(
        F.count("*").alias("n_reloaded"),
        *(
            F.count_if(F.col("difference") == diff_type).alias(f"n_{diff_type}")
            for diff_type in diff_types
        ),
    )
