"""Tenant-scoped views of the source tables, using the column names shared by all operators.

A *response* is one invitation, answered or not. A *filter* is a tag, a *link* assigns a tag to a
response, and a *segment* is a response's single organizational unit. Rows with a null
organization belong to no tenant and are dropped here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.questions import type_label
from tallyhouse.functions.wallclock import truncate_to_date
from tallyhouse.keys import FILTER_KEY, ORG, SEGMENT_KEY, SURVEY_KEY
from tallyhouse.skew import has_hot_key, repartition_evenly
from tallyhouse.sources.tables import SurveyTables

# The ``source_type`` value the survey application uses for tags on responses.
RESPONSE_SOURCE = "Response"


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns, using a filter that supports pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def drop_null_tenants(df: DataFrame) -> DataFrame:
    return drop_null_rows(df, ORG)


def organizations(tables: SurveyTables) -> DataFrame:
    """Return the distinct tenants that have a survey or a response."""
    return drop_null_tenants(
        tables["surveys"].select(ORG).union(tables["responses"].select(ORG))
    ).distinct()


def dated_surveys(tables: SurveyTables) -> DataFrame:
    """Return the surveys with a non-null send time (``created_at``)."""
    surveys = drop_null_tenants(tables["surveys"]).filter(
        F.col("created_at").isNotNull()
    )
    return surveys.select(ORG, F.col("id").alias("survey_id"), "created_at")


def survey_dimension(tables: SurveyTables) -> DataFrame:
    """Return each survey with its question, which is null if the template or question is missing."""
    templates = tables["survey_templates"].withColumnRenamed("id", "survey_template_id")
    questions = tables["questions"].withColumnsRenamed(
        {"id": "question_id", "type": "question_type"}
    )
    return (
        drop_null_tenants(tables["surveys"])
        .join(templates, "survey_template_id", "left")
        .join(questions, "question_id", "left")
        .select(
            ORG,
            F.col("id").alias("survey_id"),
            "created_at",
            truncate_to_date("created_at").alias("survey_day"),
            "question_id",
            "prompt",
            "question_type",
        )
    )


def survey_catalog(tables: SurveyTables) -> DataFrame:
    """Return each survey with its prompt, question type, type label and day."""
    return survey_dimension(tables).select(
        "survey_id", ORG, "prompt", "question_type", type_label(), "survey_day"
    )


def segment_dimension(tables: SurveyTables) -> DataFrame:
    return drop_null_tenants(tables["segments"]).selectExpr(
        ORG, "id AS segment_id", "label AS segment_label"
    )


def filter_dimension(tables: SurveyTables) -> DataFrame:
    return drop_null_tenants(tables["filters"]).selectExpr(
        ORG, "id AS filter_id", "label AS filter_label"
    )


def normalize_responses(responses: DataFrame) -> DataFrame:
    """Return responses with ``response_id``, ``answer`` and a 0/1 ``submitted`` flag."""
    return (
        drop_null_tenants(responses)
        .withColumnsRenamed(
            {"id": "response_id", "question_response_integer": "answer"}
        )
        .withColumn("submitted", F.col("submitted_at").isNotNull().cast("int"))
    )


def response_facts(tables: SurveyTables) -> DataFrame:
    """Left-join responses to their survey's type label and day."""
    facts = normalize_responses(tables["responses"]).join(
        survey_dimension(tables), SURVEY_KEY, "left"
    )
    return facts.select(
        "response_id",
        *SURVEY_KEY,
        "segment_id",
        "answer",
        "submitted",
        type_label(),
        "survey_day",
    )


def get_response_links(filterships: DataFrame) -> DataFrame:
    """Return response-tag links, including duplicates. Links to other entity types are excluded."""
    response_links = filterships.filter(F.col("source_type") == RESPONSE_SOURCE)
    return response_links.selectExpr("source_id AS response_id", "filter_id")


def counted_links(tables: SurveyTables) -> DataFrame:
    """Return distinct links with ``n_copies``. Duplicates are combined before the shuffle."""
    if tables.counted_links is not None:
        return tables.counted_links
    grouped_links = get_response_links(tables["filterships"]).groupBy(
        "response_id", "filter_id"
    )
    return grouped_links.agg(F.count("*").alias("n_copies"))


def repartition_links_by_response(tables: SurveyTables) -> SurveyTables:
    """Repartition links by response so that counting and joining to responses share one shuffle.

    If any response is a hot key, return the tables unchanged so duplicates are combined map-side.
    """
    if tables.counted_links is not None:
        return tables
    if has_hot_key(
        drop_null_rows(get_response_links(tables["filterships"]), "response_id"),
        ["response_id"],
    ):
        return tables
    repartitioned = drop_null_rows(tables["filterships"], "source_id").repartition(
        "source_id"
    )
    return tables.with_counted_links(
        counted_links(tables.replacing(filterships=repartitioned))
    )


def response_tags(tables: SurveyTables) -> DataFrame:
    """Return links with their filter's label and tenant. The response need not exist."""
    tags = get_response_links(tables["filterships"]).join(
        filter_dimension(tables), "filter_id"
    )
    return tags.select(ORG, "response_id", "filter_id", "filter_label")


def tagged_responses(tables: SurveyTables, piece_rows: int = 10_000) -> DataFrame:
    """Return one denormalized row per link between a response and a filter of the same tenant.

    Duplicate links compress too well to be detected as skew, so each distinct link is joined once
    and exploded afterwards. If any link has more than ``piece_rows`` copies, links are first split
    into chunks of that size and repartitioned evenly. Otherwise the wide rows are never shuffled.
    """
    n_copies = F.col("n_copies")
    chunk_size = F.lit(piece_rows)
    link_counts = counted_links(tables)
    enriched = _enrich_links(link_counts, tables)
    if (
        not drop_null_rows(link_counts, "response_id", "filter_id")
        .filter(n_copies > chunk_size)
        .isEmpty()
    ):
        chunks = enriched.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), n_copies - 1, chunk_size))
        )
        chunks = chunks.withColumn(
            "n_copies", F.least(chunk_size, n_copies - F.col("offset"))
        )
        enriched = repartition_evenly(
            chunks, "response_id", "filter_id", "offset"
        ).drop("offset")
    return enriched.withColumn(
        "n_copies", F.explode(F.sequence(F.lit(1), n_copies))
    ).drop("n_copies")


def _enrich_links(link_counts: DataFrame, tables: SurveyTables) -> DataFrame:
    return (
        normalize_responses(tables["responses"])
        .join(link_counts, "response_id")
        .join(filter_dimension(tables), FILTER_KEY)
        .join(segment_dimension(tables), SEGMENT_KEY, "left")
        .join(survey_dimension(tables), SURVEY_KEY, "left")
        .select(
            ORG,
            "response_id",
            "survey_id",
            "segment_id",
            "filter_id",
            "answer",
            "submitted",
            "segment_label",
            "filter_label",
            "prompt",
            "question_type",
            "survey_day",
            "n_copies",
        )
    )
