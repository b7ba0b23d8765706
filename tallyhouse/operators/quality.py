"""Data quality checks on the source tables and their impact on the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total, totals, fill_nulls_with_zero
from tallyhouse.functions.questions import answer_in_range, is_numeric
from tallyhouse.functions.text import normalized_label
from tallyhouse.keys import CELL_KEY, ORG, SEGMENT_KEY, SURVEY_KEY
from tallyhouse.operators.extracts import (
    counted_links,
    normalize_responses,
    drop_null_rows,
    drop_null_tenants,
    response_tags,
    segment_dimension,
    survey_dimension,
)
from tallyhouse.operators.report import (
    join_response_links,
    filter_reportable_cells,
    reportable_surveys,
)
from tallyhouse.skew import skew_join
from tallyhouse.sources.tables import SurveyTables


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact row, null and distinct counts for each column in a single scan."""
    profiles = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.count_distinct(name).alias("n_distinct"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(profiles).alias("profiles")).select(F.inline("profiles"))


def _union_labels(tables: SurveyTables) -> DataFrame:
    segments = tables["segments"].select(
        F.lit("segment").alias("kind"), "id", ORG, "label"
    )
    filters = tables["filters"].select(
        F.lit("filter").alias("kind"), "id", ORG, "label"
    )
    return drop_null_tenants(segments.union(filters))


def label_directory(tables: SurveyTables) -> DataFrame:
    """List every segment and tag with the number of responses and surveys that use it."""

    def select_usage(responses: DataFrame, kind: str) -> DataFrame:
        label_key_cols = [F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")]
        return responses.select(*label_key_cols, *SURVEY_KEY, "submitted_at")

    key = ["kind", "id", ORG]
    usage = (
        select_usage(normalize_responses(tables["responses"]), "segment")
        .union(select_usage(join_response_links(tables), "filter"))
        .groupBy(key)
        .agg(
            F.count("*").alias("n_responses"),
            F.count_distinct("survey_id").alias("n_surveys"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
    )
    directory = _union_labels(tables).join(usage, key, "left")
    return directory.withColumns(fill_nulls_with_zero("n_responses", "n_surveys"))


def label_collisions(tables: SurveyTables) -> DataFrame:
    """Find duplicate labels within a tenant, ignoring differences in case and whitespace."""
    labels = drop_null_rows(_union_labels(tables), "label").withColumn(
        "alike", normalized_label(F.col("label"))
    )
    normalized_key = ["kind", ORG, "alike"]
    exact_key = ["kind", ORG, "alike", "label"]
    groups = labels.groupBy(normalized_key).agg(
        F.min("id").alias("group_id"), F.count("*").alias("n_alike")
    )
    exact_counts = labels.groupBy(exact_key).agg(F.count("*").alias("n_identical"))
    duplicates = skew_join(labels, groups.filter(F.col("n_alike") > 1), normalized_key)
    return skew_join(duplicates, exact_counts, exact_key).select(
        "kind", "id", ORG, "label", "group_id", "n_alike", "n_identical"
    )


def _check_foreign_key(
    df: DataFrame, fk_column: str, target: DataFrame, check_tenant: Column | bool
) -> DataFrame:
    """Add the status of ``fk_column`` as ``verdict``, comparing tenants where ``check_tenant``."""
    tenant = F.col(ORG) if ORG in target.columns else F.lit(None).cast("bigint")
    target_keys = target.select(
        F.col("id").alias("target_id"), tenant.alias("target_org")
    )
    status = F.when(F.col(fk_column).isNull(), "null").when(
        F.col("target_id").isNull(), "dangling"
    )
    if check_tenant is not False:
        same_tenant = F.coalesce(F.col(ORG) == F.col("target_org"), F.lit(False))
        status = status.when(~same_tenant & check_tenant, "foreign")
    joined = df.join(target_keys, F.col(fk_column) == F.col("target_id"), "left")
    return joined.withColumn("verdict", status.otherwise("ok"))


def _count_reference_statuses(reference_name: str, status_column: str) -> Column:
    counts = [
        total(F.when(F.col(status_column) == status, F.col("n_copies"))).alias(
            f"n_{status}"
        )
        for status in ("null", "dangling", "foreign", "ok")
    ]
    return F.struct(
        F.lit(reference_name).alias("reference"),
        total("n_copies").alias("n_rows"),
        *counts,
    )


def reference_integrity_audit(tables: SurveyTables) -> DataFrame:
    """Count the null, dangling, cross-tenant and valid references for each foreign key."""

    def audit_foreign_key(
        table: str, fk_column: str, target_table: str, check_tenant: bool = False
    ) -> DataFrame:
        key = [fk_column, ORG] if check_tenant else [fk_column]
        key_counts = tables[table].groupBy(key).agg(F.count("*").alias("n_copies"))
        checked = _check_foreign_key(
            key_counts, fk_column, tables[target_table], check_tenant
        )
        return checked.agg(
            F.array(_count_reference_statuses(f"{table}.{fk_column}", "verdict")).alias(
                "tallies"
            )
        )

    # Check both link keys in one pass, since the filter's tenant is compared with the response's.
    by_filter = (
        _check_foreign_key(
            counted_links(tables), "response_id", tables["responses"], False
        )
        .groupBy(
            "filter_id",
            F.col("target_org").alias(ORG),
            F.col("verdict").alias("source"),
        )
        .agg(*totals("n_copies"))
    )
    link_audit = _check_foreign_key(
        by_filter, "filter_id", tables["filters"], F.col("source") == "ok"
    ).agg(
        F.array(
            _count_reference_statuses("filterships.source_id", "source"),
            _count_reference_statuses("filterships.filter_id", "verdict"),
        )
    )
    audits = [
        audit_foreign_key("survey_templates", "question_id", "questions"),
        audit_foreign_key("surveys", "survey_template_id", "survey_templates"),
        audit_foreign_key("responses", "survey_id", "surveys", check_tenant=True),
        audit_foreign_key("responses", "segment_id", "segments", check_tenant=True),
        link_audit,
    ]
    return reduce(DataFrame.union, audits).select(F.inline("tallies"))


def response_problems(tables: SurveyTables) -> DataFrame:
    """Return every response with a ``reasons`` array of issues that would distort the reports."""
    is_submitted = F.col("submitted_at").isNotNull()
    is_answered = F.col("answer").isNotNull()
    checks = {
        "no_organization": F.col(ORG).isNull(),
        "bad_survey": F.col("has_survey").isNull(),
        "bad_segment": F.col("segment_id").isNotNull() & F.col("has_segment").isNull(),
        "answer_out_of_range": ~answer_in_range(),
        "blank_submission": is_numeric() & is_submitted & ~is_answered,
        "unsubmitted_answer": is_answered & ~is_submitted,
        "submitted_early": F.col("submitted_at") < F.col("created_at"),
    }
    reasons = F.array_compact(
        F.array([F.when(condition, name) for name, condition in checks.items()])
    )
    responses = tables["responses"]
    return (
        responses.withColumn("answer", F.col("question_response_integer"))
        .join(
            survey_dimension(tables).withColumn("has_survey", F.lit(True)),
            SURVEY_KEY,
            "left",
        )
        .join(
            segment_dimension(tables).withColumn("has_segment", F.lit(True)),
            SEGMENT_KEY,
            "left",
        )
        .select(*responses.columns, reasons.alias("reasons"))
    )


def report_coverage(tables: SurveyTables) -> DataFrame:
    """Count each tenant's responses in the segment report, and the rest by first failed check."""
    match_flag = F.lit(True)
    tagged = (
        drop_null_rows(response_tags(tables), "filter_label")
        .select(ORG, "response_id")
        .distinct()
    )
    surveys = reportable_surveys(tables).select(
        *SURVEY_KEY, match_flag.alias("has_survey")
    )
    segments = drop_null_rows(segment_dimension(tables), "segment_label")
    has_survey = F.col("has_survey").isNotNull()
    has_segment = F.col("segment_label").isNotNull()
    n_responses = F.col("n_responses")
    n_tagged = F.col("n_tagged")
    return (
        normalize_responses(tables["responses"])
        .join(tagged.withColumn("has_tag", match_flag), [ORG, "response_id"], "left")
        .groupBy(*SURVEY_KEY, "segment_id")
        .agg(F.count("*").alias("n_responses"), F.count("has_tag").alias("n_tagged"))
        .join(surveys, SURVEY_KEY, "left")
        .join(segments, SEGMENT_KEY, "left")
        .groupBy(ORG)
        .agg(
            *totals("n_responses"),
            total(F.when(~has_survey, n_responses)).alias("n_no_survey"),
            total(F.when(has_survey & ~has_segment, n_responses)).alias("n_no_segment"),
            total(F.when(has_survey & has_segment, n_responses - n_tagged)).alias(
                "n_no_tag"
            ),
            total(F.when(has_survey & has_segment, n_tagged)).alias("n_reported"),
        )
        .withColumn("coverage", F.col("n_reported") / n_responses)
    )


def duplicate_tag_impact(tables: SurveyTables) -> DataFrame:
    """Return the cells inflated by duplicate links, with reported and deduplicated metrics."""
    n_copies = F.col("n_copies")
    submitted = F.col("submitted")
    answer = F.col("answer")
    cells = (
        join_response_links(tables)
        .groupBy(CELL_KEY)
        .agg(
            total(n_copies).alias("n_links"),
            F.count("*").alias("n_responses"),
            (total(n_copies * submitted) / F.count("*")).alias("reported_rate"),
            (total(submitted) / F.count("*")).alias("corrected_rate"),
            total(n_copies * answer).alias("reported_answer_sum"),
            total(answer).alias("corrected_answer_sum"),
        )
        .filter(F.col("n_links") > F.col("n_responses"))
    )
    return filter_reportable_cells(cells, tables)


def compact_filterships(tables: SurveyTables) -> DataFrame:
    """Deduplicate the valid bridge rows, adding ``n_copies`` and the filter's tenant."""
    columns = tables["filterships"].columns
    return (
        drop_null_rows(tables["filterships"], *columns)
        .groupBy(columns)
        .agg(F.count("*").alias("n_copies"))
        .join(tables["filters"].selectExpr("id AS filter_id", ORG), "filter_id")
        .select(*columns, ORG, "n_copies")
    )


def unusable_filterships(tables: SurveyTables) -> DataFrame:
    """Return the bridge rows with a null field or no matching filter, including duplicates."""
    filters = tables["filters"].selectExpr("id AS filter_id", "true AS has_filter")
    return (
        tables["filterships"]
        .join(filters, "filter_id", "left")
        .filter("has_filter IS NULL OR source_id IS NULL OR source_type IS NULL")
        .select(tables["filterships"].columns)
    )
