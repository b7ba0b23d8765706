"""Schemas of the source tables. Extra columns in a source are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Response columns other than the id. The change log includes these as the row's after-image.
RESPONSE_FIELDS = {
    "organization_id": "bigint",
    "survey_id": "bigint",
    "segment_id": "bigint",
    "question_response_integer": "int",
    "submitted_at": "timestamp_ntz",
}

REPORT_SOURCES = {
    "questions": {"id": "bigint", "prompt": "string", "type": "string"},
    "survey_templates": {"id": "bigint", "question_id": "bigint"},
    "surveys": {
        "id": "bigint",
        "organization_id": "bigint",
        "survey_template_id": "bigint",
        "created_at": "timestamp_ntz",
    },
    "segments": {"id": "bigint", "organization_id": "bigint", "label": "string"},
    "filters": {"id": "bigint", "organization_id": "bigint", "label": "string"},
    "responses": {"id": "bigint", **RESPONSE_FIELDS},
    "filterships": {
        "source_id": "bigint",
        "source_type": "string",
        "filter_id": "bigint",
    },
}

# Leading columns of every change log. The remaining columns hold the upserted or deleted row.
CHANGE_FIELDS = {"change_id": "bigint", "op": "string", "changed_at": "timestamp_ntz"}
_LABEL_FIELDS = {"organization_id": "bigint", "label": "string"}

TABLE_SCHEMAS = {
    **REPORT_SOURCES,
    "response_changes": {**CHANGE_FIELDS, "response_id": "bigint", **RESPONSE_FIELDS},
    "segment_changes": {**CHANGE_FIELDS, "segment_id": "bigint", **_LABEL_FIELDS},
    "filter_changes": {**CHANGE_FIELDS, "filter_id": "bigint", **_LABEL_FIELDS},
    "filtership_changes": {**CHANGE_FIELDS, **REPORT_SOURCES["filterships"]},
    "response_reloads": REPORT_SOURCES["responses"],
}

RESPONSE_LOG = "response_changes"
LINK_LOG = "filtership_changes"
# Change logs of tables with a primary key: log name -> (source table, id column in the log).
ROW_LOGS = {
    RESPONSE_LOG: ("responses", "response_id"),
    "segment_changes": ("segments", "segment_id"),
    "filter_changes": ("filters", "filter_id"),
}
CHANGE_LOGS = (*ROW_LOGS, LINK_LOG)

# Extra table in a bucketed snapshot: deduplicated response tags with their occurrence counts.
COUNTED_LINKS = "counted_links"


class SchemaError(ValueError):
    """Raised when a source is missing a table or column that the reports require."""


def to_ddl(columns: dict[str, str]) -> str:
    """Format ``columns`` as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of ``table``. Raise ``SchemaError`` if any is missing."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in TABLE_SCHEMAS[table] if name not in present]
    if missing:
        raise SchemaError(f"Table {table} lacks: {', '.join(missing)}")
    return df.select(
        [
            F.col(name).cast(dtype).alias(name)
            for name, dtype in TABLE_SCHEMAS[table].items()
        ]
    )
