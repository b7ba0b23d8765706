"""Layouts, formatting and parsing for the five CSV files that each tenant receives."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total, totals
from tallyhouse.functions.questions import ALLOWED_ANSWERS, BOOLEAN, SCALE
from tallyhouse.functions.text import csv_line
from tallyhouse.keys import CELL_KEY, ORG, SURVEY_KEY
from tallyhouse.operators import distributions, report
from tallyhouse.skew import has_hot_key, repartition_by_range
from tallyhouse.sources.csv_files import read_csv_files
from tallyhouse.sources.tables import SurveyTables


class ReportField(NamedTuple):
    title: str
    column: str
    kind: str

    def parse(self, raw_column: str) -> str:
        """Return SQL that casts ``raw_column``. Empty values become null, except for strings."""
        return (
            raw_column
            if self.kind == "string"
            else f"{self.kind}(nullif({raw_column}, ''))"
        )


class FileLayout(NamedTuple):
    """A file's columns and, for a distribution file, the question type it covers."""

    fields: Sequence[ReportField]
    question_type: str | None = None

    @property
    def header(self) -> str:
        return ",".join(field.title for field in self.fields)

    @property
    def numbers(self) -> list[ReportField]:
        return [field for field in self.fields if field.kind in ("bigint", "double")]

    @property
    def texts(self) -> list[ReportField]:
        return [field for field in self.fields if field not in self.numbers]

    @property
    def parsers(self) -> dict[ReportField, str]:
        return {field: field.parse(f"field_{i}") for i, field in enumerate(self.fields)}


def _distribution_layout(question_type: str, prefix: str, data_type: str) -> FileLayout:
    buckets = distributions.buckets(ALLOWED_ANSWERS[question_type])
    numeric_fields = [
        ReportField(bucket, f"{prefix}_{bucket}", data_type) for bucket in buckets
    ]
    return FileLayout(
        [ReportField("date", "survey_day", "date"), *numeric_fields], question_type
    )


# Recipients' spreadsheets depend on these file names and column headers.
SEGMENT_REPORT = "segment_report"
FILE_LAYOUTS = {
    SEGMENT_REPORT: FileLayout(
        [
            ReportField("Question", "prompt", "string"),
            ReportField("Date Asked", "survey_day", "date"),
            ReportField("Filter", "filter_label", "string"),
            ReportField("Segment", "segment_label", "string"),
            ReportField("Avg Score by Segment&Filter", "avg_score", "double"),
            ReportField("Participation rate", "participation_rate", "double"),
            ReportField(
                "Org Avg Participation Rate", "org_participation_rate", "double"
            ),
        ]
    ),
    "boolean_score": _distribution_layout(BOOLEAN, "n", "bigint"),
    "boolean_pct": _distribution_layout(BOOLEAN, "share", "double"),
    "scale_score": _distribution_layout(SCALE, "n", "bigint"),
    "scale_pct": _distribution_layout(SCALE, "share", "double"),
}


class ReportTotals(NamedTuple):
    """The aggregates and dimensions behind the files. Later steps read no responses or links."""

    surveys: DataFrame
    cells: DataFrame
    segments: DataFrame
    filters: DataFrame
    prompts: DataFrame

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> ReportTotals:
        """Apply ``filter_fn`` to every tenant-scoped DataFrame, that is, all except ``prompts``."""
        return ReportTotals(*map(filter_fn, self[:-1]), self.prompts)


def build_report_totals(tables: SurveyTables, answer_counts: DataFrame) -> ReportTotals:
    """Build the report totals without materializing them.

    ``answer_counts`` comes from ``count_answers``. It feeds the four distributions and the segment
    report's organization-wide rate, so they share one scan of the responses. Unless it shows a hot
    survey key, the cell aggregation and the join to surveys share one shuffle.
    """
    linked_responses = report.join_response_links(tables)
    partition_by_survey = not has_hot_key(
        answer_counts, SURVEY_KEY, F.col("n_responses")
    )
    cells = report.aggregate_cells(
        linked_responses.repartition(*SURVEY_KEY)
        if partition_by_survey
        else linked_responses
    )
    active_tenants = answer_counts.select(ORG).distinct()
    return ReportTotals(
        distributions.add_survey_details(answer_counts, tables),
        report.join_survey_rates(cells, answer_counts, tables, partition_by_survey),
        *(
            labels.join(active_tenants, ORG, "left_semi")
            for labels in report.get_label_dimensions(tables)
        ),
        tables["questions"].selectExpr("id AS question_id", "prompt"),
    )


def build_file_records(
    report_totals: ReportTotals,
    record_fn: Callable[[FileLayout], Column],
    file_names: Sequence[str] = tuple(FILE_LAYOUTS),
) -> DataFrame:
    """Return an ordered ``record`` per row of the given files, with its tenant and ``file_name``.

    ``record_fn`` can reference each field by column name, except the prompt, which is represented
    by ``question_id``. A file's records are contiguous within a partition and may continue in later
    partitions. Rows are range-partitioned by ID before formatting, since records are larger.
    """

    def record_column(name: str) -> Column:
        value = record_fn(FILE_LAYOUTS[name])
        question_type = FILE_LAYOUTS[name].question_type
        return (
            F.when(F.col("question_type") == question_type, value)
            if question_type
            else value
        ).alias(name)

    record_dfs = []
    if SEGMENT_REPORT in file_names:
        df = report.build_report_rows(
            report_totals.cells, report_totals.segments, report_totals.filters
        )
        df = df.repartitionByRange(*CELL_KEY).sortWithinPartitions(CELL_KEY)
        file_name_column = F.lit(SEGMENT_REPORT).alias("file_name")
        record_dfs.append(
            df.select(
                ORG,
                "question_id",
                file_name_column,
                record_column(SEGMENT_REPORT).alias("record"),
            )
        )
    if distribution_columns := [
        record_column(name) for name in file_names if name != SEGMENT_REPORT
    ]:
        df = distributions.with_shares(
            repartition_by_range(report_totals.surveys, *SURVEY_KEY)
        )
        df = df.unpivot(SURVEY_KEY, distribution_columns, "file_name", "record").dropna(
            subset="record"
        )
        record_dfs.append(
            df.sortWithinPartitions(ORG, "file_name", "survey_id").drop("survey_id")
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), record_dfs)


def format_report_lines(
    report_totals: ReportTotals, file_names: Sequence[str]
) -> DataFrame:
    """Format each record as a CSV ``line``, without the prompt (see ``format_prompt_fields``).

    Each label is quoted once instead of once per row. Distinct labels stay distinct after quoting.
    """

    def quote_labels(labels: DataFrame, column: str) -> DataFrame:
        return labels.withColumn(column, csv_line({column: "string"}, end=""))

    def format_line(layout: FileLayout) -> Column:
        fields = [field for field in layout.fields if field.column != "prompt"]
        return csv_line(
            {f.column: "quoted" if f.kind == "string" else f.kind for f in fields}
        )

    report_totals = report_totals._replace(
        segments=quote_labels(report_totals.segments, "segment_label"),
        filters=quote_labels(report_totals.filters, "filter_label"),
    )
    return build_file_records(report_totals, format_line, file_names).withColumnRenamed(
        "record", "line"
    )


def format_prompt_fields(prompts: DataFrame) -> DataFrame:
    """Format each prompt as a line prefix (``lead``), quoted once instead of once per row."""
    return prompts.select(
        "question_id", csv_line({"prompt": "string"}, end=",").alias("lead")
    )


def read_lines(
    folders: DataFrame, output_dir: str, file_names: Sequence[str] = tuple(FILE_LAYOUTS)
) -> DataFrame:
    """Read the given files' headers and records from each ``folder``, for the functions below."""
    field_counts = {name: len(FILE_LAYOUTS[name].fields) for name in file_names}
    return read_csv_files(folders, output_dir, field_counts)


def parse_records(lines: DataFrame, file_name: str) -> DataFrame:
    """Parse one file's records into the column names and types declared in its layout."""
    columns = [
        f"{sql} AS {field.column}"
        for field, sql in FILE_LAYOUTS[file_name].parsers.items()
    ]
    is_file_record = (F.col("file_name") == file_name) & (F.col("row_no") > 0)
    return lines.filter(is_file_record).selectExpr("folder", "row_no", *columns)


def numbers(lines: DataFrame) -> DataFrame:
    """Unpivot scores, rates, counts and shares into ``column_name``, ``survey_day`` and ``value``.

    Each header is kept as one row in which those three columns are null.
    """

    def build_structs_sql(layout: FileLayout) -> str:
        (day_sql,) = (
            sql for field, sql in layout.parsers.items() if field.kind == "date"
        )
        return ", ".join(
            f"struct('{field.title}' AS column_name, {day_sql} AS survey_day, double({sql}) AS value)"
            for field, sql in layout.parsers.items()
            if field in layout.numbers
        )

    when_clauses = " ".join(
        f"WHEN '{name}' THEN array({build_structs_sql(layout)})"
        for name, layout in FILE_LAYOUTS.items()
    )
    record_values = F.when(
        F.col("row_no") > 0, F.expr(f"CASE file_name {when_clauses} END")
    )
    return lines.select("*", F.inline_outer(record_values))


def control_totals(lines: DataFrame) -> DataFrame:
    """Return each file's header, record count, sum of finite values and count of infinite ones."""
    fields = [name for name in lines.columns if name.startswith("field_")]
    header = F.when(F.col("row_no") == 0, F.concat_ws(",", *fields))
    files_by_numeric_field = defaultdict(list)
    for name, layout in FILE_LAYOUTS.items():
        for field in layout.numbers:
            files_by_numeric_field[f"field_{layout.fields.index(field)}"].append(name)

    def parse_number(raw_column: str) -> Column:
        is_number = (F.col("row_no") > 0) & F.col("file_name").isin(
            files_by_numeric_field[raw_column]
        )
        return F.when(
            is_number & (F.col(raw_column) != ""), F.col(raw_column).cast("double")
        ).otherwise(0.0)

    is_infinite = {name: F.abs(name) == math.inf for name in files_by_numeric_field}
    finite_sum = sum(
        F.when(is_infinite[name], 0.0).otherwise(F.col(name))
        for name in files_by_numeric_field
    )
    # Aggregating strings requires a sort, so group by the header first to get two rows per file.
    return (
        lines.withColumn("header", header)
        .withColumns({name: parse_number(name) for name in files_by_numeric_field})
        .groupBy("folder", "file_name", "header")
        .agg(
            F.max("row_no").alias("n_rows"),
            total(finite_sum).alias("number_sum"),
            total(sum(flag.cast("int") for flag in is_infinite.values())).alias(
                "n_infinite"
            ),
        )
        .groupBy("folder", "file_name")
        .agg(
            F.max("header").alias("header"),
            *totals("n_rows", "number_sum", "n_infinite"),
        )
    )
