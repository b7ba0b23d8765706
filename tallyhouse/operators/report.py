"""The segment report: participation and score for each survey, tag and segment (a *cell*).

These metrics are compared week over week, so their legacy definitions are preserved even where
they are counterintuitive:

* Duplicate links count toward a cell's sums but not its response count, so participation can
  exceed 1.
* A cell's score is the sum of its answers (including drafts) divided by its number of submissions
  (including blanks). A cell with drafts but no submissions scores infinity.
* The reported score is the unweighted mean of the cell scores of all scale surveys that share the
  same segment and tag *labels*, regardless of their ids.

See ``scores.weighted_segment_filter_scores`` for an alternative without these effects.

Large shuffles contain only ids and numeric columns. Cells are joined twice: once with survey-level
attributes, and once with attributes of their segment and tag.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import (
    exact_sum,
    float_divide,
    participation_rate,
    total,
    totals,
)
from tallyhouse.functions.questions import is_scale, type_label
from tallyhouse.keys import (
    CELL_KEY,
    FILTER_KEY,
    ID_PAIR_KEY,
    LABEL_PAIR_KEY,
    SEGMENT_KEY,
    SURVEY_KEY,
)
from tallyhouse.lookups import semi_join_without_shuffle
from tallyhouse.operators.extracts import (
    counted_links,
    filter_dimension,
    normalize_responses,
    drop_null_rows,
    segment_dimension,
    survey_dimension,
    repartition_links_by_response,
)
from tallyhouse.scratch import materialize
from tallyhouse.skew import has_hot_key, lookup_join, skew_join
from tallyhouse.sources.tables import SurveyTables

TOTAL_COLUMNS = ["n_responses", "n_submitted", "answer_sum"]
METRIC_COLUMNS = ["avg_score", "participation_rate", "org_participation_rate"]


def survey_totals(responses: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Aggregate ``TOTAL_COLUMNS`` by survey over all responses. A ``weight`` of -1 retracts a row."""
    weight = F.lit(weight).cast("bigint")
    return (
        drop_null_rows(normalize_responses(responses), "survey_id")
        .groupBy(SURVEY_KEY)
        .agg(
            total(weight).alias("n_responses"),
            total(weight * F.col("submitted")).alias("n_submitted"),
            total(weight * F.col("answer")).alias("answer_sum"),
        )
    )


def join_response_links(tables: SurveyTables) -> DataFrame:
    """Return one row per response and distinct link, with ``n_copies``.

    This is the only join between two large tables.
    """
    links = counted_links(tables)
    return normalize_responses(tables["responses"]).join(links, "response_id")


def aggregate_cells(
    linked_responses: DataFrame,
    responses: Column | int = 1,
    link_weight: Column | None = None,
) -> DataFrame:
    """Aggregate ``TOTAL_COLUMNS`` by cell. Links are deduplicated, so no distinct count is needed.

    Incremental jobs pass ``responses`` and ``link_weight`` to set how many responses and link
    copies each row represents.
    """
    link_weight = F.col("n_copies") if link_weight is None else link_weight
    return (
        drop_null_rows(linked_responses, *CELL_KEY)
        .groupBy(CELL_KEY)
        .agg(
            total(F.lit(responses)).alias("n_responses"),
            total(link_weight * F.col("submitted")).alias("n_submitted"),
            total(link_weight * F.col("answer")).alias("answer_sum"),
        )
    )


def reportable_surveys(tables: SurveyTables) -> DataFrame:
    """Return the surveys that have all attributes required by the report."""
    surveys = survey_dimension(tables).drop("created_at")
    return drop_null_rows(surveys, "survey_day", "prompt", "question_type")


def get_label_dimensions(tables: SurveyTables) -> tuple[DataFrame, DataFrame]:
    """Return the segment and filter dimensions, excluding rows with a null label."""
    segments = segment_dimension(tables)
    filters = filter_dimension(tables)
    return drop_null_rows(segments, "segment_label"), drop_null_rows(
        filters, "filter_label"
    )


def with_labels(df: DataFrame, segments: DataFrame, filters: DataFrame) -> DataFrame:
    """Add both labels from ``get_label_dimensions``, dropping rows whose tenant lacks either."""
    return df.join(segments, SEGMENT_KEY).join(filters, FILTER_KEY)


def enrich_cells(cells: DataFrame, tables: SurveyTables) -> DataFrame:
    """Add labels and survey attributes, dropping cells whose tenant lacks any of them."""
    return with_labels(cells, *get_label_dimensions(tables)).join(
        reportable_surveys(tables), SURVEY_KEY
    )


def filter_reportable_cells(cells: DataFrame, tables: SurveyTables) -> DataFrame:
    """Filter to the cells that ``enrich_cells`` keeps, without adding its columns."""
    return enrich_cells(cells, tables).select(cells.columns)


def cell_score() -> Column:
    """Return the answer sum divided by the submission count for scale cells, otherwise null."""
    raw_score = float_divide(F.col("answer_sum"), F.col("n_submitted"))
    return F.when(is_scale(), raw_score).alias("cell_score")


def compute_label_pair_scores(enriched_cells: DataFrame) -> DataFrame:
    """Average cell scores by label pair; null if there are none or both +inf and -inf occur."""
    return _merge_score_sums(
        _sum_cell_scores(enriched_cells.filter(is_scale()), LABEL_PAIR_KEY)
    )


def _sum_cell_scores(cells: DataFrame, group_cols: list[str]) -> DataFrame:
    score = F.col("cell_score")
    is_infinite = F.abs(score) == math.inf
    return (
        cells.select(*group_cols, cell_score())
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("n_cells"),
            F.count(score).alias("n_scored"),
            exact_sum(F.when(~is_infinite, score)).alias("finite_sum"),
            total(F.when(is_infinite, score)).alias("infinite_sum"),
        )
    )


def _merge_score_sums(partial_sums: DataFrame) -> DataFrame:
    score_sum = total("finite_sum").cast("double") + total("infinite_sum")
    mean = F.nanvl(F.try_divide(score_sum, total("n_scored")), F.lit(None))
    return partial_sums.groupBy(LABEL_PAIR_KEY).agg(
        *totals("n_cells", "n_scored"), mean.alias("avg_score")
    )


def org_participation_rates(surveys: DataFrame) -> DataFrame:
    return surveys.select(
        *SURVEY_KEY, participation_rate().alias("org_participation_rate")
    )


def join_survey_rates(
    cells: DataFrame,
    surveys: DataFrame,
    tables: SurveyTables,
    partitioned_by_survey: bool = False,
) -> DataFrame:
    """Join cell totals to the attributes and overall participation rate of reportable surveys.

    Set ``partitioned_by_survey`` to avoid reshuffling cells that are already partitioned that way.
    """
    survey_attributes = (
        reportable_surveys(tables)
        .drop("prompt")
        .join(org_participation_rates(surveys), SURVEY_KEY)
    )
    cells = cells.select(*CELL_KEY, *TOTAL_COLUMNS)
    if partitioned_by_survey:
        return cells.join(survey_attributes.hint("shuffle_hash"), SURVEY_KEY)
    return lookup_join(cells, survey_attributes, SURVEY_KEY)


def assemble_report(
    cells: DataFrame,
    surveys: DataFrame,
    tables: SurveyTables,
    only: DataFrame | None = None,
) -> DataFrame:
    """Build the report from cell and survey totals. Prompts can be long, so they are joined last."""
    prompts = tables["questions"].selectExpr("id AS question_id", "prompt")
    cells_with_rates = materialize(join_survey_rates(cells, surveys, tables))
    report = build_report_rows(
        cells_with_rates, *get_label_dimensions(tables), only
    ).join(prompts, "question_id")
    return report.select(
        *CELL_KEY,
        "prompt",
        "survey_day",
        "filter_label",
        "segment_label",
        *METRIC_COLUMNS,
    )


def build_report_rows(
    cells_with_rates: DataFrame,
    segments: DataFrame,
    filters: DataFrame,
    only: DataFrame | None = None,
) -> DataFrame:
    """Build report rows with ``question_id`` in place of the prompt.

    If given, ``only`` restricts the output to those label pairs. ``cells_with_rates`` must contain
    every cell of each label pair it includes, and is read twice: scores are averaged with an
    aggregate and a join, because a window would put a pair's entire history into one task. Labels
    are looked up once per segment and tag rather than once per cell.
    """
    pairs = with_labels(
        _sum_cell_scores(cells_with_rates, ID_PAIR_KEY), segments, filters
    )
    pairs = materialize(
        pairs if only is None else skew_join(pairs, only, LABEL_PAIR_KEY, "semi")
    )
    pair_scores = skew_join(
        pairs,
        _merge_score_sums(pairs).select(*LABEL_PAIR_KEY, "avg_score"),
        LABEL_PAIR_KEY,
    )
    return lookup_join(
        cells_with_rates.withColumn("is_scale", is_scale()), pair_scores, ID_PAIR_KEY
    ).select(
        *CELL_KEY,
        "question_id",
        "survey_day",
        "filter_label",
        "segment_label",
        F.when(F.col("is_scale"), F.col("avg_score")).alias("avg_score"),
        participation_rate(),
        "org_participation_rate",
    )


def enriched_cell_totals(tables: SurveyTables) -> DataFrame:
    return enrich_cells(aggregate_cells(join_response_links(tables)), tables)


def segment_report(tables: SurveyTables) -> DataFrame:
    """Return one row per cell with cell and survey participation and its label pair's mean score."""
    surveys = survey_totals(tables["responses"])
    return assemble_report(
        aggregate_cells(join_response_links(tables)), surveys, tables
    )


def segment_report_as_of(tables: SurveyTables, as_of: Column) -> DataFrame:
    """Build a point-in-time report for ``as_of``, for example to backfill a missed week.

    Later surveys are excluded, and later submissions count as open invitations without an answer.
    Edits and drafts are not timestamped in the source tables, so their current values are used.
    """
    is_after_cutoff = F.col("submitted_at") > as_of
    reverted_columns = {
        name: F.when(is_after_cutoff, None).otherwise(F.col(name))
        for name in ("question_response_integer", "submitted_at")
    }
    snapshot = tables.replacing(
        surveys=tables["surveys"].filter(F.col("created_at") <= as_of),
        responses=tables["responses"].withColumns(reverted_columns),
    )
    return segment_report(snapshot)


def org_participation(tables: SurveyTables) -> DataFrame:
    return survey_totals(tables["responses"]).select("*", participation_rate())


def cell_totals(tables: SurveyTables) -> DataFrame:
    """Aggregate ``TOTAL_COLUMNS`` for reportable cells.

    Responses are filtered by survey and segment before they are shuffled.
    """
    segments, filters = get_label_dimensions(tables)
    responses = drop_null_rows(tables["responses"], *SURVEY_KEY, "segment_id")
    partition_by_survey = not has_hot_key(responses, SURVEY_KEY)
    responses = semi_join_without_shuffle(responses, segments, SEGMENT_KEY)
    responses = semi_join_without_shuffle(
        responses, reportable_surveys(tables), SURVEY_KEY
    )
    linked_responses = join_response_links(
        repartition_links_by_response(tables).replacing(responses=responses)
    )
    if partition_by_survey:
        # Rows shuffled by survey compress far better than partial aggregates shuffled by cell.
        linked_responses = linked_responses.repartition(*SURVEY_KEY)
    return (
        aggregate_cells(linked_responses)
        .join(filters, FILTER_KEY, "left_semi")
        .select(*CELL_KEY, *TOTAL_COLUMNS)
    )


def cell_metrics(tables: SurveyTables) -> DataFrame:
    cells = enriched_cell_totals(tables)
    return cells.select(
        *CELL_KEY, type_label(), *TOTAL_COLUMNS, participation_rate(), cell_score()
    )


def segment_filter_scores(tables: SurveyTables) -> DataFrame:
    return compute_label_pair_scores(enriched_cell_totals(tables))
