"""Incrementally maintain the segment report as responses, segments, tags and links change.

Alongside the report, the store keeps the state needed to retract any change: the current responses
and labels, the links, and the totals of *all* cells. Unlabeled cells are not reported, but their
totals are kept in case they get a label later, so a rename never rescans the responses.

Surveys and questions have no change log. They are read from the source and must not be edited.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.keys import CELL_KEY, ORG, SURVEY_KEY
from tallyhouse.lookups import build_key_filter
from tallyhouse.operators import changes, extracts, label_changes, report
from tallyhouse.operators.label_changes import LINK
from tallyhouse.plans import incremental
from tallyhouse.plans.incremental import (
    REPORT,
    RESPONSES,
    SURVEY_TOTALS,
    define_cdc_table,
)
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.store import Table, TableStore, open_store
from tallyhouse.sources.files import read_change_log, read_tables
from tallyhouse.sources.schemas import bigint_columns
from tallyhouse.sources.tables import SurveyTables

SEGMENTS = define_cdc_table("segments")
FILTERS = define_cdc_table("filters")
ALL_CELLS = Table(
    "all_cell_totals",
    bigint_columns(*CELL_KEY, *report.TOTAL_COLUMNS),
    CELL_KEY,
    "survey_id",
)
# A late delete cancels only earlier inserts, so store each link's change history, not a net count.
LOADED_LINKS = Table(
    "loaded_links", bigint_columns(*LINK, "n_copies"), LINK, "response_id"
)
LINK_CHANGES = Table(
    "link_changes",
    bigint_columns(*LINK, "change_id") | {"deleted": "boolean"},
    sorted_by="response_id",
)


class ChangeBatch(NamedTuple):
    """An arbitrary batch of rows from each of the four change logs."""

    response_changes: DataFrame
    segment_changes: DataFrame
    filter_changes: DataFrame
    filtership_changes: DataFrame


def report_after_label_changes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Update the stored segment report with changes to responses, labels and links.

    The first run builds the report from the source tables. Every run then ingests the new files of
    the four change logs, in ``batches`` ranges of ``change_id``, and commits after each batch.
    """
    tables = read_tables(spark, source_dir)
    store = open_store(spark, output_dir)
    processed_files = store.progress.get("log_files", {})
    logs = [
        read_change_log(spark, source_dir, processed_files, name)
        for name in ChangeBatch._fields
    ]
    if not store.holds(ALL_CELLS):
        load_report(store, tables)
    log_files = {path: version for log in logs for path, version in log.files.items()}
    if log_files != processed_files:
        log_batches = zip(
            *(incremental.split_into_batches(log.new, batches) for log in logs)
        )
        for batch_number, batch in enumerate(log_batches, start=1):
            progress = {"log_files": log_files} if batch_number == batches else {}
            update_report(store, tables, ChangeBatch(*batch), **progress)
    return store.read(REPORT)


def load_report(store: TableStore, tables: SurveyTables) -> None:
    """Store the initial report and its incremental state. Only this step joins all the links."""
    responses = tables["responses"]

    def load_links_and_cells() -> None:
        store.replace(
            LOADED_LINKS, extracts.drop_null_rows(extracts.counted_links(tables), *LINK)
        )
        linked_responses = extracts.normalize_responses(responses).join(
            store.read(LOADED_LINKS), "response_id"
        )
        store.replace(ALL_CELLS, report.aggregate_cells(linked_responses))

    with store.transaction():
        run_concurrently(
            store.spark,
            load_links_and_cells,
            lambda: store.replace(SURVEY_TOTALS, report.survey_totals(responses)),
            lambda: incremental.load_initial_rows(store, RESPONSES, responses),
            lambda: incremental.load_initial_rows(store, SEGMENTS, tables["segments"]),
            lambda: incremental.load_initial_rows(store, FILTERS, tables["filters"]),
        )
        cells = store.read(ALL_CELLS)
        store.replace(
            REPORT, report.assemble_report(cells, store.read(SURVEY_TOTALS), tables)
        )


def update_report(
    store: TableStore, tables: SurveyTables, batch: ChangeBatch, **progress
) -> None:
    """Apply one batch in one commit. Changes may arrive out of order, and replays are idempotent.

    Only responses referenced by the batch are joined with their links. Only the affected label
    pairs are re-aggregated, and only their rows and those with a changed rate are written.
    """
    with store.transaction(**progress):
        tables_before = _with_stored_labels(store, tables)
        segment_ids, filter_ids, (cell_deltas, survey_deltas) = run_concurrently(
            store.spark,
            lambda: _merge_labels(store, SEGMENTS, batch.segment_changes, "segment_id"),
            lambda: _merge_labels(store, FILTERS, batch.filter_changes, "filter_id"),
            lambda: _merge_responses_and_links(store, batch),
        )
        tables_after = _with_stored_labels(store, tables)

        tenants = cell_deltas.select(ORG).union(
            segment_ids.union(filter_ids).select(ORG)
        )
        stored_cells = store.lookup(ALL_CELLS, materialize(tenants.distinct()), [ORG])
        # Union the stored totals with the deltas so that new and emptied cells are included.
        cells = stored_cells.selectExpr("*", "false AS moved").union(
            cell_deltas.selectExpr("*", "true")
        )
        stale_cells, changed_surveys, _ = run_concurrently(
            store.spark,
            lambda: label_changes.stale_cells(
                cells, segment_ids, filter_ids, tables_before, tables_after
            ),
            lambda: incremental.merge_survey_totals(store, survey_deltas),
            lambda: incremental.merge_totals(store, ALL_CELLS, cell_deltas),
        )

        surveys = store.lookup(SURVEY_TOTALS, stale_cells.select(SURVEY_KEY).distinct())
        rebuilt_rows = report.assemble_report(
            stale_cells.filter(~changes.is_emptied()), surveys, tables_after
        )
        incremental.merge_report(
            store, rebuilt_rows, changed_surveys, doubtful=stale_cells
        )


def _with_stored_labels(store: TableStore, tables: SurveyTables) -> SurveyTables:
    segments, filters = (
        incremental.drop_tombstones(store.read(table)) for table in (SEGMENTS, FILTERS)
    )
    return tables.replacing(segments=segments, filters=filters)


def _merge_labels(
    store: TableStore, table: Table, log: DataFrame, id_column: str
) -> DataFrame:
    """Merge label changes and return the relabeled IDs under their previous and current tenants."""
    label_deltas = incremental.merge_changes(store, log, table, id_column)
    return label_changes.relabelled(label_deltas, id_column)


def _merge_responses_and_links(
    store: TableStore, batch: ChangeBatch
) -> tuple[DataFrame, DataFrame]:
    """Merge response and link changes and return the deltas to the cell and survey totals."""
    incoming_changes = materialize(label_changes.link_changes(batch.filtership_changes))
    relinked_ids = incoming_changes.selectExpr("response_id AS id")
    relinked_responses = incremental.drop_tombstones(
        store.lookup(RESPONSES, relinked_ids)
    )
    response_deltas = incremental.merge_changes(store, batch.response_changes)
    affected_ids = incoming_changes.select("response_id").union(
        response_deltas.select("id")
    )
    filter_affected = build_key_filter(
        affected_ids, ["response_id"], growing="response_id"
    )
    initial_links = materialize(filter_affected(store.read(LOADED_LINKS)))
    stored_changes = materialize(filter_affected(store.read(LINK_CHANGES)))
    store.append(
        LINK_CHANGES, incoming_changes.join(stored_changes, "change_id", "left_anti")
    )
    old_links = label_changes.link_copies(initial_links, stored_changes)
    new_links = label_changes.link_copies(
        initial_links, stored_changes.union(incoming_changes)
    )
    cell_deltas = label_changes.cell_deltas(
        response_deltas, relinked_responses, old_links, new_links
    )
    return materialize(cell_deltas), changes.survey_deltas(response_deltas)
