"""Streaming jobs that consume the change log, which may have duplicate or out-of-order changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import participation_rate
from tallyhouse.functions.wallclock import truncate_to_date, timestamp_ntz_literal
from tallyhouse.keys import CELL_KEY, ID_PAIR_KEY, LABEL_PAIR_KEY, ORG, SURVEY_KEY
from tallyhouse.operators import changes, report
from tallyhouse.plans.incremental import (
    CELL_TOTALS,
    REPORT,
    RESPONSES,
    SURVEY_TOTALS,
    load_initial_rows,
    merge_changes,
    merge_report,
    merge_survey_totals,
    merge_totals,
)
from tallyhouse.scratch import materialize
from tallyhouse.sinks.store import Table, TableStore, open_store
from tallyhouse.skew import min_after, with_running_aggregates
from tallyhouse.sources.files import read_tables, stream_table
from tallyhouse.sources.schemas import TABLE_SCHEMAS, bigint_columns
from tallyhouse.sources.tables import SurveyTables
from tallyhouse.streaming.runner import Pace, run_append_stream

REMIND_AFTER = timedelta(hours=72)

_INVITATION_FIELDS = bigint_columns("change_id", "response_id", *SURVEY_KEY)

ARCHIVE = Table(
    "change_archive",
    {**TABLE_SCHEMAS["response_changes"], "change_day": "date"},
    sorted_by="change_id",
)
INVITATION_EVENTS = Table(
    "invitation_events",
    {**_INVITATION_FIELDS, "changed_at": "timestamp_ntz", "settles": "boolean"},
    sorted_by="response_id",
)
PENDING_INVITATIONS = Table(
    "unsettled_invitations",
    {**_INVITATION_FIELDS, "due_at": "timestamp_ntz"},
    ["change_id"],
    "due_at",
)
REMINDERS = Table("due_reminders", PENDING_INVITATIONS.columns, ["change_id"])


def _read_change_stream(spark: SparkSession, source_dir: str, pace: Pace) -> DataFrame:
    name = "response_changes"
    return stream_table(spark, source_dir, name, pace.files_per_batch).select(
        *TABLE_SCHEMAS[name]
    )


def stream_change_archive(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Archive each change once, deduplicating against the archive however late a duplicate arrives."""
    store = open_store(spark, state_dir)

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = materialize(batch_df.distinct())
        archived_df = store.lookup(ARCHIVE, incoming_df, ["change_id"])
        new_df = incoming_df.join(archived_df, "change_id", "left_anti")
        store.append(
            ARCHIVE, new_df.withColumn("change_day", truncate_to_date("changed_at"))
        )

    run_append_stream(
        _read_change_stream(spark, source_dir, pace), store, process_batch, pace
    )
    return store.read(ARCHIVE)


def stream_live_survey_totals(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain survey totals, retracting the old contributions of edited, moved or deleted responses."""
    store = open_store(spark, state_dir)
    if not store.holds(RESPONSES):
        with store.transaction():
            load_initial_rows(
                store, RESPONSES, read_tables(spark, source_dir)["responses"]
            )
            store.replace(SURVEY_TOTALS, report.survey_totals(store.read(RESPONSES)))

    def process_batch(batch_df: DataFrame) -> None:
        merge_totals(
            store, SURVEY_TOTALS, changes.survey_deltas(merge_changes(store, batch_df))
        )

    run_append_stream(
        _read_change_stream(spark, source_dir, pace), store, process_batch, pace
    )
    return store.read(SURVEY_TOTALS).select("*", participation_rate())


def stream_segment_report(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally maintain the full segment report.

    A change affects the organization's rate in all cells of its survey, and the pooled score in all
    cells with the same labels. Each batch therefore rebuilds the label pairs whose totals changed,
    and updates the rate in the remaining rows of surveys whose rate changed. No other row is written.
    """
    store = open_store(spark, state_dir)
    tables = read_tables(spark, source_dir)
    if not store.holds(RESPONSES):
        with store.transaction():
            load_initial_rows(store, RESPONSES, tables["responses"])
            store.replace(SURVEY_TOTALS, report.survey_totals(tables["responses"]))
            store.replace(CELL_TOTALS, report.cell_totals(tables))
            cells_df = store.read(CELL_TOTALS)
            store.replace(
                REPORT,
                report.assemble_report(cells_df, store.read(SURVEY_TOTALS), tables),
            )

    def process_batch(batch_df: DataFrame) -> None:
        changed_df = merge_changes(store, batch_df)
        surveys_df = merge_survey_totals(store, changes.survey_deltas(changed_df))
        cells_df = materialize(
            merge_totals(store, CELL_TOTALS, changes.cell_deltas(changed_df, tables))
        )
        empty_cells_df = cells_df.filter(changes.is_emptied()).select(CELL_KEY)
        rebuilt_df = _rebuild_label_pairs(store, tables, cells_df)
        merge_report(
            store,
            rebuilt_df.unionByName(empty_cells_df, allowMissingColumns=True),
            surveys_df,
        )

    run_append_stream(
        _read_change_stream(spark, source_dir, pace), store, process_batch, pace
    )
    return store.read(REPORT)


def _rebuild_label_pairs(
    store: TableStore, tables: SurveyTables, moved: DataFrame
) -> DataFrame:
    """Recompute the report rows of every label pair with a changed or just-removed cell in ``moved``."""
    tenants_df = materialize(moved.select(ORG).distinct())
    tables = tables.for_organizations(tenants_df)
    pairs_df = report.with_labels(
        moved.select(ID_PAIR_KEY).distinct(), *report.get_label_dimensions(tables)
    )
    cells_df, surveys_df = (
        store.lookup(table, tenants_df, [ORG]) for table in (CELL_TOTALS, SURVEY_TOTALS)
    )
    return report.assemble_report(
        cells_df, surveys_df, tables, only=pairs_df.select(LABEL_PAIR_KEY).distinct()
    )


def stream_unanswered_invitations(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of the invitations that were still unanswered when their reminder was due.

    An invitation is settled if a later change submits or deletes the same response by the due
    time. The current event time is the maximum ``changed_at`` seen so far, and a late-arriving
    settlement retracts its reminder.
    """
    store = open_store(spark, state_dir)
    is_settlement = changes.is_delete() | F.col("submitted_at").isNotNull()
    due_at = F.col("due_at")

    def process_batch(batch_df: DataFrame) -> None:
        previous_time = timestamp_ntz_literal(store.progress.get("clock"))
        (store.progress["clock"],) = batch_df.agg(
            F.greatest(F.max("changed_at"), previous_time).cast("string")
        ).first()
        current_time = timestamp_ntz_literal(store.progress["clock"])

        relevant_df = batch_df.filter(
            is_settlement | (F.col("op") == "insert")
        ).withColumn("settles", is_settlement)
        appended_df = store.append(INVITATION_EVENTS, relevant_df.distinct())
        affected_ids_df = appended_df.select("response_id").distinct()
        events_df = with_running_aggregates(
            store.lookup(
                INVITATION_EVENTS, affected_ids_df, ["response_id"]
            ).distinct(),
            ["response_id"],
            ["change_id"],
            settled_at=min_after(F.when(F.col("settles"), F.col("changed_at"))),
        )
        invitations_df = materialize(
            events_df.filter(~F.col("settles"))
            .withColumn("due_at", F.col("changed_at") + F.lit(REMIND_AFTER))
            .selectExpr(
                *PENDING_INVITATIONS.columns,
                "coalesce(settled_at <= due_at, false) AS settled",
            )
        )
        store.merge(PENDING_INVITATIONS, invitations_df, remove=F.col("settled"))

        not_previously_due_df = store.read(PENDING_INVITATIONS).filter(
            due_at >= previous_time
        )
        candidates_df = invitations_df.union(
            not_previously_due_df.withColumn("settled", F.lit(False))
        )
        store.merge(
            REMINDERS,
            candidates_df.filter(due_at < current_time).distinct(),
            remove=F.col("settled"),
        )

    run_append_stream(
        _read_change_stream(spark, source_dir, pace), store, process_batch, pace
    )
    return store.read(REMINDERS)
