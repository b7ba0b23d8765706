"""Incrementally update stored responses and totals from the change log, without a full recompute.

The streaming jobs use the same steps, one transaction per micro-batch.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.keys import CELL_KEY, SURVEY_KEY
from tallyhouse.lookups import without_keys
from tallyhouse.operators import changes, report
from tallyhouse.scratch import materialize
from tallyhouse.sinks.store import Table, TableStore, open_store
from tallyhouse.skew import skew_join
from tallyhouse.sources.files import ChangeLog, read_change_log, read_tables
from tallyhouse.sources.schemas import TABLE_SCHEMAS, bigint_columns
from tallyhouse.sources.tables import SurveyTables


def define_cdc_table(name: str) -> Table:
    """Define a CDC target table. Deletes leave tombstones so late, older changes are ignored."""
    columns = {**TABLE_SCHEMAS[name], "last_change_id": "bigint", "deleted": "boolean"}
    return Table(f"current_{name}", columns, key=["id"], sorted_by="id")


RESPONSES = define_cdc_table("responses")
CELL_TOTALS = Table(
    "cell_totals",
    bigint_columns(*CELL_KEY, *report.TOTAL_COLUMNS),
    CELL_KEY,
    "survey_id",
)
SURVEY_TOTALS = Table(
    "survey_totals",
    bigint_columns(*SURVEY_KEY, *report.TOTAL_COLUMNS),
    SURVEY_KEY,
    "survey_id",
)
REPORT = Table(
    "segment_report",
    {
        **bigint_columns(*CELL_KEY),
        "prompt": "string",
        "survey_day": "date",
        "filter_label": "string",
        "segment_label": "string",
        **dict.fromkeys(report.METRIC_COLUMNS, "double"),
    },
    key=CELL_KEY,
    sorted_by="survey_id",
)


def load_initial_rows(store: TableStore, table: Table, df: DataFrame) -> None:
    """Load the initial snapshot into a table defined by ``define_cdc_table``."""
    snapshot = df.withColumns({"last_change_id": F.lit(None), "deleted": F.lit(False)})
    store.replace(table, snapshot, in_place=True)


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Return the active rows of a CDC table, without the CDC metadata columns."""
    return df.filter(~F.col("deleted")).drop("last_change_id", "deleted")


def merge_changes(
    store: TableStore,
    batch: DataFrame,
    table: Table = RESPONSES,
    id_column: str = "response_id",
) -> DataFrame:
    """Upsert the changes that are newer than the stored rows and return their ``changes.moves``."""
    latest_changes = materialize(changes.deciding_changes(batch, id_column))
    stored = store.lookup(table, latest_changes).select(
        "id", F.struct("*").alias("stored")
    )
    is_newer = "stored.last_change_id IS NULL OR last_change_id > stored.last_change_id"
    updates = materialize(latest_changes.join(stored, "id", "left").filter(is_newer))
    store.merge(table, updates)
    return changes.moves(
        updates.filter("NOT stored.deleted").select("stored.*"), updates.drop("stored")
    )


def merge_totals(store: TableStore, table: Table, deltas: DataFrame) -> DataFrame:
    """Add ``deltas`` to the stored totals, delete emptied keys and return the affected totals."""
    deltas = materialize(deltas)
    updated = changes.add_totals(store.lookup(table, deltas), deltas, table.key)
    store.merge(table, updated, remove=changes.is_emptied())
    return updated


def merge_survey_totals(store: TableStore, deltas: DataFrame) -> DataFrame:
    """Add ``deltas`` to the stored survey totals and return those whose participation changed."""
    surveys = merge_totals(store, SURVEY_TOTALS, deltas)
    return surveys.join(
        deltas.filter("n_responses != 0 OR n_submitted != 0"), SURVEY_KEY, "semi"
    )


def merge_report(
    store: TableStore,
    updates: DataFrame,
    surveys: DataFrame,
    doubtful: DataFrame | None = None,
) -> None:
    """Upsert report rows and refresh the organization rate on the other stored rows of ``surveys``.

    A cell is deleted if its update has null metrics, or if it is in ``doubtful`` (possibly stale
    cells) and has no update. Rows are wide, so only keys are used to decide which rows are deleted
    and which get a new rate.
    """
    updates = materialize(updates)
    rates = materialize(report.org_participation_rates(surveys))
    if doubtful is not None:
        deleted_keys = materialize(
            doubtful.select(CELL_KEY).join(updates, CELL_KEY, "left_anti")
        )
        updates = updates.unionByName(deleted_keys, allowMissingColumns=True)
    other_rows = without_keys(
        store.lookup(REPORT, rates, SURVEY_KEY), updates, CELL_KEY
    )
    rate_updates = skew_join(
        other_rows.drop("org_participation_rate"), rates, SURVEY_KEY
    )
    store.merge(
        REPORT, updates.unionByName(rate_updates), remove=F.isnull("participation_rate")
    )


def split_into_batches(log: DataFrame, batches: int) -> list[DataFrame]:
    """Split the log into ``batches`` ranges of ``change_id``, some of which may be empty."""
    min_id, max_id = log.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return [log.limit(0)] * batches
    bounds = [min_id + (max_id - min_id + 1) * i // batches for i in range(batches + 1)]
    return [
        (
            log.filter(F.col("change_id").between(start, end - 1))
            if start < end
            else log.limit(0)
        )
        for start, end in pairwise(bounds)
    ]


def update_cell_totals(
    store: TableStore, tables: SurveyTables, batch: DataFrame, **progress
) -> None:
    """Apply one batch. Replays are idempotent because each response stores its last change ID."""
    with store.transaction(**progress):
        response_deltas = merge_changes(store, batch)
        merge_totals(store, CELL_TOTALS, changes.cell_deltas(response_deltas, tables))


def _read_pending_changes(store: TableStore, source_dir: str) -> ChangeLog:
    return read_change_log(store.spark, source_dir, store.progress.get("log_files", {}))


def responses_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new change log files into the stored responses. The first run loads the snapshot."""
    tables = read_tables(spark, source_dir)
    store = open_store(spark, output_dir)
    if not store.holds(RESPONSES):
        with store.transaction():
            load_initial_rows(store, RESPONSES, tables["responses"])
    log = _read_pending_changes(store, source_dir)
    if not log.new.isEmpty():
        with store.transaction(log_files=log.files):
            merge_changes(store, log.new)
    return store.read(RESPONSES).filter(~F.col("deleted")).drop("deleted")


def cell_totals_incremental(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Update the stored cell totals from the change log, batched by ``change_id`` range.

    The first run computes the totals from the responses. Later runs read only new log files and
    assume that the tags, segments and surveys of stored responses are unchanged; use a new
    ``output_dir`` if they have changed.
    """
    tables = read_tables(spark, source_dir)
    store = open_store(spark, output_dir)
    if not store.holds(CELL_TOTALS):
        with store.transaction():
            load_initial_rows(store, RESPONSES, tables["responses"])
            store.replace(CELL_TOTALS, report.cell_totals(tables))
    log = _read_pending_changes(store, source_dir)
    if not log.new.isEmpty():
        for batch_number, batch in enumerate(
            split_into_batches(log.new, batches), start=1
        ):
            progress = {"log_files": log.files} if batch_number == batches else {}
            update_cell_totals(store, tables, batch, **progress)
    return store.read(CELL_TOTALS)
