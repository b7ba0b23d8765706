"""Tests for incremental updates to the stored report after label and link changes."""

import random
from tallyhouse.plans.live_report import report_after_label_changes
from tallyhouse.sinks.store import TableStore
from tests.samples import SUBMITTED_AT, WORKED_EXAMPLE, generate_dirty_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql_definition,
    assert_same_rows,
    write_source,
)

NAME = "report_after_label_changes"
CHANGE_LOG_TABLES = [
    "response_changes",
    "segment_changes",
    "filter_changes",
    "filtership_changes",
]


def test_rename_updates_pooled_score_for_old_and_new_labels(spark, tmp_path):
    # Segment 3 has one cell, with score 4. The rename moves it from "Eng", where it is pooled
    # with a cell scoring 7, to "Sales", where it is pooled with a cell scoring 0.
    changes = {
        "segment_changes": [(1, "update", SUBMITTED_AT, 3, 1, "Sales")],
        "filter_changes": [(1, "update", SUBMITTED_AT, 2, 1, "Manager")],
    }
    source = write_source(tmp_path / "source", WORKED_EXAMPLE | changes)
    report_df = report_after_label_changes(spark, source, str(tmp_path), batches=1)
    assert_matches_sql_definition(report_df, NAME, source)
    latest_part = max((tmp_path / "segment_report").iterdir())
    upserted_df = spark.read.parquet(str(latest_part)).filter("NOT _removed")
    assert_same_rows(
        upserted_df.select(
            "survey_id", "segment_id", "filter_label", "segment_label", "avg_score"
        ),
        [
            (101, 1, "Remote", "Eng", 7.0),
            (103, 1, "Remote", "Eng", None),
            (101, 2, "Remote", "Sales", 2.0),
            (102, 3, "Remote", "Sales", 2.0),
        ],
    )


def test_out_of_order_and_replayed_batches_match_full_recomputation(spark, tmp_path):
    tables = generate_dirty_tables()
    rng = random.Random(11)
    early_changes = {
        table: [row for row in tables[table] if rng.random() < 0.5]
        for table in CHANGE_LOG_TABLES
    }
    source = write_source(tmp_path / "source", tables | early_changes)
    state_dir = str(tmp_path / "state")

    def update_and_compare() -> int:
        report_df = report_after_label_changes(spark, source, state_dir, batches=1)
        assert assert_matches_sql_definition(report_df, NAME, source)
        return TableStore(spark, state_dir).version

    update_and_compare()
    for table in CHANGE_LOG_TABLES:
        late_changes = [row for row in tables[table] if row not in early_changes[table]]
        append_parquet_file(source, table, late_changes + early_changes[table][::2])
    assert update_and_compare() == update_and_compare() == 3
