"""Tests that the initial load of responses and cell totals minimizes shuffling."""

from datetime import datetime

import pytest

from tallyhouse import lookups, read_tables, skew
from tallyhouse.operators import extracts, report
from tallyhouse.plans.incremental import RESPONSES, drop_tombstones, load_initial_rows
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources.schemas import RESPONSE_FIELDS
from tests.costs import NO_BROADCASTS, measured
from tests.support import assert_matches_sql_definition, assert_same_rows, write_source


def test_initial_load_avoids_shuffle_and_preserves_data_skipping(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.enabled": "false"})
    null_columns = [
        f"cast(NULL AS {dtype}) AS {name}" for name, dtype in RESPONSE_FIELDS.items()
    ]
    unsorted_df = spark.range(0, 400_000, 1, 2).selectExpr(
        "id * 7919 % 400000 AS id", *null_columns
    )
    store = TableStore(spark, tmp_path)
    with measured(spark) as metrics, store.transaction():
        load_initial_rows(store, RESPONSES, unsorted_df)
    assert (
        metrics.rows_shuffled == 0
        and drop_tombstones(store.read(RESPONSES)).count() == 400_000
    )

    matched_df = store.lookup(RESPONSES, spark.range(3, 400_000, 399_990))
    assert sorted(row.id for row in matched_df.collect()) == [3, 399_993]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 2 <= scan.metrics().apply("numOutputRows").value() < 400_000 / 3


def test_cell_totals_shuffle_responses_and_links_once_and_cells_twice(
    spark, configure, tmp_path
):
    configure(NO_BROADCASTS | {"spark.sql.shuffle.partitions": "2"})
    day, ids = datetime(2024, 1, 1), range(10_000)
    tables = {
        "questions": [(1, "How was your week?", "Question::ScaleQuestion")],
        "survey_templates": [(1, 1)],
        "surveys": [(i, 1, 1, day) for i in range(100)],
        "segments": [(i, 1, f"Team {i}") for i in range(10)],
        "filters": [(i, 1, f"Tag {i}") for i in range(10)],
        "responses": [(i, 1, i // 100, i % 10, 7, day) for i in ids],
        "filterships": [(i, "Response", i // 10 % 10) for i in ids],
    }
    source = read_tables(spark, write_source(tmp_path, tables))
    with measured(spark) as metrics:
        assert len(report.cell_totals(source).collect()) == len(ids)
    assert metrics.rows_shuffled < 4.5 * len(ids)


@pytest.mark.parametrize(
    "limit", [0, 20, 1_000], ids=["joined", "bloom filter", "broadcast"]
)
def test_semi_join_drops_unmatched_rows_with_every_strategy(spark, monkeypatch, limit):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", limit)
    df = spark.range(3_000).selectExpr(
        "id % 1500 AS value", "nullif(id % 300, 1) AS key"
    )
    keys_df = df.filter("key IS NULL OR key % 3 != 0").select("key")
    assert_same_rows(
        lookups.semi_join_without_shuffle(df, keys_df, ["key"]),
        df.filter("key % 3 != 0"),
    )


def test_skewed_links_skip_repartition_to_aggregate_before_shuffle(
    spark, messy_dir, monkeypatch
):
    tables = read_tables(spark, messy_dir)
    assert extracts.repartition_links_by_response(tables) is not tables
    monkeypatch.setattr(skew, "HOT_SLOT_ROWS", 0)
    assert extracts.repartition_links_by_response(tables) is tables
    assert_matches_sql_definition(report.cell_totals(tables), "cell_totals", messy_dir)
