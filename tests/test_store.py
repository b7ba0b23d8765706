"""Tests for the table store: atomic commits, upserts by key and compaction."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.sinks import store as store_module
from tallyhouse.sinks.store import Table, TableStore

KEYED_TABLE = Table("keyed", {"id": "bigint", "value": "bigint"}, key=["id"])
LOG_TABLE = Table("log", {"id": "bigint", "value": "bigint"}, sorted_by="id")


def make_df(spark, pairs):
    values = ", ".join(str(pair).replace("None", "NULL") for pair in pairs)
    df = spark.sql(
        f"SELECT bigint(id), bigint(value) FROM VALUES {values} AS t(id, value)"
    )
    return df.coalesce(1)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("initial_rows", [3, 20_000], ids=["rewritten", "folded"])
def test_upserts_and_deletes_match_reference_dict(
    spark, monkeypatch, tmp_path, initial_rows
):
    monkeypatch.setattr(store_module, "MAX_LATER_PARTS", 2)
    rng = random.Random(1)
    store = TableStore(spark, tmp_path)
    expected = {i: i for i in range(initial_rows)}
    with store.transaction():
        store.merge(
            KEYED_TABLE,
            spark.range(initial_rows, numPartitions=1).selectExpr("id", "id AS value"),
        )
    for step in range(6):
        batch = {
            key: rng.choice([step, None]) for key in rng.sample([None, -1, 0, 1, 2], 3)
        }
        with store.transaction():
            store.merge(
                KEYED_TABLE, make_df(spark, batch.items()), remove=F.isnull("value")
            )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert collect_sorted(TableStore(spark, tmp_path).read(KEYED_TABLE)) == sorted(
            expected.items(), key=repr
        )


def test_lookup_returns_all_matching_appended_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(store_module, "MAX_LATER_PARTS", 1)
    store = TableStore(spark, tmp_path)
    assert collect_sorted(store.read(LOG_TABLE)) == []
    for step in range(4):
        with store.transaction():
            store.append(LOG_TABLE, make_df(spark, [(step, 0), (7, step)]))
    matched_df = store.lookup(
        LOG_TABLE, make_df(spark, [(2, 0), (7, 0), (9, 0)]), ["id"]
    )
    assert collect_sorted(matched_df) == [(2, 0), (7, 0), (7, 1), (7, 2), (7, 3)]


def test_lookup_of_distant_ids_skips_unrelated_files(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = Table("ranged", KEYED_TABLE.columns, ["id"], "id")
    store = TableStore(spark, tmp_path)
    with store.transaction():
        store.replace(
            table, spark.range(80_000).selectExpr("id", "id AS value").repartition(5)
        )
    matched_df = store.lookup(table, make_df(spark, [(3, 0), (79_990, 0)]))
    assert collect_sorted(matched_df) == [(3, 3), (79_990, 79_990)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 2 <= scan.metrics().apply("numOutputRows").value() < 80_000 / 3


def test_interrupted_transaction_rolls_back_tables_and_progress(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.transaction(batch_id=0):
        store.merge(KEYED_TABLE, make_df(spark, [(1, 10)]))
    with pytest.raises(KeyboardInterrupt), store.transaction(batch_id=1):
        store.merge(KEYED_TABLE, make_df(spark, [(1, 11)]))
        store.append(LOG_TABLE, make_df(spark, [(1, 11)]))
        raise KeyboardInterrupt
    for reader in (store, TableStore(spark, tmp_path)):
        assert collect_sorted(reader.read(KEYED_TABLE)) == [(1, 10)]
        assert not reader.holds(LOG_TABLE)
        assert reader.progress == {"batch_id": 0}


def test_rejects_conflicting_commit_from_second_writer(spark, tmp_path):
    first = TableStore(spark, tmp_path)
    second = TableStore(spark, tmp_path)
    with first.transaction(writer="first"):
        pass
    with pytest.raises(FileExistsError), second.transaction(writer="second"):
        pass
    assert TableStore(spark, tmp_path).progress == {"writer": "first"}


def test_unused_parts_exclude_current_and_pending_commits(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for value in range(3):
        with store.transaction():
            store.replace(KEYED_TABLE, make_df(spark, [(1, value)]))
            unused_paths = TableStore(spark, tmp_path).unused_parts()
    assert collect_sorted(spark.read.parquet(*unused_paths)) == [(1, 0)]
