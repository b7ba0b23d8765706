"""Tests for lookups with key sets too large to broadcast."""

import pytest

from tallyhouse import lookups
from tallyhouse.sinks.store import Table, TableStore
from tallyhouse.sources.schemas import bigint_columns
from tests.costs import NO_BROADCASTS, measured
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def few_broadcast_keys(monkeypatch, configure):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 20)
    configure(NO_BROADCASTS)


def test_filters_and_excludes_large_key_set_without_full_table_shuffle(spark):
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 100)
    with measured(spark) as metrics:
        assert_same_rows(lookups.build_key_filter(keys_df, ["id"], "id")(df), keys_df)
        assert lookups.without_keys(df, keys_df, ["id"], "id").count() == 49_500
    assert 0 < metrics.rows_shuffled < 10_000


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_lookup_is_exact_with_saturated_bloom_filter_duplicates_and_nulls(spark, kind):
    df = spark.range(24_000).selectExpr(
        "nullif(id % 12000, 0) AS a", "nullif(id % 2, 1) AS b"
    )
    keys_df = df.filter("a IS NULL OR a % 5 = 0").selectExpr(f"{kind}(a) AS a", "b")
    assert_same_rows(lookups.build_key_filter(keys_df, ["a", "b"])(df), keys_df)
    assert_same_rows(
        lookups.without_keys(df, keys_df, ["a", "b"]), df.filter("a % 5 != 0")
    )


def test_scattered_keys_fall_back_to_single_range_predicate(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_SLICES", 2)
    keys_df = spark.range(2_000).selectExpr("id * 100000 AS id")
    assert str(lookups._build_range_predicate(keys_df, "id", 2_000)).count(">=") == 1
    assert lookups.build_key_filter(keys_df, ["id"], "id")(keys_df).count() == 2_000


def test_sparse_keys_produce_bounded_number_of_range_predicates(spark):
    keys_df = spark.range(0, 100_000, 1_000)
    assert str(lookups._build_range_predicate(keys_df, "id", 100)).count(">=") <= 16
    assert_same_rows(
        lookups.build_key_filter(keys_df, ["id"], "id")(spark.range(100_000)), keys_df
    )


def test_lookup_after_merge_does_not_shuffle_matched_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table = Table("rows", bigint_columns("tenant", "id"), ["id"])
    df = spark.range(50_000).selectExpr("1L AS tenant", "id")
    for batch_df in (df, df.filter("id % 100 = 0")):
        with store.transaction():
            store.merge(table, batch_df)
    with measured(spark) as metrics:
        assert store.lookup(table, df.limit(1), ["tenant"]).count() == 50_000
    assert metrics.rows_shuffled < 10_000
