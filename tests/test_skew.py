"""Tests that skew-handling operators parallelize hot keys and match naive implementations."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse import read_tables, skew
from tallyhouse.operators.cooccurrence import build_cooccurrence_terms
from tallyhouse.operators.extracts import tagged_responses
from tallyhouse.operators.graphs import connected_components
from tests.costs import measured
from tests.support import assert_matches_sql_definition, assert_same_rows


def test_running_aggregates_match_window_functions_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    df = spark.range(600).selectExpr(
        "if(id % 3 = 0, id % 20, 7) AS key",
        "id",
        "if(id % 300 < 150, NULL, hash(id)) AS value",
    )
    value = F.col("value")
    result = skew.with_running_aggregates(
        df,
        ["key"],
        ["id"],
        a=skew.sum_before(value),
        b=skew.sum_after(value),
        c=skew.max_before(value),
        d=skew.min_after(value),
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    sums = [
        F.coalesce(F.sum(value).over(frame), F.lit(0))
        for frame in (preceding, following)
    ]
    assert_same_rows(
        result,
        df.select(
            "*", *sums, F.max(value).over(preceding), F.min(value).over(following)
        ),
    )


def test_row_numbers_span_partitions_and_batches_without_shuffling_rows(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(600, numPartitions=9).selectExpr(
        "if(id < 400, 0, id div 14) AS key", "id"
    )
    with measured(spark) as metrics:
        numbered_rows = skew.with_row_numbers(df, ["key"]).collect()
    expected = df.select(
        "*", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert numbered_rows == sorted(expected.collect()) and metrics.rows_shuffled < 100


def test_skew_join_splits_hot_key_when_joining_an_aggregate(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS key", "xxhash64(id) AS value"
    )
    joined_df = skew.skew_join(df, df.groupBy("key").count(), ["key"])
    result = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(result) == 60_000
    hot_rows_per_task = Counter(row.task for row in result if row.key == 0)
    assert max(hot_rows_per_task.values()) < 15_000


def test_duplicate_links_are_preserved_when_expanded_in_chunks(spark, messy_dir):
    result = tagged_responses(read_tables(spark, messy_dir), piece_rows=2)
    assert_matches_sql_definition(result, "tagged_responses", messy_dir)


def test_tiling_generates_each_pair_exactly_once(spark):
    lengths = [0, 1, 2, 3, 4, 10]
    df = spark.createDataFrame(
        [(list(range(n)),) for n in lengths], "members array<int>"
    )
    expected = [pair for n in lengths for pair in combinations(range(n), 2)]
    assert_same_rows(build_cooccurrence_terms(df, "members", tile_width=3), expected)


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    ids = random.Random(3).sample(range(-500, 500), 330)
    chain = ids[:200]
    star = ids[200:300]
    ring = ids[300:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(ring, ring[1:] + ring[:1]),
        *zip(ring[1:], ring),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )
