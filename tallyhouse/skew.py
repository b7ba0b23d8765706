"""Joins and running aggregates that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.scratch import materialize

# Keys are hashed into KEY_SLOTS buckets. A bucket is hot above twice the mean plus HOT_SLOT_ROWS.
KEY_SLOTS, HOT_SLOT_ROWS = 1024, 100_000


def skew_join(
    df: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. Joining a group's total back to its rows breaks the
    first condition, and grouping by the key plus additional columns afterwards breaks the second.
    A temporary extra join column, derived from the key, restores both.
    """
    left, right = (side.withColumn("_key_hash", F.hash(*key)) for side in (df, other))
    return left.join(right, [*key, "_key_hash"], how).drop("_key_hash")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``skew_join`` without sorting ``df``, for a ``lookup_df`` with one narrow row per key.

    Each task builds a hash table from its lookup partition, whose size is unaffected by hot keys.
    """
    return skew_join(df, lookup_df.hint("shuffle_hash"), key, how)


def repartition_evenly(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise coalesce by size."""
    return df.repartition(_get_shuffle_partitions(df), *cols)


def repartition_by_range(df: DataFrame, *cols: str) -> DataFrame:
    """Like ``repartition_evenly``, but range-partitioned so that the partitions are in order."""
    return df.repartitionByRange(_get_shuffle_partitions(df), *cols)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def has_hot_key(df: DataFrame, key: Sequence[str], weight: Column | int = 1) -> bool:
    """Check whether a shuffle by ``key`` may overload a task, counting each row ``weight`` times.

    Scans the data once and shuffles only counts.
    """
    bucket = F.pmod(F.hash(*key), F.lit(KEY_SLOTS))
    bucket_counts_df = df.groupBy(bucket).agg(F.sum(F.lit(weight)).alias("n_rows"))
    max_rows, total_rows = bucket_counts_df.agg(
        F.max("n_rows"), F.sum("n_rows")
    ).first()
    return bool(total_rows) and max_rows > 2 * total_rows / KEY_SLOTS + HOT_SLOT_ROWS


class RunningAggregate(NamedTuple):
    """An aggregate over either the preceding or the following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows. The first row gets 0."""
    return RunningAggregate(value, F.sum, _null_safe_add, F.asc)


def sum_after(value: Column) -> RunningAggregate:
    """Sum ``value`` over the following rows. The last row gets 0."""
    return RunningAggregate(value, F.sum, _null_safe_add, F.desc)


def max_before(value: Column) -> RunningAggregate:
    """Take the max of preceding rows. Acts as ``lag`` on a struct with the order columns first."""
    return RunningAggregate(value, F.max, F.greatest, F.asc)


def min_after(value: Column) -> RunningAggregate:
    """Take the min of following rows. Acts as ``lead`` on a struct with the order columns first."""
    return RunningAggregate(value, F.min, F.least, F.desc)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns without requiring a whole group to fit in one task.

    Range partitioning splits the ordered rows into evenly sized blocks. One window runs within each
    block, and a second window over one summary row per block adds the contribution of the group's
    other blocks. ``group_cols`` must not be null and ``order_cols`` must be unique within a group.
    """
    block_key = [*group_cols, "_block"]
    blocks_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_block", F.spark_partition_id()
        )
    )

    def apply_window(
        agg: RunningAggregate,
        value: Column,
        keys: Sequence[str],
        order_by: Sequence[str],
    ):
        window = Window.partitionBy(*keys).orderBy(*map(agg.direction, order_by))
        return agg.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    summaries_df = blocks_df.groupBy(block_key).agg(
        *[agg.aggregate(agg.value).alias(f"_{name}") for name, agg in columns.items()]
    )
    carryover_df = summaries_df.withColumns(
        {
            f"_{name}": apply_window(agg, F.col(f"_{name}"), group_cols, ["_block"])
            for name, agg in columns.items()
        }
    )
    block_aggs = {
        name: apply_window(agg, agg.value, block_key, order_cols)
        for name, agg in columns.items()
    }
    group_aggs = {
        name: agg.combine(F.col(name), F.col(f"_{name}"))
        for name, agg in columns.items()
    }
    return (
        blocks_df.withColumns(block_aggs)
        .join(carryover_df, block_key)
        .withColumns(group_aggs)
        .select(*df.columns, *columns)
    )


def with_row_numbers(sorted_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a 1-based ``row_no`` within each group to already sorted rows, without shuffling them.

    A group's rows must be adjacent within a partition, and ``group_cols`` must not be null. Each
    task numbers its own rows, and only the few groups that span partitions need an offset.
    """

    def number_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_row_no = None, 0
        for batch in filter(len, batches):
            keys, indices = batch.select(list(group_cols)), np.arange(len(batch))
            key_changed = reduce(
                pc.or_, (pc.not_equal(key[1:], key[:-1]) for key in keys.columns)
            )
            is_group_start = np.append(
                False, key_changed.to_numpy(zero_copy_only=False)
            )
            offset = last_row_no if keys[:1].to_pylist() == last_key else 0
            row_numbers = (
                indices
                + 1
                - np.maximum.accumulate(np.where(is_group_start, indices, -offset))
            )
            last_key = keys[-1:].to_pylist()
            last_row_no = row_numbers[-1]
            yield batch.append_column("row_no", pa.array(row_numbers))

    block_key = [*group_cols, "_block"]
    blocks_df = sorted_df.withColumn("_block", F.spark_partition_id())
    schema = StructType([*blocks_df.schema, StructField("row_no", LongType())])
    numbered_df = materialize(blocks_df.mapInArrow(number_rows, schema))
    window = Window.partitionBy(*group_cols).orderBy("_block")
    block_offset = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        numbered_df.groupBy(block_key)
        .count()
        .select(*block_key, block_offset.alias("_carried"))
        .dropna()
    )
    return (
        numbered_df.join(F.broadcast(materialize(offsets_df)), block_key, "left")
        .withColumn("row_no", _null_safe_add(F.col("row_no"), F.col("_carried")))
        .select(*sorted_df.columns, "row_no")
    )
