"""Row blocks in shared storage, for pairwise block comparisons.

A join would shuffle each block once per pair it belongs to. Here each block is shuffled and written
once. Only pairs of block names are distributed to tasks, which read just the columns they need.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import new_scratch_path
from tallyhouse.skew import repartition_evenly
from tallyhouse.storage import Folder, resolve_task_filesystem


def block_name(scope: Column, block_index: Column) -> Column:
    """Build a block name from a scope and an index. Only blocks in the same scope are paired."""
    return F.concat_ws("_", F.md5(scope.cast("string")), block_index.cast("string"))


class BlockStore(NamedTuple):
    uri: str

    @classmethod
    def write(cls, df: DataFrame) -> BlockStore:
        """Write a DataFrame that is already partitioned by its ``block`` column."""
        uri = Folder(df.sparkSession, new_scratch_path(df.sparkSession, "blocks")).uri
        df.write.partitionBy("block").parquet(uri)
        return cls(uri)

    def read(self, block: str, columns: Sequence[str]) -> pa.Table:
        """Read the given columns of one block. Intended for use inside executor tasks."""
        filesystem, root = resolve_task_filesystem(self.uri)
        options = {"filesystem": filesystem, "partitioning": None, "use_threads": False}
        return pq.read_table(f"{root}/block={block}", columns=list(columns), **options)


def build_block_pairs(
    left: DataFrame, right: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Return the same-scope (``left``, ``right``) pairs of block names that satisfy ``condition``.

    Names come from the ``block`` column of each input. Pairs are partitioned evenly and sorted so
    that a task processes pairs with the same left block consecutively.
    """

    def distinct_blocks(df: DataFrame, side: str) -> DataFrame:
        scope = F.substring_index("block", "_", 1).alias("scope")
        return df.select("block").distinct().select(scope, F.col("block").alias(side))

    pairs_df = (
        distinct_blocks(left, "left")
        .join(distinct_blocks(right, "right"), "scope")
        .filter(F.lit(condition))
    )
    return repartition_evenly(pairs_df.drop("scope")).sortWithinPartitions("left")


def iter_block_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    return (
        (pair["left"], pair["right"]) for batch in batches for pair in batch.to_pylist()
    )
