"""Replicate rows according to a count column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.skew import repartition_evenly

COPIES_PER_CHUNK = 256


def repeat_rows(df: DataFrame, key: str, max_copies: float) -> DataFrame:
    """Repeat each row ``n_copies`` times, adding a zero-based ``copy`` index.

    Copies are generated in chunks to bound array size. If ``max_copies`` exceeds one chunk, the
    chunks are repartitioned first so that no single task generates all copies of a row.
    Repartitioning does not affect the result.
    """
    last_index = F.col("n_copies") - 1
    chunks = df.filter(last_index >= 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_CHUNK)))
    )
    if max_copies > COPIES_PER_CHUNK:
        chunks = repartition_evenly(chunks, key, "copy")
    chunk_end = F.least(F.col("copy") + COPIES_PER_CHUNK - 1, last_index)
    return chunks.withColumn("copy", F.explode(F.sequence("copy", chunk_end)))
