"""Co-occurrence statistics, such as for pairs of tags on the same response."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.skew import repartition_evenly

TILE_WIDTH = 128


def build_cooccurrence_terms(
    df: DataFrame, array_col: str, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Return the non-zero terms of a co-occurrence matrix, to be summed by ``first`` and ``second``.

    ``array_col`` is a sorted array over a vocabulary, such as a tenant's tags or the question bank.
    The upper triangle of its pairs is split into square tiles and repartitioned across all tasks,
    so a long array does not create a straggler. Aggregate the result immediately, so that terms
    are combined map-side instead of being shuffled individually.
    """
    length = F.size(array_col)
    step = F.lit(tile_width)
    tiles = (
        df.filter(length > 1)
        .withColumn("_down", F.explode(F.sequence(F.lit(1), length, step)))
        .withColumn("_across", F.explode(F.sequence("_down", length, step)))
        .withColumns(
            {axis: F.slice(array_col, axis, step) for axis in ("_down", "_across")}
        )
        .drop(array_col)
    )
    return (
        repartition_evenly(tiles, *tiles.columns)
        .withColumn("first", F.explode("_down"))
        .withColumn("second", F.explode("_across"))
        .filter(F.col("first") < F.col("second"))
        .drop("_down", "_across")
    )
