"""Read and write bucketed Parquet data, so that joins on the bucket column need no shuffle.

Spark stores bucketing metadata only in its catalog. The tables registered here are external and
dropped immediately, which leaves the files intact and requires no persistent metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(
    df: DataFrame, path: str, bucket_column: str, num_buckets: int, sort_column: str
) -> None:
    """Write one file per bucket. ``bucket_column`` must not be skewed: buckets cannot be split."""
    writer = (
        df.repartition(num_buckets, bucket_column)
        .write.bucketBy(num_buckets, bucket_column)
        .sortBy(sort_column)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, bucket_column: str, num_buckets: int, schema: str
) -> DataFrame:
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({bucket_column}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
