"""Read corpus tables from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage import Folder

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "pages": ["page_id", "url", "html"],
    "embeddings": ["vec_id", "embedding"],
    "benchmark": ["item_id", "text"],
}
ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, raising if the table or a required column is missing.

    A single file with one row group can only be scanned by one task, so it is repartitioned.
    """
    path = f"{name}.parquet"
    df = spark.read.parquet(f"{source_dir}/{path}").select(COLUMNS[name])
    if (
        len(df.inputFiles()) == 1
        and Folder(spark, source_dir).size(path) < ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, COLUMNS[name][0])
    return df
