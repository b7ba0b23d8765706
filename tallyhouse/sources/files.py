"""Parquet sources: a directory with one ``<table>.parquet`` file or subdirectory per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sinks.store import TableStore
from tallyhouse.sources.schemas import (
    CHANGE_LOGS,
    TABLE_SCHEMAS,
    COUNTED_LINKS,
    SchemaError,
    enforce_schema,
    to_ddl,
)
from tallyhouse.sources.tables import SurveyTables
from tallyhouse.storage import Folder


def read_tables(spark: SparkSession, source_dir: str) -> SurveyTables:
    """Open a directory of Parquet tables, or the current version of a snapshot directory.

    Parquet would read a missing column as nulls, so each table's footer is validated on first use,
    and ``SchemaError`` is raised for a missing table or column.
    """
    snapshot = TableStore(spark, source_dir)

    def load_table(name: str) -> DataFrame:
        if name in snapshot.tables:
            return enforce_schema(snapshot[name], name)
        return _read_files(spark, source_dir, name)

    is_bucketed = COUNTED_LINKS in snapshot.tables
    return SurveyTables(
        load_table, lambda: snapshot[COUNTED_LINKS] if is_bucketed else None
    )


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream a table's Parquet files as they arrive, using its declared schema.

    The table must already have a file with all its columns. Snapshots are rejected: they are
    overwritten rather than appended to, so streaming one would double-count rows.
    """
    _read_files(spark, source_dir, name)
    path = f"{name}.parquet"
    # The file stream source accepts a single file only as a glob pattern.
    path = path if Folder(spark, source_dir).is_folder(path) else f"{{{path}}}"
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{source_dir}/{path}")
    )


class ChangeLog(NamedTuple):
    """A change log split into processed and new rows. ``files`` is the progress to commit next."""

    earlier: DataFrame
    new: DataFrame
    files: dict[str, str]

    @property
    def whole(self) -> DataFrame:
        return self.earlier.union(self.new)


def read_change_logs(
    spark: SparkSession,
    source_dir: str,
    processed_files: Mapping[str, str],
    names: Sequence[str] = (),
) -> dict[str, ChangeLog]:
    """Read the named change logs, or all available ones. Raise ``SchemaError`` if there are none."""
    source = Folder(spark, source_dir)
    names = names or [name for name in CHANGE_LOGS if source.exists(f"{name}.parquet")]
    if not names:
        raise SchemaError(f"{source_dir} has no change log. A snapshot never has one.")
    return {
        name: read_change_log(spark, source_dir, processed_files, name)
        for name in names
    }


def read_change_log(
    spark: SparkSession,
    source_dir: str,
    processed_files: Mapping[str, str],
    name: str = "response_changes",
) -> ChangeLog:
    """Read a change log, tracking progress by file because changes with older ids can arrive late."""
    empty_df = _read_files(spark, source_dir, name).limit(0)
    source = Folder(spark, source_dir)
    files = source.file_versions(f"{name}.parquet")

    def read_changes(is_new: bool) -> DataFrame:
        paths = [
            path
            for path in files
            if (processed_files.get(path) != files[path]) == is_new
        ]
        reader = spark.read
        if source.is_folder(f"{name}.parquet"):
            reader = reader.option("basePath", f"{source.uri}/{name}.parquet")
        return enforce_schema(reader.parquet(*paths), name) if paths else empty_df

    return ChangeLog(read_changes(is_new=False), read_changes(is_new=True), files)


def _read_files(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    if not Folder(spark, source_dir).exists(f"{name}.parquet"):
        raise SchemaError(
            f"{source_dir} has no {name}.parquet. If it is a snapshot: that holds no change log "
            "and cannot be followed as a stream."
        )
    return enforce_schema(spark.read.parquet(f"{source_dir}/{name}.parquet"), name)
