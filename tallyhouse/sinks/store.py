"""Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing it, so an interrupted job would leave nothing
to read, and it cannot update individual rows. Here every write goes to a new Parquet directory (a
*part*), and a numbered commit file then lists the parts that make up each table, along with the
job's progress. Readers only see complete commits. Files are never deleted, because a reader may
still be using an earlier commit; ``unused_parts`` lists the paths an operator can clean up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.lookups import build_key_filter, without_keys
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.buckets import read_bucketed, write_bucketed
from tallyhouse.sources.schemas import to_ddl
from tallyhouse.storage import Folder

# Compact a table once it has more delta parts than this on top of its base, to keep reads cheap.
MAX_LATER_PARTS = 8
# Parts mostly contain ids, which zstd compresses better than Spark's default codec.
PART_CODEC = "zstd"

# Metadata columns of the delta parts written by ``merge``.
_MERGE_COLUMNS = {"_version": "bigint", "_removed": "boolean"}
# Glob for part paths: <table name>/<commit version>-<uuid>.
_PART_PATTERN = f"[!_]*/{'[0-9]' * 8}-{'[0-9a-f]' * 32}"


@dataclass(frozen=True)
class Table:
    """A table definition. Tables with a ``key`` support merges; those without support appends.

    ``sorted_by`` sorts each file, which enables data skipping for non-null range lookups.
    With a key, the base (first) part is by default also range-partitioned on that column.
    ``buckets`` is a column and a bucket count, for tables that are only ever fully overwritten.
    """

    name: str
    columns: dict[str, str]
    key: Sequence[str] = ()
    sorted_by: str | None = None
    buckets: tuple[str, int] | None = None


class TableStore:
    """Stores one job's tables in a single directory. Supports one writer at a time.

    A DataFrame returned by ``read`` is a point-in-time snapshot, so a job can use the versions
    from before and after a write at the same time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._load(self._newest_commit())

    @contextmanager
    def transaction(self, **progress) -> Iterator[None]:
        """Atomically commit the writes made inside the block together with ``progress``."""
        try:
            yield
            commit = {
                "tables": [asdict(table) for table in self.tables.values()],
                "parts": self._parts,
                "progress": self.progress | progress,
            }
            self.folder.create_text(
                _commit_file_path(self.version + 1), json.dumps(commit)
            )
            self.version += 1
        finally:
            self._load(self.version)

    def record(self, **progress) -> None:
        """Commit ``progress`` without writing any table data."""
        with self.transaction(**progress):
            pass

    def __getitem__(self, name: str) -> DataFrame:
        """Read an existing table by name."""
        return self.read(self.tables[name])

    def holds(self, table: Table) -> bool:
        return table.name in self._parts

    def read(self, table: Table) -> DataFrame:
        """Return the table's rows, or an empty DataFrame if it has not been written yet."""
        range_col = table.sorted_by if table.sorted_by in table.key else None
        return self._current_rows(
            table, lambda df: df, partial(without_keys, growing=range_col)
        )

    def lookup(
        self, table: Table, keys_df: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows that match ``keys_df`` on the table key, or on its subset ``on``."""
        if not self.holds(table):
            return self.read(table)
        on = on or table.key
        range_col = table.sorted_by if table.sorted_by in on else None
        key_filter = build_key_filter(keys_df, on, range_col)
        return self._current_rows(table, key_filter, without_keys)

    def replace(self, table: Table, df: DataFrame, in_place: bool = False) -> None:
        """Overwrite the table with ``df``. With ``in_place``, each task sorts and writes its rows.

        This avoids a shuffle, but a range lookup then reads a page from each overlapping file.
        """
        df = df.select(_cast_columns(table))
        if table.key and table.sorted_by and not in_place:
            df = df.repartitionByRange(table.sorted_by, *table.key)
        self._parts[table.name] = [self._write(table, df)]

    def forget(self, name: str) -> None:
        """Drop a table from the next commit without deleting its files."""
        self.tables.pop(name, None)
        self._parts.pop(name, None)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the written rows, read from storage to avoid recomputation."""
        part = self._write(table, df.select(_cast_columns(table)))
        self._add_part(table, part)
        return self._scan([part], table.columns)

    def merge(self, table: Table, df: DataFrame, remove: Column | None = None) -> None:
        """Upsert ``df``, which has one row per key, and delete the keys where ``remove`` is true.

        The cost scales with the size of ``df``, not of the table. Call at most once per table
        in a transaction.
        """
        remove = F.lit(False) if remove is None else remove
        if not self.holds(table):
            self.replace(table, df.filter(~remove))
            return
        version = F.lit(self.version + 1).cast("bigint").alias("_version")
        changes_df = df.select(*_cast_columns(table), version, remove.alias("_removed"))
        self._add_part(table, self._write(table, changes_df))

    def rewrite(self, table: Table, files: Sequence[str], row_filter: Callable) -> None:
        """Rewrite the given files of an unkeyed table, keeping the rows ``row_filter`` returns.

        A bucketed table needs all its files in one directory, so it is rewritten in full.
        """
        if table.buckets:
            self.replace(table, row_filter(self.read(table)))
            return
        targets = sorted(map(_relative_part_path, files))
        unchanged = set(
            map(_relative_part_path, self.read(table).inputFiles())
        ).difference(targets)
        new_part = self._write(table, row_filter(self._scan(targets, table.columns)))
        self._parts[table.name] = [*sorted(unchanged), new_part]

    def unused_parts(self, pending: bool = False) -> list[str]:
        """Return the paths of superseded and orphaned parts, and of unused files in partly used ones.

        Parts that may still be being written are excluded unless ``pending`` is true.
        """
        used = {part for parts in self._parts.values() for part in parts}
        partly_used = {part.rpartition("/")[0] for part in used}
        unused = []
        for part in self.folder.matching(_PART_PATTERN):
            if part in partly_used:
                unused += set(self.folder.matching(f"{part}/part-*")) - used
            elif part not in used and (
                pending or int(part.split("/")[1][:8]) <= self.version
            ):
                unused.append(part)
        return [f"{self.folder.uri}/{part}" for part in sorted(unused)]

    def _current_rows(
        self, table: Table, row_filter: Callable, anti_join: Callable
    ) -> DataFrame:
        parts = self._parts.get(table.name, [])
        if table.buckets and len(parts) == 1:
            path = f"{self.folder.uri}/{parts[0]}"
            return row_filter(
                read_bucketed(self.spark, path, *table.buckets, to_ddl(table.columns))
            )
        if len(parts) < 2 or not table.key:
            return row_filter(self._scan(parts, table.columns))
        base_df = row_filter(self._scan(parts[:1], table.columns))
        delta_df = row_filter(self._scan(parts[1:], table.columns | _MERGE_COLUMNS))
        latest_df = (
            _get_latest_records(delta_df, table.key) if len(parts) > 2 else delta_df
        )
        upserts_df = latest_df.filter(~F.col("_removed")).select(*table.columns)
        return anti_join(base_df, delta_df, table.key).union(upserts_df)

    def _add_part(self, table: Table, part: str) -> None:
        self._parts.setdefault(table.name, []).append(part)
        base, *deltas = self._parts[table.name]
        if len(deltas) <= MAX_LATER_PARTS:
            return
        # Rewrite the large base part only once the delta parts reach a quarter of its size.
        if 4 * sum(map(self.folder.size, deltas)) >= self.folder.size(base):
            self.replace(table, self.read(table))
            return
        if table.key:
            compacted_df = _get_latest_records(
                self._scan(deltas, table.columns | _MERGE_COLUMNS), table.key
            )
        else:
            compacted_df = self._scan(deltas, table.columns)
        self._parts[table.name] = [base, self._write(table, compacted_df)]

    def _write(self, table: Table, df: DataFrame) -> str:
        part = f"{table.name}/{self.version + 1:08d}-{uuid.uuid4().hex}"
        path = f"{self.folder.uri}/{part}"
        if table.buckets:
            write_bucketed(
                df, path, *table.buckets, table.sorted_by or table.buckets[0]
            )
        elif table.sorted_by:
            df.sortWithinPartitions(table.sorted_by).write.parquet(
                path, compression=PART_CODEC
            )
        else:
            df.write.parquet(path, compression=PART_CODEC)
        self.tables[table.name] = table
        return part

    def _scan(self, parts: list[str], columns: dict[str, str]) -> DataFrame:
        if not parts:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], to_ddl(columns)).limit(0)
        paths = [f"{self.folder.uri}/{part}" for part in parts]
        return self.spark.read.schema(to_ddl(columns)).parquet(*paths)

    def _newest_commit(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self.folder.exists(_commit_file_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _load(self, version: int) -> None:
        commit = (
            json.loads(self.folder.read_text(_commit_file_path(version)))
            if version
            else {}
        )
        self.version = version
        self.tables = {
            table["name"]: Table(**table) for table in commit.get("tables", [])
        }
        self.progress: dict = commit.get("progress", {})
        self._parts: dict[str, list[str]] = commit.get("parts", {})


def open_store(spark: SparkSession, path: str | None) -> TableStore:
    """Open the store at ``path``, or create one in shared scratch storage if no path is given."""
    return TableStore(spark, path or new_scratch_path(spark, "tables"))


def replace_tables(path: str | None, **dfs: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the named tables in a single commit and return them as read from storage."""
    store = open_store(next(iter(dfs.values())).sparkSession, path)
    tables = [Table(name, dict(df.dtypes)) for name, df in dfs.items()]
    with store.transaction():
        for table in tables:
            store.replace(table, dfs[table.name])
    return {table.name: store.read(table) for table in tables}


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _relative_part_path(uri: str) -> str:
    return "/".join(uri.split("/")[-3:])


def _cast_columns(table: Table) -> list[Column]:
    return [
        F.col(name).cast(dtype).alias(name) for name, dtype in table.columns.items()
    ]


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    values = F.struct([name for name in df.columns if name not in key])
    latest_df = df.groupBy(*key).agg(F.max_by(values, "_version").alias("_row"))
    return latest_df.select(*key, "_row.*")
