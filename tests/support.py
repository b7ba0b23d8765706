"""Helpers for building small source directories and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse.definitions import load_sql_definition, with_shared_ctes
from tallyhouse.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}


def append_parquet_file(source_dir: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Add a Parquet file to a table atomically, so a running stream never reads a partial file."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    table_dir = Path(source_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    data = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    final_path = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(data, table_dir / "_draft")
    (table_dir / "_draft").rename(final_path)


def write_source(source_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the given rows to a source directory and return its path. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        append_parquet_file(source_dir, table, tables.get(table, []))
    return str(source_dir)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(
        config={"memory_limit": "6GB", "max_temp_directory_size": "1GB"}
    )
    for table in TABLE_SCHEMAS:
        path = Path(source_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def select(source_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query on a source directory, with the SQL definitions' shared CTEs in scope."""
    return connect_duckdb(source_dir).sql(with_shared_ctes(query)).fetchall()


def _sort_key(row: Sequence) -> tuple:
    exact = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded = [repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)]
    return exact, rounded, repr(row)


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    collected = [
        rows.collect() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    ]
    actual, expected = (sorted(map(tuple, rows), key=_sort_key) for rows in collected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                is_equal = math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            else:
                is_equal = a == b
            assert is_equal, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql_definition(
    result: DataFrame, query_name: str, source_dir: str
) -> int:
    """Assert that the schema and rows match the query's SQL definition. Return the row count."""
    expected = connect_duckdb(source_dir).sql(load_sql_definition(query_name))
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    expected_rows = expected.fetchall()
    assert_same_rows(result, expected_rows)
    return len(expected_rows)
