"""Tests that erasure deletes every copy of the target tenants' data and nothing else."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyhouse.plans.erasure import erase_tenants
from tallyhouse.scratch import ScratchFolder
from tallyhouse.sources.schemas import SchemaError
from tests.samples import SUBMITTED_AT, WORKED_EXAMPLE
from tests.support import append_parquet_file, select, write_source

# Rows that have no tenant or only reference tenant 2's IDs. All of them must be retained.
UNRELATED_ROWS = {
    "responses": [(20, None, 201, 9, 3, SUBMITTED_AT)],
    "filterships": [
        (18, "User", 1),
        (18, "response", 1),
        (None, None, None),
        (None, None, None),
    ],
}
# Tenant 2's rows. The last link attaches a tenant 1 tag to a tenant 2 response.
ERASED_ROWS = {
    "surveys": WORKED_EXAMPLE["surveys"][-1:],
    "segments": [(9, 2, "Eng")],
    "filters": [(9, 2, "Remote")],
    "responses": [(18, 2, 201, 9, 2, SUBMITTED_AT)],
    "filterships": [
        (8, "Response", 9),
        (18, "Response", 9),
        (3, "User", 9),
        (18, "Response", 1),
    ],
}
RETAINED_ROWS = {
    name: [row for row in rows if row not in ERASED_ROWS.get(name, [])]
    + UNRELATED_ROWS.get(name, [])
    for name, rows in WORKED_EXAMPLE.items()
}
READY_MARKER = '{"run_id": "week 27", "attempt": 1, "ready": true}'


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def read_rows_from_all_files(directory: Path) -> list[tuple]:
    tables = map(pq.read_table, directory.rglob("*.parquet"))
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write two files per table: one with only retained rows, and one with any rows to erase."""
    source_dir = write_source(
        tmp_path_factory.mktemp("source"),
        {n: RETAINED_ROWS[n][:1] for n in RETAINED_ROWS},
    )
    for name, rows in RETAINED_ROWS.items():
        append_parquet_file(source_dir, name, rows[1:] + ERASED_ROWS.get(name, []))
    return source_dir


def test_rejects_source_tables_and_paths_outside_scratch_dir(spark, source, tmp_path):
    with pytest.raises(SchemaError, match="not a snapshot"):
        erase_tenants(spark, source, str(tmp_path), [2])
    scratch = ScratchFolder(spark, "test", str(tmp_path))
    external_dir = tmp_path / "foreign"
    external_dir.mkdir()
    for path in (f"file:{external_dir}", f"{scratch.uri}/../foreign"):
        with pytest.raises(ValueError):
            scratch.remove_paths(spark.range(1).selectExpr(f"'{path}' AS path"))
    assert external_dir.exists()
