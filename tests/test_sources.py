"""Tests for declared schemas, snapshots, tenant scoping and the JDBC reader."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse import cli, read_tables
from tallyhouse.sources.schemas import REPORT_SOURCES
from tests.samples import WORKED_EXAMPLE, at
from tests.support import write_source
from tests.worked_files import FIRST_TENANT_FILES, read_csv_files

# Edge cases: the database ignores trailing spaces in string comparisons, and a timestamp
# in New York's DST gap must not be shifted.
DATABASE_ROWS = WORKED_EXAMPLE | {
    "filterships": [
        *WORKED_EXAMPLE["filterships"],
        (19, "Response ", 1),
        (None, None, None),
        *[(boundary_id, "User", 1) for boundary_id in (-(2**63), 2**63 - 2, 2**63 - 1)],
    ],
    "surveys": [
        *WORKED_EXAMPLE["surveys"],
        (2**62, None, None, at("2024-03-10 02:30:00.000001")),
    ],
    "segments": [*WORKED_EXAMPLE["segments"], (-1, 3, None), (-2, 3, "")],
}


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> str:
    """Populate a Derby database embedded in the Spark JVM and return its JDBC URL."""
    directory = tmp_path_factory.mktemp("database")
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(directory / "derby.log")
    )
    tables = read_tables(spark, write_source(directory, DATABASE_ROWS))
    url = "jdbc:derby:memory:surveys"
    for name, columns in REPORT_SOURCES.items():
        tables[name].toDF(*map(str.upper, columns)).write.jdbc(
            f"{url};create=true", name
        )
    return url


def test_generates_reports_from_jdbc_source(spark, database, tmp_path):
    cli.main(
        [
            "tenant",
            "--source",
            database,
            "--output",
            str(tmp_path),
            "--organization",
            "1",
        ]
    )
    assert read_csv_files(tmp_path) == FIRST_TENANT_FILES
