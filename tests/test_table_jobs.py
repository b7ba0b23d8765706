"""Tests for the output that table maintenance jobs persist, beyond the rows they return."""

from tallyhouse import cli
from tallyhouse.sinks.store import TableStore
from tests.samples import WORKED_EXAMPLE, generate_dirty_tables
from tests.support import assert_matches_sql_definition


def run_table_job(spark, name: str, source: str, output_dir) -> TableStore:
    cli.main(["maintain", name, "--source", source, "--output", str(output_dir)])
    return TableStore(spark, output_dir)


def test_query_and_stream_commands_write_their_results(spark, worked_dir, tmp_path):
    cli.main(
        [
            "query",
            "org_participation",
            "--source",
            worked_dir,
            "--output",
            f"{tmp_path}/query",
        ]
    )
    assert_matches_sql_definition(
        spark.read.parquet(f"{tmp_path}/query"), "org_participation", worked_dir
    )

    name = "stream_survey_participation"
    cli.main(["stream", name, "--source", worked_dir, "--output", f"{tmp_path}/stream"])
    assert_matches_sql_definition(
        TableStore(spark, tmp_path / "stream")["survey_participation"], name, worked_dir
    )
