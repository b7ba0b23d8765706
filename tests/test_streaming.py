"""Tests that streams match batch results regardless of ordering, batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import catalog, read_tables
from tallyhouse.sinks.store import TableStore
from tallyhouse.streaming.runner import Pace
from tests.samples import WORKED_EXAMPLE, generate_dirty_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql_definition,
    write_source,
)

CDC_STREAMS = {
    "stream_change_archive",
    "stream_live_survey_totals",
    "stream_segment_report",
    "stream_unanswered_invitations",
}


def get_streamed_tables(name: str) -> list[str]:
    if name in CDC_STREAMS:
        return ["response_changes"]
    return (
        ["responses", "filterships"] if name == "stream_cell_totals" else ["responses"]
    )


def delete_last_log_entry(log_dir: Path) -> None:
    """Delete the latest log entry to simulate a crash just before it was written."""
    last_entry = max(path for path in log_dir.iterdir() if path.name[0].isdigit())
    last_entry.unlink()
    last_entry.with_name(f".{last_entry.name}.crc").unlink(missing_ok=True)


def test_continuous_job_ingests_new_files_until_stopped(spark, tmp_path):
    name = "stream_survey_participation"
    responses = WORKED_EXAMPLE["responses"]
    source = write_source(tmp_path, {"responses": responses[:5]})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            catalog.STREAMING_JOBS[name],
            spark,
            source,
            pace=Pace(every="200 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_file(source, "responses", responses[5:])
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql_definition(future.result(), name, source)


def test_streams_from_table_partitioned_by_tenant(spark, worked_dir, tmp_path):
    name = "stream_survey_participation"
    responses_df = read_tables(spark, worked_dir)["responses"]
    responses_df.write.partitionBy("organization_id").parquet(
        f"{tmp_path}/responses.parquet"
    )
    assert assert_matches_sql_definition(
        catalog.STREAMING_JOBS[name](spark, str(tmp_path)), name, worked_dir
    )


def test_rejects_existing_tables_without_checkpoint_offsets(
    spark, worked_dir, tmp_path
):
    with TableStore(spark, tmp_path).transaction(
        stream_id="an earlier stream", batch_id=3
    ):
        pass
    with pytest.raises(StreamingQueryException, match="has lost its offsets"):
        catalog.STREAMING_JOBS["stream_quorum_alerts"](spark, worked_dir, str(tmp_path))
