"""Tests for refreshing report files after changes to segments, tags and tag links."""

import random

import pytest
from tallyhouse.sources.files import read_change_logs
from tallyhouse.sources.schemas import REPORT_SOURCES, SchemaError
from tests.samples import WORKED_EXAMPLE, generate_dirty_tables
from tests.support import append_parquet_file, select
from tests.test_bundles import run


def test_source_requires_at_least_one_change_log(spark, tmp_path):
    for table in REPORT_SOURCES:
        append_parquet_file(tmp_path, table, [])
    with pytest.raises(SchemaError):
        read_change_logs(spark, str(tmp_path), {})
    append_parquet_file(tmp_path, "segment_changes", [])
    assert list(read_change_logs(spark, str(tmp_path), {})) == ["segment_changes"]
