"""Tests that compare the report files with hand-computed expected values."""

import json
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.plans.report_files import FILE_LAYOUTS
from tests.samples import WORKED_EXAMPLE
from tests.support import write_source
from tests.worked_files import FIRST_TENANT_FILES, HEADER_ONLY_FILES, read_csv_files


def get_file_signatures(directory: Path) -> dict[str, tuple]:
    """Return each file's (inode, mtime), which detects rewrites even with identical content."""
    return {
        path.name: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in directory.iterdir()
    }


def run(command: str, source: str, output: Path, *options: str) -> None:
    cli.main([command, "--source", source, "--output", str(output), *options])


def test_tenant_without_tags_overwrites_only_its_report_files(spark, tmp_path):
    source = write_source(
        tmp_path / "source", WORKED_EXAMPLE | {"filters": [(9, 2, "Remote")]}
    )
    output = tmp_path / "output"
    output.mkdir()
    (output / "segment_report.csv").write_text("stale")
    (output / "notes.csv").write_text("kept")

    run("tenant", source, output, "--organization", "1")
    empty_report = {"segment_report": HEADER_ONLY_FILES["segment_report"]}
    assert read_csv_files(output) == FIRST_TENANT_FILES | empty_report | {
        "notes": "kept"
    }
    assert len(list(output.iterdir())) == len(FILE_LAYOUTS) + 1


def test_deliver_writes_only_requested_tenants(spark, worked_dir, tmp_path):
    other_tenant_dir = tmp_path / "organization_id=2"
    other_tenant_dir.mkdir()
    (other_tenant_dir / "segment_report.csv").write_text("last week")

    run("deliver", worked_dir, tmp_path, "--organizations", "1", "404")
    assert {
        tenant_dir.name: read_csv_files(tenant_dir) for tenant_dir in tmp_path.iterdir()
    } == {
        "organization_id=1": {"segment_report": FIRST_TENANT_FILES["segment_report"]},
        "organization_id=2": {"segment_report": "last week"},
        "organization_id=404": {"segment_report": HEADER_ONLY_FILES["segment_report"]},
    }
