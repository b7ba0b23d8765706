"""Tests that the multi-volume segment report has the same records as the single-file report."""

import pytest

from tallyhouse.plans.report_files import SEGMENT_REPORT
from tallyhouse.plans.volumes import SUCCESS_FILE, segment_report_volumes
from tests.support import select
from tests.test_bundles import run
from tests.worked_files import FIRST_TENANT_FILES


def test_every_volume_has_header_and_only_empty_report_is_header_only(
    spark, worked_dir, tmp_path
):
    output_dir = tmp_path / "out"
    options = ["--volume-records", "3", "--organizations", "1", "404"]
    run("deliver", worked_dir, output_dir, *options)
    header, *records = FIRST_TENANT_FILES[SEGMENT_REPORT].splitlines(keepends=True)
    files = {
        str(path.parent.relative_to(output_dir)): path.read_text()
        for path in output_dir.rglob("*.csv")
    }
    assert files == {
        "organization_id=1/volume=000001": "".join([header, *records[:3]]),
        "organization_id=1/volume=000002": "".join([header, *records[3:6]]),
        "organization_id=1/volume=000003": "".join([header, *records[6:]]),
        "organization_id=404/volume=000001": header,
    }
    assert (output_dir / SUCCESS_FILE).exists()
    with pytest.raises(FileExistsError):
        run("deliver", worked_dir, output_dir, *options)
