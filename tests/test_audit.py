"""Tests for the report audit, using hand-written files with simulated corruption."""

import csv
import io
from pathlib import Path

import pytest

from tallyhouse import cli
from tests.samples import WORKED_EXAMPLE
from tests.worked_files import FIRST_TENANT_FILES

REPORT = FIRST_TENANT_FILES["segment_report"]
REPORT_LINES = REPORT.splitlines(keepends=True)


def quote_all_fields(text: str) -> str:
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_ALL).writerows(csv.reader(io.StringIO(text)))
    return out.getvalue()


# One tenant per case: (segment report content, record count, index of first mismatched record).
CASES = {
    "as written": (REPORT, 9, None),
    "quoted, with CRLF": (quote_all_fields(REPORT), 9, None),
    "no last line feed": (REPORT.rstrip(), 9, None),
    "numbers respelled": (
        REPORT.replace("5.5", "55E-1").replace("inf", "Infinity"),
        9,
        None,
    ),
    "within the tolerance": (
        REPORT.replace("0.6666666666666666", "0.666666667"),
        9,
        None,
    ),
    "beyond the tolerance": (REPORT.replace("0.6666666666666666", "0.66666667"), 9, 1),
    "other infinity": (REPORT.replace("inf", "-inf"), 9, 4),
    "nan for a blank": (REPORT.replace("Eng,,", "Eng,nan,"), 9, 7),
    "text for a blank": (REPORT.replace("Eng,,", "Eng,n/a,"), 9, 7),
    "blank for a zero": (REPORT.replace("Sales,0.0", "Sales,"), 9, 2),
    "label in other case": (REPORT.replace("Manager", "manager"), 9, 3),
    "letter in the wrong field": (REPORT.replace("Remote,Sales", "RemoteS,ales"), 9, 2),
    "prompt edited": (REPORT.replace("Pick one", "Pick one "), 9, 9),
    "date respelled": (REPORT.replace("2019-07-09", "2019-7-9"), 9, 5),
    "header edited": (REPORT.replace("Date Asked", "Date"), 9, 0),
    "records swapped": (
        "".join(REPORT_LINES[:2] + REPORT_LINES[3:1:-1] + REPORT_LINES[4:]),
        9,
        2,
    ),
    "cut short": ("".join(REPORT_LINES[:6]), 5, 6),
    "cut inside a record": (REPORT[:-8], 9, 9),
    "record doubled": (REPORT + REPORT_LINES[-1], 10, 10),
    "blank line": ("".join([*REPORT_LINES[:3], "\n", *REPORT_LINES[3:]]), 10, 3),
    "field too many": (REPORT.replace("2.0,0.5", "2.0,0.5,"), 9, 5),
    "unpaired quote": (REPORT.replace("Ideas", '"Ideas'), 8, 8),
    "other encoding": (REPORT.encode("latin-1"), 9, 8),
    "header only": (REPORT_LINES[0], 0, 1),
    "empty": ("", 0, 0),
}


def clone_first_tenant(count: int) -> dict[str, list[tuple]]:
    """Return ``count`` copies of the worked example, offsetting IDs by 1000 per copy."""
    id_indexes_by_table = {
        "surveys": (0, 1),
        "segments": (0, 1),
        "filters": (0, 1),
        "responses": (0, 1, 2, 3),
        "filterships": (0, 2),
    }
    return WORKED_EXAMPLE | {
        name: [
            tuple(
                v + 1000 * copy_index if i in id_indexes and v else v
                for i, v in enumerate(row)
            )
            for row in WORKED_EXAMPLE[name]
            for copy_index in range(count)
        ]
        for name, id_indexes in id_indexes_by_table.items()
    }


def write_bundle(reports_dir: Path, tenant_id, files: dict[str, str | bytes]) -> None:
    tenant_dir = reports_dir / f"organization_id={tenant_id}"
    tenant_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (tenant_dir / f"{name}.csv").write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


def test_audit_fails_on_missing_reports_and_passes_after_weekly_run(
    spark, messy_dir, tmp_path
):
    audit_args = [
        "audit",
        "--source",
        messy_dir,
        "--reports",
        f"{tmp_path}/reports",
        "--output",
    ]
    with pytest.raises(SystemExit, match=r"^\d+ missing$"):
        cli.main([*audit_args, f"{tmp_path}/before"])
    cli.main(["weekly", "--source", messy_dir, "--output", f"{tmp_path}/reports"])
    cli.main([*audit_args, f"{tmp_path}/after"])
    assert {
        row.status for row in spark.read.parquet(f"{tmp_path}/after").collect()
    } == {"ok"}
