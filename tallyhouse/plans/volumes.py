"""Split the segment report into numbered volumes, for tenants whose single file would be too large.

An arbitrarily large file cannot be emailed or opened in a spreadsheet, and on an object store it
must be assembled by a single task. A volume has a bounded number of records, so a tenant's volumes
can be numbered, written and published in parallel on any storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.keys import ORG
from tallyhouse.operators.distributions import ALL_ANSWERS, count_answers
from tallyhouse.plans import report_files
from tallyhouse.plans.bundles import as_frame
from tallyhouse.plans.report_files import FILE_LAYOUTS, SEGMENT_REPORT
from tallyhouse.plans.waves import tenant_sizes
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.csv_files import write_ordered_lines
from tallyhouse.skew import with_row_numbers
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.tables import SurveyTables
from tallyhouse.storage import Folder

# About 20 MB even if every prompt has 2,000 characters, within most mail servers' size limits.
MAX_RECORDS_PER_VOLUME = 10_000
SUCCESS_FILE = "_SUCCESS"


def write_volumes(
    tables: SurveyTables,
    output_dir: str,
    organizations: Sequence[int] | None = None,
    max_records: int = MAX_RECORDS_PER_VOLUME,
) -> DataFrame:
    """Write ``organization_id=<id>/volume=<n>/segment_report.csv`` for the given tenants, or all.

    Volumes count from 1. Each has the header, and all but the last have ``max_records`` records. In
    order they hold exactly the records of the single file, and an empty report is one volume.

    ``output_dir`` must not exist, or an earlier run's last volumes could pass for this one's. It is
    complete once it holds ``_SUCCESS``. Returns each tenant's ``volume`` with its ``folder``.
    """
    if max_records < 1:
        raise ValueError("max_records must be at least 1")
    tables = tables.for_organizations(organizations)
    spark = tables["responses"].sparkSession
    output = Folder(spark, output_dir)
    if output.exists(""):
        raise FileExistsError(
            f"{output.uri} exists; volumes need a folder of their own"
        )

    answer_counts = materialize(count_answers(tables["responses"], ALL_ANSWERS))
    totals = report_files.build_report_totals(tables, answer_counts)
    totals = totals._replace(cells=materialize(totals.cells))
    lines = with_row_numbers(
        report_files.format_report_lines(totals, [SEGMENT_REPORT]), [ORG]
    )

    tenants = (
        tenant_sizes(tables, answer_counts) if organizations is None else organizations
    )
    last_volume = F.expr(f"zeroifnull(count - 1) div {max_records:d} + 1")
    folder = F.format_string(f"{ORG}=%d/volume=%06d", ORG, "volume")
    volumes = materialize(
        as_frame(spark, tenants)
        .join(lines.groupBy(ORG).count(), ORG, "left")
        .select(ORG, F.explode(F.sequence(F.lit(1), last_volume)).alias("volume"))
        .withColumn("folder", folder)
    )
    lines_with_volume = lines.withColumn(
        "volume", F.expr(f"(row_no - 1) div {max_records:d} + 1")
    )
    write_ordered_lines(
        lines_with_volume.withColumn("folder", folder),
        volumes,
        {SEGMENT_REPORT: FILE_LAYOUTS[SEGMENT_REPORT].header},
        output_dir,
        leads=report_files.format_prompt_fields(totals.prompts),
    )
    output.create_text(SUCCESS_FILE, "")
    return volumes


def segment_report_volumes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_records: int = MAX_RECORDS_PER_VOLUME,
) -> DataFrame:
    """Write every tenant's segment report in volumes, then read back and return the records."""
    output_dir = output_dir or new_scratch_path(spark, "volumes")
    volumes = write_volumes(
        read_tables(spark, source_dir), output_dir, max_records=max_records
    )
    lines = report_files.read_lines(volumes, output_dir, [SEGMENT_REPORT])
    partition_values = F.str_to_map("folder", F.lit("/"), F.lit("="))
    partition_columns = [
        partition_values[name].cast("bigint").alias(name) for name in (ORG, "volume")
    ]
    return (
        report_files.parse_records(lines, SEGMENT_REPORT)
        .select(*partition_columns, "*")
        .drop("folder")
    )
