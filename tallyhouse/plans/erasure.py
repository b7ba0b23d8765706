"""Erase offboarded tenants from a stored snapshot and from the report files.

Erasure has two phases. ``erase_tenants`` logically deletes the tenants from everything that is
read or sent, and lists the files that still contain their data. Physically deleting those files
completes the erasure. The library only deletes inside directories created by the same run, so for
caller-supplied directories the owner must perform that step. To verify the erasure, rerun it and
check that no paths are returned.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.wallclock import timestamp_ntz_literal
from tallyhouse.keys import ORG
from tallyhouse.lookups import build_key_filter, without_keys
from tallyhouse.operators.extracts import RESPONSE_SOURCE, drop_null_tenants
from tallyhouse.plans import bundles
from tallyhouse.plans.maintenance import take_snapshot
from tallyhouse.plans.waves import kept_paths
from tallyhouse.scratch import ScratchFolder, materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.csv_files import STAGING_PREFIX, list_subfolders
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources.csv_files import list_csv_files
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.schemas import COUNTED_LINKS, REPORT_SOURCES, SchemaError
from tallyhouse.sources.tables import TENANT_SCOPED_TABLES, SurveyTables
from tallyhouse.storage import Folder

INACTIVE_SINCE = "2024-07-01 00:00:00"


def find_inactive_organizations(
    tables: SurveyTables, inactive_since: str = INACTIVE_SINCE
) -> DataFrame:
    """Return the tenants whose last survey was sent before the given wall-clock time."""
    last_surveys = (
        drop_null_tenants(tables["surveys"])
        .groupBy(ORG)
        .agg(F.max("created_at").alias("last_survey"))
    )
    return last_surveys.filter(
        F.col("last_survey") < timestamp_ntz_literal(inactive_since)
    ).select(ORG)


def erase_tenants(
    spark: SparkSession,
    snapshot_dir: str,
    reports_dir: str,
    organizations: Sequence[int] | DataFrame,
    totals_dir: str | None = None,
) -> DataFrame:
    """Withdraw the tenants' bundles and commit a snapshot without their rows.

    Deletes their surveys, segments, filters and responses, and cascades to every link to one of
    those filters or responses. All other rows are retained, even if they reference an erased row.
    Only files that contain an erased row are rewritten.

    Returns the ``path`` of everything left to delete physically: the tenants' report directories,
    the staging directories of killed report runs, and files used only by earlier snapshot
    versions. With ``totals_dir``, retained runs that contain one of the tenants are listed too.

    No other job may write to the snapshot or reports directory concurrently. This job is
    idempotent: it can be retried after an interruption at any point and is a no-op once complete.
    """
    store = TableStore(spark, snapshot_dir)
    if not set(REPORT_SOURCES) <= set(store.tables):
        raise SchemaError(
            f"{snapshot_dir} is not a snapshot. Source tables are never altered."
        )
    orgs_to_erase = materialize(
        drop_null_tenants(bundles.as_frame(spark, organizations)).distinct()
    )
    report_folders = bundles.withdraw_bundles(orgs_to_erase, reports_dir)

    # Commit all tables atomically, or a link could lose the parent row that marks it for deletion.
    conditions = _collect_erasure_keys(store, orgs_to_erase)
    scan_tasks = (
        partial(_find_affected_files, store[name], keys)
        for name, keys in conditions.items()
    )
    rewrite_tasks = [
        partial(
            store.rewrite,
            store.tables[name],
            files,
            partial(_drop_erased_rows, conditions[name]),
        )
        for name, files in zip(conditions, run_concurrently(spark, *scan_tasks))
        if files
    ]
    if rewrite_tasks:
        with store.transaction():
            run_concurrently(spark, *rewrite_tasks)

    retained_run_paths = kept_paths(orgs_to_erase, totals_dir) if totals_dir else []
    obsolete_paths = pa.table(
        {
            "path": pa.array(
                store.unused_parts(pending=True) + retained_run_paths, pa.string()
            )
        }
    )
    staging_folders = list_subfolders(spark, reports_dir).filter(
        F.col("folder").startswith(STAGING_PREFIX)
    )
    path = F.concat(F.lit(f"{Folder(spark, reports_dir).uri}/"), "folder")
    return spark.createDataFrame(obsolete_paths).union(
        report_folders.select("folder").union(staging_folders).select(path)
    )


def count_stored_items(
    spark: SparkSession, snapshot_dir: str, reports_dir: str
) -> DataFrame:
    """Eagerly count each table's rows and the ``report_files``, returning ``item`` and ``n``."""
    snapshot = read_tables(spark, snapshot_dir)
    items = {name: snapshot[name] for name in REPORT_SOURCES}
    items["report_files"] = list_csv_files(
        bundles.tenant_folders(spark, reports_dir), reports_dir
    )
    counts = [df.agg(F.lit(name), F.count("*")) for name, df in items.items()]
    return materialize(reduce(DataFrame.union, counts).toDF("item", "n"))


def tenant_erasure(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    organizations: Sequence[int] | DataFrame | None = None,
) -> DataFrame:
    """Write a snapshot and all bundles, erase the offboarded tenants, and return audit counts.

    The job runs in a new subdirectory of ``output_dir``, where it also physically deletes the
    erased data. Returns row and file counts before and after erasure, as read back from storage.
    """
    tables = read_tables(spark, source_dir)
    scratch_folder = ScratchFolder(spark, "erasure", output_dir)
    target_dirs = snapshot_dir, reports_dir = (
        f"{scratch_folder.uri}/snapshot",
        f"{scratch_folder.uri}/reports",
    )
    bundles.attempt_run(
        take_snapshot(tables, snapshot_dir), reports_dir, bundles.new_run_id()
    )
    counts_before = count_stored_items(spark, *target_dirs).toDF("item", "n_before")
    orgs_to_erase = (
        find_inactive_organizations(tables) if organizations is None else organizations
    )
    scratch_folder.remove_paths(erase_tenants(spark, *target_dirs, orgs_to_erase))
    counts_after = count_stored_items(spark, *target_dirs).toDF("item", "n_after")
    joined_counts = counts_before.join(counts_after, "item")
    return joined_counts.selectExpr(
        "item", "n_before", "n_before - n_after AS n_erased", "n_after"
    )


def _collect_erasure_keys(
    store: TableStore, orgs_to_erase: DataFrame
) -> dict[str, list[DataFrame]]:
    """Map each table to DataFrames of delete keys. A row is erased if it matches any of them."""
    filter_by_tenant = build_key_filter(orgs_to_erase, [ORG], growing=ORG)
    filter_ids = materialize(
        filter_by_tenant(store["filters"]).selectExpr("id AS filter_id")
    )
    response_ids = materialize(
        filter_by_tenant(store["responses"]).selectExpr("id AS response_id")
    )
    source_keys = response_ids.toDF("source_id").withColumn(
        "source_type", F.lit(RESPONSE_SOURCE)
    )
    keys_by_table = dict.fromkeys(TENANT_SCOPED_TABLES, [orgs_to_erase]) | {
        "filterships": [filter_ids, source_keys]
    }
    return keys_by_table | (
        {COUNTED_LINKS: [filter_ids, response_ids]}
        if COUNTED_LINKS in store.tables
        else {}
    )


def _find_affected_files(rows: DataFrame, conditions: list[DataFrame]) -> list[str]:
    """List the files with rows to erase, reading only the key columns and their matching pages."""
    rows_with_file = rows.select("*", F.col("_metadata.file_path").alias("file"))
    matches = [
        build_key_filter(keys, keys.columns, keys.columns[0])(rows_with_file)
        for keys in conditions
    ]
    return [
        file
        for (file,) in reduce(DataFrame.union, matches)
        .select("file")
        .distinct()
        .collect()
    ]


def _drop_erased_rows(conditions: list[DataFrame], rows: DataFrame) -> DataFrame:
    for keys in conditions:
        rows = without_keys(rows, keys, keys.columns, growing=keys.columns[0])
    return rows
