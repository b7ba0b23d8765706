"""The command line: ``python -m tallyhouse COMMAND``, or this file under ``spark-submit``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse import catalog
from tallyhouse.operators.edits import edited_tables
from tallyhouse.plans import bundles, dispatch
from tallyhouse.plans.audit import audit_bundles
from tallyhouse.plans.erasure import erase_tenants
from tallyhouse.plans.maintenance import take_snapshot
from tallyhouse.plans.report_files import SEGMENT_REPORT
from tallyhouse.plans.volumes import write_volumes
from tallyhouse.plans.waves import KeptTotals
from tallyhouse.scratch import materialize
from tallyhouse.session import create_session
from tallyhouse.sources.database import read_database
from tallyhouse.sources.files import read_change_logs, read_tables
from tallyhouse.sources.tables import SurveyTables
from tallyhouse.streaming.runner import Pace


def weekly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every tenant's five report files. Repeat a --run-id to finish a run that stopped."""
    if args.totals:
        kept = KeptTotals(spark, args.totals, args.run_id)
        if not kept.exist():
            kept.compute(_open_consistent_source(spark, args), args.wave_responses)
        bundles.attempt_kept_run(kept, args.output)
    else:
        tables = _open_consistent_source(spark, args)
        bundles.attempt_run(
            tables, args.output, args.run_id, wave_responses=args.wave_responses
        )


def reissue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a past run's files to a new folder. The source is the --totals of that weekly run."""
    kept = KeptTotals(spark, args.source, args.run_id)
    bundles.reissue_bundles(kept, args.output, args.organizations)


def tenant(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one tenant's five report files straight into the output folder."""
    tables = _open_consistent_source(spark, args)
    bundles.write_reports(tables, args.output, args.organizations, subfolders=False)


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write only the segment report, for some tenants or all."""
    tables = _open_consistent_source(spark, args)
    if args.volume_records is None:
        bundles.write_reports(tables, args.output, args.organizations, [SEGMENT_REPORT])
    else:
        write_volumes(tables, args.output, args.organizations, args.volume_records)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the report files of the tenants that new files of the change logs touch."""
    bundles.refresh_bundles(spark, args.source, args.output, args.run_id)


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check report files against the source, write a verdict on each, and fail if any is wrong."""
    tables = read_tables(spark, args.source)
    if args.with_changes:
        tables = edited_tables(tables, read_change_logs(spark, args.source, {}))
    verdicts = materialize(audit_bundles(tables, args.reports))
    verdicts.write.parquet(args.output)
    if args.send_list:
        dispatch.send_list(verdicts, args.reports).write.json(args.send_list)
    if (
        faults := dispatch.faults(verdicts, args.reports)
        .groupBy("status")
        .count()
        .collect()
    ):
        raise SystemExit(
            ", ".join(f"{count} {status}" for status, count in sorted(faults))
        )


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the bundles that differ from the source. Changes that a refresh took in are kept."""
    tables = bundles.refreshed_tables(spark, args.source, args.output)
    dispatch.repair_bundles(tables, args.output, args.run_id)


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take tenants out of a snapshot, withdraw their bundles, and list the paths to delete."""
    paths = erase_tenants(
        spark, args.source, args.reports, args.organizations, args.totals
    )
    paths.write.text(args.output)


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the source tables into a folder that reports and queries can take as their source."""
    take_snapshot(_source(spark, args), args.output, args.buckets)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the result of a report, analysis or model to a new folder."""
    result = catalog.QUERIES[args.name](spark, args.source)
    result.write.format(args.format).save(args.output)


def maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a batch job that keeps stored tables in the output folder."""
    catalog.TABLE_JOBS[args.name](spark, args.source, args.output)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job that keeps stored tables in the output folder."""
    pace = Pace(args.files_per_batch, args.every)
    catalog.STREAMING_JOBS[args.name](spark, args.source, args.output, pace)


def _is_jdbc_source(args: argparse.Namespace) -> bool:
    return args.source.startswith("jdbc:")


def _source(spark: SparkSession, args: argparse.Namespace) -> SurveyTables:
    if _is_jdbc_source(args):
        options = (
            json.loads(args.jdbc_options.read_text()) if args.jdbc_options else None
        )
        return read_database(
            spark, args.source, args.organizations, args.connections, options
        )
    return read_tables(spark, args.source).for_organizations(args.organizations)


def _open_consistent_source(
    spark: SparkSession, args: argparse.Namespace
) -> SurveyTables:
    """A live database is read once, into a snapshot, so that the five files agree."""
    if _is_jdbc_source(args):
        return take_snapshot(_source(spark, args))
    return read_tables(spark, args.source)


def build_parser() -> argparse.ArgumentParser:
    shared = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    folders, database, tenants, run, sent, kept = shared
    folders.add_argument(
        "--source", required=True, help="folder of tables, or a snapshot"
    )
    folders.add_argument("--output", required=True, help="folder to write to")
    jdbc = database.add_argument_group("if the source is a jdbc: URL instead")
    jdbc.add_argument("--connections", type=int, default=8, help="per table")
    jdbc.add_argument("--jdbc-options", type=Path, help="JSON file with the login")
    tenants.add_argument(
        "--organizations", type=int, nargs="+", metavar="ID", help="default: all"
    )
    run.add_argument(
        "--run-id", default=bundles.new_run_id(), help="goes on the receipts"
    )
    sent.add_argument(
        "--reports", required=True, help="folder that holds the tenants' bundles"
    )
    kept.add_argument("--totals", help="folder in which weekly runs keep their totals")

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Staff-survey reports."
    )
    parser.set_defaults(organizations=None)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *shared: argparse.ArgumentParser, jobs: dict | None = None
    ):
        options = commands.add_parser(
            action.__name__,
            parents=[folders, *shared],
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        options.set_defaults(run=action)
        if jobs:
            options.add_argument(
                "name", choices=jobs, metavar="NAME", help="one of those below"
            )
            options.epilog = "\n".join(
                f"{name}\n    {job.__doc__.splitlines()[0]}"
                for name, job in jobs.items()
            )
        return options

    command(weekly, database, run, kept).add_argument(
        "--wave-responses",
        type=int,
        default=bundles.WAVE_RESPONSES,
        help="publish after each group of tenants with about this many responses",
    )
    command(reissue, tenants).add_argument(
        "--run-id", required=True, help="of the past run"
    )
    command(tenant, database).add_argument(
        "--organization",
        dest="organizations",
        type=int,
        nargs=1,
        metavar="ID",
        required=True,
    )
    command(deliver, database, tenants).add_argument(
        "--volume-records",
        type=int,
        help="cut each report into volumes, in a new folder",
    )
    command(refresh, run)
    command(repair, run)
    auditing = command(audit, sent)
    auditing.add_argument(
        "--send-list", help="new folder for a decision on each bundle, as JSON"
    )
    auditing.add_argument(
        "--with-changes",
        action="store_true",
        help="expect the change logs to be taken in",
    )
    command(erase, sent, kept).add_argument(
        "--organizations", type=int, nargs="+", metavar="ID", required=True
    )
    command(snapshot, database, tenants).add_argument(
        "--buckets",
        type=int,
        help="lay responses and tags out for joins without a shuffle",
    )
    command(query, jobs=catalog.QUERIES).add_argument(
        "--format", choices=["parquet", "orc", "json"], default="parquet"
    )
    command(maintain, jobs=catalog.TABLE_JOBS)
    streaming = command(stream, jobs=catalog.STREAMING_JOBS)
    streaming.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)
    streaming.add_argument(
        "--every", help="keep running, with a batch every e.g. '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(create_session(), args)


if __name__ == "__main__":
    main()
