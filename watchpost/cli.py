"""The command line: the batch jobs, single queries, ad hoc SQL and the streaming monitors."""

import argparse
import dataclasses
import inspect
import logging
import time
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchpost.operators.slicers import Slicer
from watchpost.plans.dashboard_refresh import refresh_dashboard
from watchpost.plans.findings_report import run_findings_report
from watchpost.plans.published import PublishedScoring
from watchpost.plans.published_reports import run_published_reports
from watchpost.plans.report_inputs import AnyScoring
from watchpost.plans.report_library import register_views, run_report_library
from watchpost.plans.scoring_run import run_risk_scoring
from watchpost.plans.sql_script import run_sql_script
from watchpost.queries.catalog import QUERIES
from watchpost.queries.inputs import Inputs
from watchpost.session import build_session
from watchpost.sources.csv_files import write_csv
from watchpost.sources.publishing import get_current_output_paths
from watchpost.sources.store import Store
from watchpost.sources.tables import create_default_catalog
from watchpost.streaming.aggregates import (
    HourlyDepartmentRisk,
    LiveProfiles,
    LiveSessions,
)
from watchpost.streaming.events import ExfiltrationAlerts, ScoredLog, WatchlistActivity
from watchpost.streaming.failures import BreachAlerts, BruteForceAlerts
from watchpost.streaming.volumes import MonthlyVolumeAlerts

MONITORS = {
    "scored-log": ScoredLog,
    "profiles": LiveProfiles,
    "hourly-risk": HourlyDepartmentRisk,
    "sessions": LiveSessions,
    "brute-force": BruteForceAlerts,
    "breach": BreachAlerts,
    "exfiltration": ExfiltrationAlerts,
    "monthly-volume": MonthlyVolumeAlerts,
    "watchlist": WatchlistActivity,
}

MAX_DISPLAY_ROWS = 50


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _load_scoring_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[AnyScoring, DataFrame]:
    """The scoring and the roster that a command is to work on."""
    if args.published:
        published = PublishedScoring(spark, args.data_dir)
        return published, published.employees
    data = Inputs(spark, args.data_dir)
    return data.scoring, data.employees


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score employees.csv and access_logs.csv, and publish the risk tables as CSV."""
    for table in run_risk_scoring(
        spark, args.input_dir, args.output_dir, multiline=args.multiline
    ):
        _write_or_show(table)


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the 25 standard reports."""
    _write_or_show(
        run_report_library(
            *_load_scoring_inputs(spark, args), args.output_dir, args.employee
        )
    )


def _findings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the tables of the period's findings report."""
    _write_or_show(
        run_findings_report(*_load_scoring_inputs(spark, args), args.output_dir)
    )


def _review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all reports and findings, or only some, from the published risk tables."""
    folders = (args.published_dir, args.output_dir)
    _write_or_show(run_published_reports(spark, *folders, args.employee, args.only))


def _script(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a file of SQL statements on the published risk tables, and keep every result."""
    for result in run_sql_script(
        spark, args.script_file, args.published_dir, args.output_dir
    ):
        _write_or_show(result)


def _catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give a data folder the standard resource catalog."""
    write_csv(
        create_default_catalog(spark).coalesce(1), args.data_dir, "resource_catalog"
    )


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List what a monitor or an incremental job no longer needs of its state folder."""
    for path in Store(spark, args.state_dir).unused_paths():
        print(path)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the dashboard's datasets from the published risk tables."""
    slicer = Slicer(
        args.date_from, args.date_to, args.department, args.level, args.name
    )
    _write_or_show(
        refresh_dashboard(spark, args.published_dir, args.output_dir, slicer)
    )


def _outputs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show where the outputs that a job last published lie."""
    for name, path in get_current_output_paths(spark, args.output_dir).items():
        print(f"{name:32}{path}")


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a statement over employees, access_logs_enriched and employee_risk_scores."""
    register_views(*_load_scoring_inputs(spark, args))
    _write_or_show(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the queries that the list command names."""
    query = QUERIES[args.name]
    if args.folder and "folder" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} writes nothing, so it takes no --folder")
    options = {"folder": args.folder} if args.folder else {}
    _write_or_show(query(spark, args.data_dir, **options), args.output)


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow a feed folder with a streaming job, resuming where it last stopped."""
    data = Inputs(spark, args.data_dir)
    kind = MONITORS[args.job]
    needed = {field.name for field in dataclasses.fields(kind)} & {
        "employees",
        "catalog",
    }
    monitor = kind(
        spark, args.state_dir, **{name: getattr(data, name) for name in needed}
    )
    if isinstance(monitor, WatchlistActivity) and not monitor.has_scores:
        monitor.publish_scores(data.risk)
    if args.every:
        _run_until_interrupted(
            monitor.start(args.feed_dir, args.files, processingTime=args.every)
        )
    else:
        _write_or_show(monitor.catch_up(args.feed_dir, args.files))


def _run_until_interrupted(stream: StreamingQuery) -> None:
    """Wait in Python, because PySpark cannot handle Ctrl-C while a call to the JVM is blocked."""
    try:
        while stream.isActive:
            time.sleep(1)
        stream.awaitTermination()
    except KeyboardInterrupt:
        stream.stop()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "watchpost", description="Risk analytics for access logs."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name and describe every query.")

    def command(run, *folders: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for folder in folders:
            sub.add_argument(folder)
        return sub

    command(_score, "input_dir", "output_dir").add_argument(
        "--single-line",
        dest="multiline",
        action="store_false",
        help="no field of the log holds a line break, so files need not be searched for one",
    )
    reports = command(_reports, "data_dir", "output_dir")
    review = command(_review, "published_dir", "output_dir")
    review.add_argument(
        "--only", action="append", default=[], help="a report; may be repeated"
    )
    for sub in (reports, review):
        sub.add_argument("--employee", required=True, help="whose audit trail to write")
    findings = command(_findings, "data_dir", "output_dir")
    command(_script, "script_file", "published_dir", "output_dir")

    dashboard = command(_dashboard, "published_dir", "output_dir")
    dashboard.add_argument("--date-from", type=date.fromisoformat)
    dashboard.add_argument("--date-to", type=date.fromisoformat)
    dashboard.add_argument("--department", action="append", help="may be repeated")
    dashboard.add_argument(
        "--level", action="append", help="a risk level; may be repeated"
    )
    dashboard.add_argument("--name", help="text that the employee's name contains")

    command(_outputs, "output_dir")
    command(_unused, "state_dir")
    command(_catalog, "data_dir")
    sql = command(_sql, "data_dir", "statement")
    for sub in (reports, findings, sql):
        sub.add_argument(
            "--published",
            action="store_true",
            help="data_dir holds a published scoring to reuse",
        )
    query = command(_query, "data_dir")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--folder", help="where a job keeps its outputs and state between runs"
    )
    for sub in (sql, query):
        sub.add_argument("--output", help="write all rows to this new Parquet folder")

    monitor = command(_monitor, "data_dir", "feed_dir", "state_dir")
    monitor.add_argument("job", choices=MONITORS)
    monitor.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    monitor.add_argument(
        "--files", type=int, help="the most feed files in one micro-batch"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query)}")
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("watchpost").setLevel(logging.INFO)
        args.run(SparkSession.getActiveSession() or build_session(), args)
