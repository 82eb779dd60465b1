"""End-to-end jobs."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from watchpost.plans.dashboard_refresh import (
    PAGES,
    refresh_dashboard,
    refresh_saved_views,
)
from watchpost.plans.findings_report import run_findings_report
from watchpost.plans.published_reports import run_published_reports
from watchpost.plans.report_library import run_report_library
from watchpost.plans.rescoring import RescoringInputs, StoredTables, run_rescoring_cycle
from watchpost.plans.scoring_run import export_inputs, run_risk_scoring
from watchpost.plans.sql_script import to_json_records, run_sql_script
from watchpost.plans.stored_log import initialize_log
from watchpost.plans.stored_roster import initialize_roster
from watchpost.queries.inputs import Inputs
from watchpost.queries.reports import AUDITED_EMPLOYEE
from watchpost.sources.publishing import get_current_output_paths
from watchpost.sources.scratch import new_scratch_path
from watchpost.sources.store import Store


def risk_scoring_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the roster and log from CSV files and return metrics for the four published tables."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "scoring-run")
    input_dir = new_scratch_path(spark, "scoring-input")
    export_inputs(data.employees, data.logs, input_dir)
    return run_risk_scoring(spark, input_dir, folder).outputs


def report_library_run(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    audited_employee: str = AUDITED_EMPLOYEE,
) -> DataFrame:
    """Write all 25 reports from a single scoring run and return their row counts."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "reports")
    return run_report_library(data.scoring, data.employees, folder, audited_employee)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the scores, rebuild the dashboard datasets from them, and return row counts."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "dashboard")
    return refresh_dashboard(spark, data.publish(), folder)


def findings_report_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the sections of the findings report and return its summary metrics."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "findings")
    return run_findings_report(data.scoring, data.employees, folder)


def published_scoring_reports(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    audited_employee: str = AUDITED_EMPLOYEE,
) -> DataFrame:
    """Publish the scores, write all reports and findings, and return metrics for each output.

    The reports and findings read only the published tables.
    """
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "published-reports")
    return run_published_reports(spark, data.publish(), folder, audited_employee)


def sql_script_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the scores, run the six queries in ``key_analyses.sql``, and return all rows."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "statements")
    with resources.as_file(
        resources.files("watchpost.plans") / "key_analyses.sql"
    ) as script:
        return to_json_records(
            run_sql_script(spark, f"file:{script}", data.publish(), folder), spark
        )


def dashboard_page_filters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the scores, build each page per saved slicer state, and return dataset metrics."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "saved-views")
    slicers_by_page = dict.fromkeys(PAGES, data.table("slicer_states"))
    return refresh_saved_views(spark, data.publish(), folder, slicers_by_page)


def rescoring_cycle(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the feed and roster exports, rescore, and report employee risk level changes."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "rescoring")
    stores = StoredTables(
        Store(spark, f"{folder}/roster"), Store(spark, f"{folder}/log")
    )
    initialize_roster(stores.roster, data.employees)
    initialize_log(stores.log, data.logs)
    if not get_current_output_paths(spark, f"{folder}/published"):
        data.publish(f"{folder}/published")
    rescoring_inputs = RescoringInputs(
        data.table("roster_lines"), data.feed, data.catalog
    )
    return run_rescoring_cycle(stores, rescoring_inputs, f"{folder}/published")
