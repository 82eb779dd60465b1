"""Job that builds all 25 standard reports from one scoring run."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from watchpost.operators.reports import access, data_loss, overview
from watchpost.operators.reports import employees as people
from watchpost.plans.outputs import write_datasets
from watchpost.plans.report_inputs import SHARED_TABLES, AnyScoring, ReportInputs
from watchpost.sources.publishing import publishing
from watchpost.sources.schemas import INT, LONG, STRING, schema
from watchpost.sources.tables import create_local_df

_INDEX_SCHEMA = schema(report_no=INT, report_name=STRING, row_count=LONG)


def register_views(scoring: AnyScoring, employees: DataFrame) -> None:
    """Expose ``employees``, ``access_logs_enriched`` and ``employee_risk_scores`` to SQL."""
    employees.createOrReplaceTempView("employees")
    scoring.enriched.createOrReplaceTempView("access_logs_enriched")
    scoring.risk_table(employees).createOrReplaceTempView("employee_risk_scores")


def get_report_builders(
    inputs: ReportInputs, audited_employee: str
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each report, keyed by name and ordered by report number."""
    employees = inputs.employees
    scores = inputs.scores
    risk = inputs.risk
    events = inputs.events
    monthly = inputs.monthly
    hourly = inputs.hourly
    notable = inputs.notable
    builders = [
        partial(overview.executive_summary, monthly, employees),
        partial(overview.risk_level_distribution, risk),
        partial(overview.daily_risk_trend, monthly),
        partial(people.top_risk_employees, risk),
        partial(people.anomalous_employees, risk),
        partial(people.department_deviation, risk),
        partial(people.departing_high_risk, risk),
        partial(access.after_hours_by_department, monthly),
        partial(access.hourly_heatmap, hourly),
        partial(access.suspicious_location_access, notable, employees),
        partial(access.weekend_activity, events, employees),
        partial(data_loss.top_downloaders, events, employees),
        partial(data_loss.large_downloads, notable, employees),
        partial(data_loss.share_copy_cascades, events, employees),
        partial(data_loss.highly_confidential_access, notable, employees, scores),
        partial(access.cross_department_access, events, employees),
        partial(access.repeated_failures, notable, employees),
        partial(access.brute_force_days, notable),
        partial(overview.department_leaderboard, monthly),
        partial(overview.monthly_escalation, monthly),
        partial(overview.week_over_week_risk, hourly),
        partial(people.audit_trail, events, scores, audited_employee),
        partial(people.peer_outliers, risk),
        partial(data_loss.after_hours_exfiltration, notable, employees),
        partial(data_loss.delete_activity, notable, employees),
    ]
    return {builder.func.__name__: builder for builder in builders}


def run_report_library(
    scoring: AnyScoring, employees: DataFrame, output_dir: str, audited_employee: str
) -> DataFrame:
    """Publish each report under its name, and return the report numbers, names and row counts.

    The scored tables remain registered as temp views for ad hoc SQL. A rerun replaces every report.
    """
    spark = employees.sparkSession
    inputs = ReportInputs.of(scoring, employees, stored=SHARED_TABLES)
    register_views(scoring, employees)
    with publishing(spark, output_dir) as run_dir:
        results = write_datasets(
            spark, get_report_builders(inputs, audited_employee), run_dir
        )
    index_rows = [
        (number, name, results[name].row_count)
        for number, name in enumerate(results, 1)
    ]
    return create_local_df(spark, index_rows, _INDEX_SCHEMA)
