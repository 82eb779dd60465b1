"""Job that builds the findings report tables for a reporting period."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from watchpost.operators import findings
from watchpost.operators.reports.employees import anomalous_employees
from watchpost.operators.reports.overview import risk_level_distribution
from watchpost.operators.risk import department_summary
from watchpost.plans.outputs import write_datasets
from watchpost.plans.report_inputs import AnyScoring, ReportInputs
from watchpost.sources.publishing import publishing


def get_section_builders(inputs: ReportInputs) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each report section, keyed by section name."""
    events = inputs.events
    monthly = inputs.monthly
    risk = inputs.risk
    return {
        "headline": partial(findings.period_overview, events, inputs.employees),
        "risk_level_distribution": partial(risk_level_distribution, risk),
        "anomalous_employees": partial(anomalous_employees, risk),
        "employee_dossiers": partial(findings.employee_dossiers, events, risk),
        "risk_concentration": partial(
            findings.risk_concentration, monthly, inputs.scores
        ),
        "department_summary": partial(department_summary, monthly),
        "volume_threshold_breaches": partial(
            findings.volume_threshold_breaches, monthly
        ),
    }


def run_findings_report(
    scoring: AnyScoring, employees: DataFrame, output_dir: str
) -> DataFrame:
    """Publish each section under its name, and return the single row of headline metrics."""
    builders = get_section_builders(
        ReportInputs.of(scoring, employees, stored=("risk", "monthly"))
    )
    with publishing(employees.sparkSession, output_dir) as run_dir:
        return write_datasets(employees.sparkSession, builders, run_dir)[
            "headline"
        ].rows
