"""Scoring job that reads the roster and log files and publishes the risk tables."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from watchpost.functions.numeric import exact_sum, nan_to_null
from watchpost.functions.sql import literal
from watchpost.operators import risk
from watchpost.plans.outputs import run_concurrently, write_datasets
from watchpost.plans.scoring import Scoring
from watchpost.policy import DEFAULT_POLICY, RiskPolicy
from watchpost.sources import csv_files, schemas
from watchpost.sources.publishing import publishing
from watchpost.sources.scratch import materialize

# Output name -> (SQL expression for the event count per row, download volume column).
_CONTROL_TOTALS = {
    "employee_risk_scores": ("total_events", "total_download_mb"),
    "access_logs_enriched": ("1", "download_size_mb"),
    "monthly_trend": ("total_events", "total_downloads"),
    "department_summary": ("total_events", "total_downloads"),
}


class RunSummary(NamedTuple):
    """Summary tables of a scoring run. Each is also written to the ``summary`` directory."""

    outputs: DataFrame
    risk_level_counts: DataFrame
    riskiest_employees: DataFrame


def export_inputs(employees: DataFrame, logs: DataFrame, input_dir: str) -> None:
    """Write the roster and log unchanged as the job's CSV input, gzipping a large log's part files."""
    compress = csv_files.should_compress(logs)
    run_concurrently(
        logs.sparkSession,
        partial(csv_files.write_csv, logs, input_dir, "access_logs", compress=compress),
        partial(csv_files.write_csv, employees, input_dir, "employees"),
    )


def load_inputs(
    spark: SparkSession, input_dir: str, multiline: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Load and materialize the roster and log, so each CSV is fully parsed exactly once."""
    employees, logs = run_concurrently(
        spark,
        partial(materialize, csv_files.read_employees(spark, input_dir), "employees"),
        partial(
            materialize, csv_files.read_access_logs(spark, input_dir, multiline), "logs"
        ),
    )
    return employees, logs


def write_risk_scores(
    risk_table: DataFrame, folder: str, all_columns: bool = False
) -> None:
    """Write the risk table as CSV: the 19 columns that the dashboard reads, or all 30."""
    output_schema = (
        schemas.RISK_SCORES if all_columns else schemas.PUBLISHED_RISK_SCORES
    )
    csv_files.write_csv(
        risk_table.selectExpr(*output_schema.names), folder, "employee_risk_scores"
    )


def write_enriched_logs(
    enriched: DataFrame, folder: str, compress: bool = False
) -> None:
    """Write the events enriched with employee-level scores as CSV."""
    output_df = enriched.selectExpr(*schemas.ENRICHED_EVENTS.names)
    csv_files.write_csv(output_df, folder, "access_logs_enriched", compress=compress)


def write_summaries(events: DataFrame, folder: str) -> None:
    """Write the monthly trend and department summary as CSV, using a single scan of the events."""
    totals = materialize(risk.summary_totals(events), "summary-totals")
    csv_files.write_csv(risk.monthly_trend(totals), folder, "monthly_trend")
    csv_files.write_csv(risk.department_summary(totals), folder, "department_summary")


def publish_scores(scoring: Scoring, employees: DataFrame, output_dir: str) -> None:
    """Publish the four scored tables, together with the roster that they were scored against."""
    with publishing(employees.sparkSession, output_dir) as run_dir:
        write_scored_tables(scoring, employees, run_dir)


def write_scored_tables(scoring: Scoring, employees: DataFrame, folder: str) -> None:
    """Write the five ``publish_scores`` tables to a run directory.

    Only the risk scores and the enriched log wait for the model fit. The part files of a large
    enriched log are gzipped.
    """
    compress = csv_files.should_compress(scoring.events)

    def fit_and_write() -> None:
        run_concurrently(
            employees.sparkSession,
            partial(write_risk_scores, scoring.risk_table(employees), folder),
            partial(write_enriched_logs, scoring.enriched, folder, compress),
        )

    run_concurrently(
        employees.sparkSession,
        fit_and_write,
        partial(write_summaries, scoring.events, folder),
        partial(csv_files.write_csv, employees, folder, "employees"),
    )


def control_totals(spark: SparkSession, published_dir: str) -> DataFrame:
    """Compute each scored table's row count, event count and volume from the written files."""
    tables = csv_files.read_published(spark, published_dir)

    def compute_totals(name: str) -> DataFrame:
        event_count_expr, volume_col = _CONTROL_TOTALS[name]
        return tables[name].selectExpr(
            f"{literal(name)} AS output_name",
            "count(*) AS row_count",
            f"coalesce(sum({event_count_expr}), 0) AS events",
            f"coalesce({exact_sum(nan_to_null(volume_col))}, 0D) AS total_mb",
        )

    return reduce(DataFrame.union, map(compute_totals, _CONTROL_TOTALS))


def run_risk_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    policy: RiskPolicy = DEFAULT_POLICY,
    multiline: bool = True,
) -> RunSummary:
    """Score ``employees.csv`` and ``access_logs.csv``, and publish the results.

    A malformed input file fails the run. A rerun replaces all outputs at once, and until it has
    finished the earlier ones stay in force.
    """
    employees, logs = load_inputs(spark, input_dir, multiline)
    scoring = Scoring(logs, policy)
    with publishing(spark, output_dir) as run_dir:
        write_scored_tables(scoring, employees, run_dir)
        risk_table = scoring.risk_table(employees)
        summary_builders = {
            "outputs": partial(control_totals, spark, run_dir),
            "risk_level_counts": partial(risk.risk_level_counts, risk_table),
            "riskiest_employees": partial(risk.riskiest_employees, risk_table),
        }
        results = write_datasets(spark, summary_builders, f"{run_dir}/summary")
    return RunSummary(**{name: result.rows for name, result in results.items()})
