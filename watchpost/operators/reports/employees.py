"""Reports on employee risk scores, including comparisons with department averages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from watchpost.functions.numeric import exact_mean, exact_ratio
from watchpost.functions.sql import columns, literal, named_columns, is_in
from watchpost.operators.joins import attach, sort_events
from watchpost.operators.roster import IDENTITY_COLUMNS
from watchpost.sources.scratch import materialize_if_large
from watchpost.vocabulary import DEPARTING_STATUSES, ELEVATED_LEVELS


def top_risk_employees(risk: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` employees by final risk score, with the after-hours share as a percentage."""
    return (
        risk.selectExpr(
            *IDENTITY_COLUMNS,
            "role",
            "employment_status",
            "final_risk_score",
            "risk_level",
            "anomaly_score",
            "total_events",
            "round(total_download_mb, 2) AS total_download_mb",
            # Round before scaling: floating-point error could otherwise make an exact half round down.
            "round(round(after_hours_pct, 3) * 100, 1) AS after_hours_pct",
            "foreign_ip_events",
            "is_anomaly",
        )
        .orderBy(desc("final_risk_score"), "employee_id")
        .limit(n)
    )


def anomalous_employees(risk: DataFrame) -> DataFrame:
    """Return roster employees flagged by the anomaly model, highest anomaly score first."""
    return (
        risk.filter("is_anomaly")
        .selectExpr(
            *IDENTITY_COLUMNS,
            "role",
            "anomaly_score",
            "final_risk_score",
            "risk_level",
            "total_download_mb",
            "foreign_ip_events",
            "after_hours_pct",
            "failed_pct",
        )
        .orderBy(desc("anomaly_score"), "employee_id")
    )


def departing_high_risk(
    risk: DataFrame, above: float = 30, statuses: Sequence[str] = DEPARTING_STATUSES
) -> DataFrame:
    """Return departing or on-leave employees whose final risk score is strictly greater than ``above``."""
    return (
        risk.filter(is_in("employment_status", statuses))
        .filter(f"final_risk_score > {literal(above)}")
        .selectExpr(
            *IDENTITY_COLUMNS,
            "employment_status",
            "hire_date",
            "final_risk_score",
            "risk_level",
            "total_download_mb",
            "highly_conf_accesses",
            "share_events",
        )
        .orderBy(desc("final_risk_score"), "employee_id")
    )


def _compute_department_means(risk: DataFrame) -> DataFrame:
    """Average scored employees by department. A window would send a whole department to one task."""
    return risk.groupBy("department").agg(
        *named_columns(
            mean_risk=exact_mean("final_risk_score"),
            mean_download=exact_mean("total_download_mb"),
            mean_after_hours=exact_mean("after_hours_pct"),
        )
    )


def department_deviation(risk: DataFrame, n: int = 30) -> DataFrame:
    """Return the ``n`` employees furthest above their department's mean score, one row per employee."""
    # Only each department's top n can be in the overall top n. Spark applies this limit before the shuffle.
    window_spec = "PARTITION BY department ORDER BY final_risk_score DESC, employee_id"
    return (
        risk.withColumns(columns(place=f"row_number() OVER ({window_spec})"))
        .filter(f"place <= {literal(n)}")
        .join(_compute_department_means(risk), "department")
        .selectExpr(
            *IDENTITY_COLUMNS,
            "final_risk_score AS employee_risk_score",
            "round(mean_risk, 2) AS dept_avg_risk",
            "final_risk_score - mean_risk AS deviation_from_dept_avg",
            "total_download_mb",
            "after_hours_pct",
        )
        .orderBy(desc("deviation_from_dept_avg"), "employee_id")
        .limit(n)
    )


def peer_outliers(
    risk: DataFrame, levels: Sequence[str] = ELEVATED_LEVELS
) -> DataFrame:
    """Compare employees at the given risk levels with the averages of their whole department."""
    risk_ratio = exact_ratio("final_risk_score", "round(mean_risk, 2)")
    department_means = materialize_if_large(
        _compute_department_means(risk), "department-means"
    )
    return (
        attach(risk.filter(is_in("risk_level", levels)), department_means, "department")
        .selectExpr(
            *IDENTITY_COLUMNS,
            "final_risk_score",
            "total_download_mb",
            "after_hours_pct",
            "round(mean_risk, 2) AS dept_avg_risk",
            "round(mean_download, 2) AS dept_avg_download",
            "round(mean_after_hours, 4) AS dept_avg_after_hrs",
            f"round({risk_ratio}, 2) AS risk_vs_dept_ratio",
        )
        .orderBy(desc("risk_vs_dept_ratio"), "employee_id")
    )


def audit_trail(events: DataFrame, scores: DataFrame, employee_id: str) -> DataFrame:
    """Return all events for one account, latest first, with the account's risk level."""
    employee_filter = f"employee_id = {literal(employee_id)}"
    risk_level = scores.filter(employee_filter).select("risk_level").scalar()
    employee_events = events.filter(employee_filter).selectExpr(
        "log_id",
        "timestamp",
        "resource_type",
        "sensitivity_level",
        "action",
        "location",
        "ip_address",
        "device_type",
        "download_size_mb",
        "session_duration_min",
        "access_failed",
        "is_after_hours",
        "is_weekend",
        "rule_score",
    )
    return sort_events(
        employee_events.withColumn("risk_level", risk_level), desc("timestamp")
    )
