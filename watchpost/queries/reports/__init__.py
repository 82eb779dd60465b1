"""The 25 standard reports, in report library order."""

from pyspark.sql import DataFrame, SparkSession

from watchpost.operators.reports import access, data_loss, employees, overview
from watchpost.queries.inputs import Inputs

AUDITED_EMPLOYEE = "EMP1000000"


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics over the events of roster employees."""
    data = Inputs(spark, data_dir)
    return overview.executive_summary(data.events, data.employees)


def risk_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of employees across risk levels."""
    return overview.risk_level_distribution(Inputs(spark, data_dir).risk)


def daily_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active users and risk for the latest 30 days that have events."""
    return overview.daily_risk_trend(Inputs(spark, data_dir).events)


def top_risk_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 employees by final risk score."""
    return employees.top_risk_employees(Inputs(spark, data_dir).risk)


def anomalous_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster employees flagged by the anomaly model."""
    return employees.anomalous_employees(Inputs(spark, data_dir).risk)


def department_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 employees whose risk is furthest above their department's mean."""
    return employees.department_deviation(Inputs(spark, data_dir).risk)


def departing_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who are departing or on leave and have a risk score above 30."""
    return employees.departing_high_risk(Inputs(spark, data_dir).risk)


def after_hours_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of after-hours access per department."""
    return access.after_hours_by_department(Inputs(spark, data_dir).events)


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity and risk by hour of day and day of week."""
    return access.hourly_heatmap(Inputs(spark, data_dir).events)


def suspicious_location_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent employee-location pairs for foreign, proxy or unknown access."""
    data = Inputs(spark, data_dir)
    return access.suspicious_location_access(data.events, data.employees)


def weekend_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with more than five weekend events, along with their transfer volume."""
    data = Inputs(spark, data_dir)
    return access.weekend_activity(data.events, data.employees)


def top_downloaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 employees by transfer volume."""
    data = Inputs(spark, data_dir)
    return data_loss.top_downloaders(data.logs, data.employees)


def large_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return individual events that transferred more than 100 MB."""
    data = Inputs(spark, data_dir)
    return data_loss.large_downloads(data.events, data.employees)


def share_copy_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which an employee had at least three share or copy events."""
    data = Inputs(spark, data_dir)
    return data_loss.share_copy_cascades(data.events, data.employees)


def highly_confidential_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-risk transfers or deletions of highly confidential data."""
    data = Inputs(spark, data_dir)
    return data_loss.highly_confidential_access(
        data.events, data.employees, data.scoring.scores
    )


def cross_department_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report access to resources that are unusual for the employee's department."""
    data = Inputs(spark, data_dir)
    return access.cross_department_access(data.events, data.employees)


def repeated_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with at least three failed access attempts."""
    data = Inputs(spark, data_dir)
    return access.repeated_failures(data.logs, data.employees)


def brute_force_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which an account had at least three failed access attempts."""
    return access.brute_force_days(Inputs(spark, data_dir).logs)


def department_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by mean event risk."""
    return overview.department_leaderboard(Inputs(spark, data_dir).events)


def monthly_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk, volume, active employees and failures by month."""
    return overview.monthly_escalation(Inputs(spark, data_dir).events)


def week_over_week_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly mean risk and its week-over-week change."""
    return overview.week_over_week_risk(Inputs(spark, data_dir).events)


def audit_trail(
    spark: SparkSession, data_dir: str, employee_id: str = AUDITED_EMPLOYEE
) -> DataFrame:
    """Return the complete event history of one employee under investigation."""
    scoring = Inputs(spark, data_dir).scoring
    return employees.audit_trail(scoring.events, scoring.scores, employee_id)


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Critical and High risk employees with their department averages."""
    return employees.peer_outliers(Inputs(spark, data_dir).risk)


def after_hours_exfiltration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large after-hours transfers of confidential data."""
    data = Inputs(spark, data_dir)
    return data_loss.after_hours_exfiltration(data.events, data.employees)


def delete_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deletions per employee as an indicator of data destruction."""
    data = Inputs(spark, data_dir)
    return data_loss.delete_activity(data.events, data.employees)
