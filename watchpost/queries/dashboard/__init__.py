"""Dashboard measures and datasets."""

from pyspark.sql import DataFrame, SparkSession

from watchpost.functions.measures import MEASURES
from watchpost.operators import dashboard, measures
from watchpost.operators.measures import DashboardTables
from watchpost.operators.slicers import evaluate_measures_by_slicer, iter_saved_slicers
from watchpost.queries.inputs import Inputs


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values for the four KPI cards."""
    data = Inputs(spark, data_dir)
    return measures.kpi_cards(DashboardTables(data.employees, data.events))


def event_measures_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all event measures overall, by department, by month and by both."""
    data = Inputs(spark, data_dir)
    return measures.event_measures_by_grain(
        DashboardTables(data.employees, data.events)
    )


def workforce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute roster, risk and event measures by department and employment status."""
    data = Inputs(spark, data_dir)
    return measures.compute_workforce_measures(DashboardTables(data.risk, data.events))


def measures_by_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 17 measures over roster employees and their events, grouped by risk level."""
    data = Inputs(spark, data_dir)
    tables = DashboardTables(data.risk, data.events)
    return measures.evaluate_measures(tables, list(MEASURES), by=["risk_level"])


def sliced_event_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event measures for each saved slicer state that has no risk level filter."""
    data = Inputs(spark, data_dir)
    slicer_states = data.table("slicer_states").filter(
        "risk_levels IS NULL OR size(risk_levels) = 0"
    )
    measure_names = (
        "total_employees",
        "total_access_events",
        "high_risk_events",
        "avg_risk_score",
        "after_hours_rate",
        "total_downloads_mb",
    )
    tables = DashboardTables(data.employees, data.events)
    return evaluate_measures_by_slicer(
        tables, iter_saved_slicers(slicer_states), measure_names
    )


def sliced_risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk and event measures for every saved slicer state."""
    data = Inputs(spark, data_dir)
    measure_names = (
        "total_employees",
        "critical_employees",
        "high_risk_employees",
        "anomalies_detected",
        "total_access_events",
        "high_risk_events",
    )
    tables = DashboardTables(data.risk, data.events)
    return evaluate_measures_by_slicer(
        tables, iter_saved_slicers(data.table("slicer_states")), measure_names
    )


def location_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and percentage per access location."""
    return dashboard.location_breakdown(Inputs(spark, data_dir).logs)


def action_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and percentage per action type."""
    return dashboard.action_distribution(Inputs(spark, data_dir).logs)


def sensitivity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per sensitivity level, with cumulative percentages in order of severity."""
    return dashboard.sensitivity_breakdown(Inputs(spark, data_dir).logs)


def team_risk_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk level and score colours for each manager's direct reports."""
    return dashboard.assign_team_risk_colors(Inputs(spark, data_dir).risk)


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with an active alert, along with the alert reason."""
    return dashboard.active_alerts(Inputs(spark, data_dir).risk)


def investigation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Critical and High risk employees, sorted by score descending."""
    return dashboard.investigation_list(Inputs(spark, data_dir).risk)


def download_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 employee-location pairs by download volume."""
    data = Inputs(spark, data_dir)
    return dashboard.download_ranking(data.logs, data.employees)


def suspicious_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a rule score of at least 70."""
    return dashboard.suspicious_records(Inputs(spark, data_dir).events)


def after_hours_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's after-hours access rate."""
    data = Inputs(spark, data_dir)
    return dashboard.after_hours_pattern(data.logs, data.employees)
