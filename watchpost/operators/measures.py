"""Evaluation of dashboard measures at any grain."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from watchpost.functions.calendar import EVENT_MONTH, month_label
from watchpost.functions.measures import (
    ACTIVITY_AGGREGATES,
    EVENT_MEASURES,
    MEASURES,
    build_event_measures,
)
from watchpost.functions.sql import map_lookup, named_columns

KPI_CARDS = (
    "total_employees",
    "total_access_events",
    "high_risk_events",
    "avg_risk_score",
)


@dataclass(frozen=True)
class DashboardTables:
    """Employees and their scored events, related one-to-many by ``employee_id``.

    ``employees`` is the roster. To measure or filter by risk, pass the risk table instead, which
    also contains every roster column.
    """

    employees: DataFrame
    events: DataFrame


def build_measure_columns(
    measure_names: Sequence[str], empty_rate: float | None = 0.0
) -> list[Column]:
    """Return the aggregate columns for the named measures."""
    unknown = [name for name in measure_names if name not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures {unknown}; choose from {list(MEASURES)}")
    measure_exprs = MEASURES | build_event_measures(empty_rate)
    return named_columns(**{name: measure_exprs[name] for name in measure_names})


def aggregate_activity(events: DataFrame, *by: str | Column) -> DataFrame:
    """Aggregate events into the additive totals from which all event measures are derived."""
    return events.groupBy(*by).agg(*named_columns(**ACTIVITY_AGGREGATES))


def evaluate_measures(
    tables: DashboardTables,
    measure_names: Sequence[str],
    by: Sequence[str] = (),
    empty_rate: float | None = 0.0,
) -> DataFrame:
    """Evaluate the named measures per group, or as a single row if ``by`` is empty.

    ``by`` may mix employee and event columns; a name in both tables resolves to the employee
    column. Grouping by an employee column excludes events of unknown employees. Filters do not
    propagate from events to employees, so employee measures cannot be grouped by an event column.
    """
    employees = tables.employees.selectExpr("*", "TRUE AS on_roster")
    event_columns = [name for name in by if name not in tables.employees.columns]
    has_event_measures = any(name in EVENT_MEASURES for name in measure_names)
    has_employee_measures = any(name not in EVENT_MEASURES for name in measure_names)
    measure_cols = build_measure_columns(measure_names, empty_rate)
    if event_columns and has_employee_measures:
        raise ValueError(
            f"employees cannot be counted by the event columns {event_columns}"
        )

    if not has_event_measures:
        base_df = employees
    elif len(event_columns) < len(by):
        totals = aggregate_activity(tables.events, "employee_id", *event_columns)
        base_df = employees.join(
            totals, "employee_id", "inner" if event_columns else "left"
        )
    elif has_employee_measures:
        base_df = employees.unionByName(
            aggregate_activity(tables.events), allowMissingColumns=True
        )
    else:
        base_df = aggregate_activity(tables.events, *by)
    return base_df.groupBy(*by).agg(*measure_cols)


def kpi_cards(tables: DashboardTables) -> DataFrame:
    """Compute the four headline KPIs over the full roster and all events, even unmatched ones."""
    return evaluate_measures(tables, KPI_CARDS)


def compute_workforce_measures(tables: DashboardTables) -> DataFrame:
    """Compute roster, risk and event measures per department and employment status."""
    measure_names = (
        "total_employees",
        "critical_employees",
        "high_risk_employees",
        "anomalies_detected",
        "total_access_events",
        "high_risk_events",
        "high_risk_rate",
    )
    return evaluate_measures(
        tables, measure_names, by=("department", "employment_status")
    )


def event_measures_by_grain(tables: DashboardTables) -> DataFrame:
    """Compute all event measures overall, by roster department, by month and by both, in one scan.

    Events of unknown employees are grouped under a null department.
    """
    grains = {0: "department_month", 1: "department", 2: "month", 3: "all"}
    return (
        aggregate_activity(
            tables.events, "employee_id", *named_columns(month=EVENT_MONTH)
        )
        .join(
            tables.employees.select("employee_id", "department"), "employee_id", "left"
        )
        .cube("department", "month")
        .agg(
            *named_columns(grain=map_lookup("grouping_id()", grains), **EVENT_MEASURES)
        )
        .selectExpr(
            "grain", "department", f"{month_label('month')} AS month", *EVENT_MEASURES
        )
    )
