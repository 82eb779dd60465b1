"""Executive reports: headline metrics, trends and department comparisons.

Reports that take events also accept a rollup whose grain includes the columns they group by or count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from watchpost.functions.calendar import (
    EVENT_DAY,
    EVENT_MONTH,
    month_label,
    week_label,
    week_start,
)
from watchpost.functions.numeric import exact_mean, exact_ratio, percentage
from watchpost.functions.sql import columns, literal, named_columns, partition_by_clause
from watchpost.operators.totals import roll_up, get_total_exprs

TREND_DAYS = 30


def executive_summary(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate the events of roster employees into a single row of headline metrics."""
    employee_totals = roll_up(events, "employee_id")
    total_exprs = get_total_exprs(employee_totals)
    return employee_totals.join(employees.select("employee_id"), "employee_id").agg(
        *named_columns(
            total_employees="count(*)",
            total_access_events=total_exprs.events,
            high_risk_events=total_exprs.high_risk,
            avg_risk_score=total_exprs.rounded_mean_score,
            total_data_downloaded_mb=total_exprs.mb,
            total_failed_attempts=total_exprs.failed,
            after_hours_events=total_exprs.after_hours,
        )
    )


def risk_level_distribution(risk: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count employees per risk level, overall or per group. Those without events have a null level."""
    # The window runs after aggregation, over one row per level.
    workforce_pct = percentage(
        "employee_count", f"sum(employee_count) OVER ({partition_by_clause(by)})"
    )
    mean_score = f"round({exact_mean('final_risk_score')}, 2)"
    return (
        risk.groupBy(*by, "risk_level")
        .agg(*named_columns(employee_count="count(*)", avg_score=mean_score))
        .withColumns(columns(pct_of_workforce=f"round({workforce_pct}, 1)"))
        .orderBy(desc("avg_score"), asc_nulls_last("risk_level"))
    )


def get_trend_start_date(events: DataFrame, n: int = TREND_DAYS) -> date | None:
    """Return the ``n``-th latest distinct ``date`` value, or None if there are fewer than ``n``."""
    start_row = (
        events.select("date")
        .distinct()
        .orderBy(desc("date"))
        .offset(max(n - 1, 0))
        .first()
    )
    return start_row.date if start_row else None


def daily_risk_trend(events: DataFrame, n: int = TREND_DAYS) -> DataFrame:
    """Aggregate active users and risk for the ``n`` latest ``date`` values that have events.

    The start date is looked up first from that column alone, to avoid reading and aggregating older events.
    """
    if start_date := get_trend_start_date(events, n):
        events = events.filter(f"date >= {literal(start_date)}")
    total_exprs = get_total_exprs(events)
    return (
        events.groupBy("date")
        .agg(
            *named_columns(
                active_users="count(DISTINCT employee_id)",
                total_events=total_exprs.events,
                high_risk_events=total_exprs.high_risk,
                avg_risk_score=total_exprs.rounded_mean_score,
                total_mb_downloaded=total_exprs.rounded_mb,
            )
        )
        .orderBy(desc("date"))
        .limit(n)
    )


def department_leaderboard(events: DataFrame) -> DataFrame:
    """Rank departments by mean event risk. Only foreign and proxy access counts as suspicious here."""
    total_exprs = get_total_exprs(events)
    return (
        events.groupBy("department")
        .agg(
            *named_columns(
                employees="count(DISTINCT employee_id)",
                total_events=total_exprs.events,
                avg_risk_score=total_exprs.rounded_mean_score,
                high_risk_events=total_exprs.high_risk,
                total_downloads_mb=total_exprs.rounded_mb,
                after_hours_events=total_exprs.after_hours,
                suspicious_location_events=total_exprs.from_high_risk_location,
            )
        )
        .orderBy(desc("avg_risk_score"), asc_nulls_last("department"))
    )


def monthly_escalation(events: DataFrame) -> DataFrame:
    """Aggregate risk, download volume, active employees and failures by month of the event timestamp."""
    total_exprs = get_total_exprs(events)
    return (
        events.groupBy(*named_columns(month=EVENT_MONTH))
        .agg(
            *named_columns(
                total_events=total_exprs.events,
                high_risk_events=total_exprs.high_risk,
                avg_risk_score=total_exprs.rounded_mean_score,
                total_downloads_mb=total_exprs.rounded_mb,
                active_employees="count(DISTINCT employee_id)",
                failed_attempts=total_exprs.failed,
            )
        )
        .withColumns(columns(month=month_label("month")))
        .orderBy("month")
    )


def week_over_week_risk(events: DataFrame) -> DataFrame:
    """Compute each week's rounded mean risk and its change from the previous week with events."""
    # The unpartitioned window runs after aggregation, over one row per calendar week.
    previous_score = "lag(avg_risk_score) OVER (ORDER BY week)"
    score_change = f"avg_risk_score - {previous_score}"
    total_exprs = get_total_exprs(events)
    return (
        events.groupBy(*named_columns(week=week_start(EVENT_DAY)))
        .agg(
            *named_columns(
                avg_risk_score=total_exprs.rounded_mean_score,
                total_events=total_exprs.events,
                high_risk_events=total_exprs.high_risk,
            )
        )
        .withColumns(columns(week=week_label("week")))
        .selectExpr(
            "*",
            f"round({score_change}, 2) AS risk_change_wow",
            f"round({exact_ratio(f'100 * ({score_change})', previous_score)}, 1) AS risk_pct_change",
        )
        .orderBy("week")
    )
