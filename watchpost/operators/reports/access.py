"""Reports on access patterns by time, location and resource, and on failed access attempts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from watchpost.functions.calendar import DAY_NAMES, EVENT_DAY
from watchpost.functions.events import (
    FROM_SUSPICIOUS_LOCATION,
    IS_HIGHLY_CONFIDENTIAL,
    ROUNDED_MEAN_SCORE,
    ROUNDED_TOTAL_MB,
    TOTAL_MB,
)
from watchpost.functions.numeric import percentage
from watchpost.functions.sql import literal, map_lookup, named_columns, is_in
from watchpost.operators.roster import join_roster_to_summaries
from watchpost.operators.totals import get_total_exprs
from watchpost.vocabulary import UNUSUAL_RESOURCES_BY_DEPARTMENT


def after_hours_by_department(events: DataFrame) -> DataFrame:
    """Compute the percentage of after-hours events, grouped by the events' department column."""
    total_exprs = get_total_exprs(events)
    return (
        events.groupBy("department")
        .agg(
            *named_columns(
                total_events=total_exprs.events,
                after_hours_events=total_exprs.after_hours,
                after_hours_pct=f"round({percentage(total_exprs.after_hours, total_exprs.events)}, 1)",
                avg_risk_score=total_exprs.rounded_mean_score,
            )
        )
        .orderBy(desc("after_hours_pct"), asc_nulls_last("department"))
    )


def hourly_heatmap(events: DataFrame) -> DataFrame:
    """Aggregate event counts and risk by the stored ``hour`` and ``day_of_week`` columns."""
    day_index = map_lookup(
        "day_of_week", {day: i for i, day in enumerate(DAY_NAMES)}, len(DAY_NAMES)
    )
    total_exprs = get_total_exprs(events)
    return (
        events.groupBy("hour", "day_of_week")
        .agg(
            *named_columns(
                event_count=total_exprs.events,
                avg_risk_score=f"round(try_divide({total_exprs.points}, {total_exprs.scored}), 2)",
                high_risk_count=total_exprs.high_risk,
            )
        )
        .orderBy(asc_nulls_last("hour"), expr(day_index), asc_nulls_last("day_of_week"))
    )


def suspicious_location_access(
    events: DataFrame, employees: DataFrame, n: int = 30
) -> DataFrame:
    """Return the top ``n`` (roster employee, location) pairs by foreign, proxy or unknown-location events."""
    location_stats = (
        events.filter(FROM_SUSPICIOUS_LOCATION)
        .groupBy("employee_id", "location")
        .agg(
            *named_columns(
                event_count="count(*)",
                avg_risk_score=ROUNDED_MEAN_SCORE,
                total_mb=TOTAL_MB,
                distinct_ips="count(DISTINCT ip_address)",
                first_seen="min(timestamp)",
                last_seen="max(timestamp)",
            )
        )
    )
    return (
        join_roster_to_summaries(location_stats, employees)
        .orderBy(desc("event_count"), "employee_id", "location")
        .limit(n)
    )


def weekend_activity(
    events: DataFrame, employees: DataFrame, above: int = 5
) -> DataFrame:
    """Return roster employees with more than ``above`` weekend events, sorted by download volume."""
    weekend_stats = (
        events.filter("is_weekend")
        .groupBy("employee_id")
        .agg(
            *named_columns(
                weekend_events="count(*)",
                weekend_downloads_mb=ROUNDED_TOTAL_MB,
                avg_risk_score=ROUNDED_MEAN_SCORE,
                highly_conf_accesses=f"count_if({IS_HIGHLY_CONFIDENTIAL})",
            )
        )
        .filter(f"weekend_events > {literal(above)}")
    )
    return join_roster_to_summaries(weekend_stats, employees).orderBy(
        desc("weekend_downloads_mb"), "employee_id"
    )


def cross_department_access(
    events: DataFrame,
    employees: DataFrame,
    unusual: Mapping[str, Sequence[str]] = UNUSUAL_RESOURCES_BY_DEPARTMENT,
) -> DataFrame:
    """Summarize access to resource types listed in ``unusual`` for the employee's roster department."""
    monitored_resources = sorted(
        {resource for resources in unusual.values() for resource in resources}
    )
    is_unusual = " OR ".join(
        f"(department = {literal(department)} AND {is_in('resource_type', resources)})"
        for department, resources in unusual.items()
    )
    access_stats = (
        events.filter(is_in("resource_type", monitored_resources))
        .groupBy("employee_id", "resource_type")
        .agg(
            *named_columns(
                access_count="count(*)",
                avg_risk_score=ROUNDED_MEAN_SCORE,
                total_mb=TOTAL_MB,
            )
        )
    )
    return (
        join_roster_to_summaries(access_stats, employees)
        .filter(is_unusual or "FALSE")
        .withColumnRenamed("department", "employee_dept")
        .orderBy(desc("avg_risk_score"), "employee_id", "resource_type")
    )


def repeated_failures(
    events: DataFrame, employees: DataFrame, at_least: int = 3
) -> DataFrame:
    """Return roster employees with ``at_least`` or more failed attempts over the whole period."""
    failure_stats = (
        events.filter("access_failed")
        .groupBy("employee_id")
        .agg(
            *named_columns(
                failed_attempts="count(*)",
                days_with_failures=f"count(DISTINCT {EVENT_DAY})",
                distinct_ips="count(DISTINCT ip_address)",
                resources_attempted="count(DISTINCT resource_type)",
                last_failure="max(timestamp)",
            )
        )
        .filter(f"failed_attempts >= {literal(at_least)}")
    )
    return join_roster_to_summaries(failure_stats, employees).orderBy(
        desc("failed_attempts"), "employee_id"
    )


def count_daily_failures(events: DataFrame, at_least: int = 3) -> DataFrame:
    """Count failed attempts per account and day. This is ``brute_force_days`` without the sort."""
    return (
        events.filter("access_failed")
        .groupBy("employee_id", *named_columns(event_date=EVENT_DAY))
        .agg(
            *named_columns(
                fail_count="count(*)",
                window_start="min(timestamp)",
                window_end="max(timestamp)",
                distinct_ips="count(DISTINCT ip_address)",
                distinct_resources="count(DISTINCT resource_type)",
            )
        )
        .filter(f"fail_count >= {literal(at_least)}")
    )


def brute_force_days(events: DataFrame, at_least: int = 3) -> DataFrame:
    """Return calendar days on which an account, on the roster or not, had ``at_least`` or more failures."""
    return count_daily_failures(events, at_least).orderBy(
        desc("fail_count"), asc_nulls_last("employee_id"), "event_date"
    )
