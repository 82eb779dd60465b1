"""Reports on data exfiltration and deletion, limited to roster employees."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from watchpost.functions.calendar import EVENT_DAY
from watchpost.functions.events import (
    IS_HIGHLY_CONFIDENTIAL,
    IS_TRANSFER,
    ROUNDED_MEAN_SCORE,
    ROUNDED_TOTAL_MB,
    TOTAL_MB,
    is_exfiltration,
    is_larger_than,
)
from watchpost.functions.numeric import exact_mean
from watchpost.functions.sql import literal, named_columns
from watchpost.operators.joins import sort_events
from watchpost.operators.roster import (
    IDENTITY_COLUMNS,
    join_roster_to_events,
    join_roster_to_top_events,
    join_roster_to_summaries,
)

LARGE_TRANSFER_MB = 100
EXFILTRATION_MB = 50
IS_HIGHLY_CONFIDENTIAL_TRANSFER_OR_DELETE = (
    f"{IS_HIGHLY_CONFIDENTIAL} AND ({IS_TRANSFER} OR action = 'DELETE')"
)


def top_downloaders(events: DataFrame, employees: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` employees by total transfer volume."""
    transfer_stats = (
        events.filter(f"{IS_TRANSFER} AND {is_larger_than(0)}")
        .groupBy("employee_id")
        .agg(
            *named_columns(
                download_events="count(*)",
                total_mb=ROUNDED_TOTAL_MB,
                max_single_mb="round(max(download_size_mb), 2)",
                avg_mb_per_event=f"round({exact_mean('download_size_mb')}, 2)",
                confidential_downloads=f"count_if({IS_HIGHLY_CONFIDENTIAL})",
            )
        )
    )
    return (
        join_roster_to_summaries(transfer_stats, employees, "employment_status")
        .orderBy(desc("total_mb"), "employee_id")
        .limit(n)
    )


def large_downloads(
    events: DataFrame, employees: DataFrame, above_mb: float = LARGE_TRANSFER_MB
) -> DataFrame:
    """Return events larger than ``above_mb``, regardless of action, sorted by descending size."""
    large_events = join_roster_to_events(
        events.filter(is_larger_than(above_mb)), employees
    )
    return sort_events(large_events, desc("download_size_mb")).selectExpr(
        "log_id",
        *IDENTITY_COLUMNS,
        "timestamp",
        "resource_type",
        "sensitivity_level",
        "action",
        "location",
        "round(download_size_mb, 2) AS download_size_mb",
        "rule_score",
        "is_after_hours",
        "ip_address",
    )


def share_copy_cascades(
    events: DataFrame, employees: DataFrame, at_least: int = 3
) -> DataFrame:
    """Return calendar days on which an employee had ``at_least`` or more share or copy events."""
    daily_stats = (
        events.filter("action IN ('SHARE', 'COPY')")
        .groupBy("employee_id", *named_columns(event_date=EVENT_DAY))
        .agg(
            *named_columns(
                share_copy_events="count(*)",
                total_mb=TOTAL_MB,
                unique_resources="count(DISTINCT resource_type)",
                max_risk_score="max(rule_score)",
            )
        )
        .filter(f"share_copy_events >= {literal(at_least)}")
    )
    return join_roster_to_summaries(daily_stats, employees).orderBy(
        desc("share_copy_events"), "employee_id", "event_date"
    )


def highly_confidential_access(
    events: DataFrame, employees: DataFrame, scores: DataFrame, n: int = 50
) -> DataFrame:
    """Return the top ``n`` transfers or deletions of highly confidential data by rule score.

    ``risk_level`` is the employee's level, and is joined only to the top ``n`` events.
    """
    sort_keys = (desc("rule_score"), desc("timestamp"), "log_id")
    confidential_events = events.filter(IS_HIGHLY_CONFIDENTIAL_TRANSFER_OR_DELETE)
    return (
        join_roster_to_top_events(confidential_events, employees, sort_keys, n, "role")
        .drop("risk_level")
        .join(scores.select("employee_id", "risk_level"), "employee_id")
        .selectExpr(
            "log_id",
            "timestamp",
            *IDENTITY_COLUMNS,
            "role",
            "resource_type",
            "action",
            "location",
            "is_after_hours",
            "download_size_mb",
            "rule_score",
            "risk_level",
        )
        .orderBy(*sort_keys)
        .limit(n)
    )


def after_hours_exfiltration(
    events: DataFrame, employees: DataFrame, above_mb: float = EXFILTRATION_MB
) -> DataFrame:
    """Return after-hours transfers of confidential data over ``above_mb``, highest rule score first."""
    transfers = join_roster_to_events(
        events.filter(is_exfiltration(above_mb)), employees
    )
    return sort_events(
        transfers, desc("rule_score"), desc("download_size_mb")
    ).selectExpr(
        "log_id",
        "timestamp",
        *IDENTITY_COLUMNS,
        "resource_type",
        "action",
        "location",
        "round(download_size_mb, 2) AS download_mb",
        "rule_score",
    )


def delete_activity(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Summarize delete events per employee as an indicator of data destruction."""
    delete_stats = (
        events.filter("action = 'DELETE'")
        .groupBy("employee_id")
        .agg(
            *named_columns(
                delete_count="count(*)",
                resources_deleted="count(DISTINCT resource_type)",
                confidential_deletes=f"count_if({IS_HIGHLY_CONFIDENTIAL})",
                after_hours_deletes="count_if(is_after_hours)",
                last_delete_event="max(timestamp)",
                avg_risk_score=ROUNDED_MEAN_SCORE,
            )
        )
    )
    return join_roster_to_summaries(delete_stats, employees).orderBy(
        desc("delete_count"), desc("confidential_deletes"), "employee_id"
    )
