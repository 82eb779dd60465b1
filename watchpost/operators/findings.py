"""Analyses for the periodic findings report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from watchpost.functions.calendar import EVENT_MONTH
from watchpost.functions.events import (
    FROM_SUSPICIOUS_LOCATION,
    HAS_EMPLOYEE,
    IS_SENSITIVE,
    TOTAL_MB,
)
from watchpost.functions.numeric import exact_sum, percentage
from watchpost.functions.sql import columns, literal, named_columns, is_in
from watchpost.operators.joins import attach, prefilter_by_keys
from watchpost.operators.roster import IDENTITY_COLUMNS
from watchpost.operators.totals import get_total_exprs
from watchpost.sources.scratch import materialize, materialize_if_large
from watchpost.vocabulary import CRITICAL


def period_overview(logs: DataFrame, employees: DataFrame) -> DataFrame:
    """Return a single-row summary of roster counts and access statistics for the period."""

    def pct_matching(condition: str) -> str:
        return percentage(f"count_if({condition})", "count(*)")

    roster_stats = employees.selectExpr(
        "struct(count(*) AS employees_monitored, count(DISTINCT department) AS departments)"
    )
    access_stats = logs.agg(
        *named_columns(
            total_events="count(*)",
            first_date="CAST(min(timestamp) AS DATE)",
            last_date="CAST(max(timestamp) AS DATE)",
            resource_types="count(DISTINCT resource_type)",
            total_mb=TOTAL_MB,
            after_hours_pct=pct_matching("is_after_hours"),
            weekend_pct=pct_matching("is_weekend"),
            office_pct=pct_matching("location = 'Office'"),
            suspicious_location_pct=pct_matching(FROM_SUSPICIOUS_LOCATION),
            sensitive_pct=pct_matching(IS_SENSITIVE),
        )
    )
    return access_stats.withColumn("roster", roster_stats.scalar()).select(
        "roster.*", *access_stats.columns
    )


def volume_threshold_breaches(
    logs: DataFrame, total_mb: float = 10_000, monthly_mb: float = 500
) -> DataFrame:
    """Return accounts over the total or monthly volume threshold, averaging over all log months."""
    by_month = logs.groupBy("employee_id", *named_columns(month=EVENT_MONTH))
    volumes = materialize(
        by_month.agg(*named_columns(mb=get_total_exprs(logs).mb)), "monthly-volumes"
    )
    month_count = volumes.selectExpr("count(DISTINCT month)").scalar()
    return (
        volumes.filter(HAS_EMPLOYEE)
        .groupBy("employee_id")
        .agg(*named_columns(total_mb=exact_sum("mb")))
        .withColumn("monthly_avg_mb", col("total_mb") / month_count)
        .withColumns(
            columns(
                over_total=f"total_mb > {literal(total_mb)}",
                over_monthly=f"monthly_avg_mb > {literal(monthly_mb)}",
            )
        )
        .filter("over_total OR over_monthly")
    )


def risk_concentration(logs: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each risk level's share of foreign access events and of total volume.

    ``scores`` already holds per-account totals, so only events with a null ``employee_id`` are
    read from the log. They are reported under a null risk level.
    """
    total_exprs = get_total_exprs(logs)
    agg_cols = named_columns(
        foreign_ip_events=total_exprs.from_abroad,
        total_download_mb=f"nvl({total_exprs.mb}, 0D)",
    )
    unattributed_totals = (
        logs.filter("employee_id IS NULL").groupBy("employee_id").agg(*agg_cols)
    )
    return (
        scores.unionByName(unattributed_totals, allowMissingColumns=True)
        .groupBy("risk_level")
        .agg(
            *named_columns(
                employees="count(employee_id)",
                foreign_ip_events="sum(foreign_ip_events)",
                total_mb=exact_sum("total_download_mb"),
            )
        )
        .selectExpr(
            "risk_level",
            "employees",
            "foreign_ip_events",
            "try_divide(foreign_ip_events, sum(foreign_ip_events) OVER ()) AS foreign_ip_share",
            "total_mb",
            "try_divide(total_mb, round(sum(total_mb) OVER (), 9)) AS mb_share",
        )
    )


def employee_dossiers(
    logs: DataFrame, risk: DataFrame, levels: Sequence[str] = (CRITICAL,), k: int = 3
) -> DataFrame:
    """Return scores, metrics and the top ``k`` resources by volume for employees at ``levels``."""
    selected_employees = risk.filter(is_in("risk_level", levels)).selectExpr(
        *IDENTITY_COLUMNS,
        "role",
        "final_risk_score",
        "anomaly_score",
        "is_anomaly",
        "after_hours_pct",
        "total_download_mb",
        "foreign_ip_events",
    )
    selected_employees = materialize(selected_employees, "dossier-subjects")
    rank_expr = (
        "row_number() OVER (PARTITION BY employee_id ORDER BY mb DESC, resource_type)"
    )
    sorted_resources_expr = (
        "sort_array(collect_list(struct(place, resource_type))).resource_type"
    )
    top_resources = (
        prefilter_by_keys(logs, selected_employees, "employee_id")
        .filter("resource_type IS NOT NULL AND download_size_mb != 0")
        .groupBy("employee_id", "resource_type")
        .agg(*named_columns(mb=TOTAL_MB))
        .filter("mb > 0")
        .join(selected_employees.select("employee_id"), "employee_id")
        .withColumns(columns(place=rank_expr))
        .filter(f"place <= {literal(k)}")
        .groupBy("employee_id")
        .agg(*named_columns(top_resources=sorted_resources_expr))
    )
    return selected_employees.join(top_resources, "employee_id", "left").withColumns(
        columns(top_resources="coalesce(top_resources, array())")
    )


def department_risk_drivers(events: DataFrame) -> DataFrame:
    """Find the account in each department whose exclusion leaves the lowest mean rule score.

    Ties are broken by smallest id, and an account with all of a department's events is ineligible.
    Among accounts with the same event count, only the one with the most points can be the driver,
    so a department with ``n`` events has fewer than ``sqrt(2n)`` candidates to compare.
    """
    top_candidate_expr = (
        f"min(struct(-points, employee_id, points)) FILTER (WHERE {HAS_EMPLOYEE})"
    )
    leave_one_out_expr = (
        "struct(try_divide(all_points - candidate.points, all_events - events) AS mean_left, "
        "candidate.employee_id, events)"
    )
    return (
        events.filter("department IS NOT NULL")
        .groupBy("department", "employee_id")
        .agg(*named_columns(events="count(*)", points="sum(rule_score)"))
        .groupBy("department", "events")
        .agg(
            *named_columns(
                accounts="count(*)",
                their_points="sum(points)",
                candidate=top_candidate_expr,
            )
        )
        .withColumns(
            columns(
                all_events="sum(accounts * events) OVER (PARTITION BY department)",
                all_points="sum(their_points) OVER (PARTITION BY department)",
            )
        )
        .groupBy("department")
        .agg(
            *named_columns(
                avg_risk_score="max(all_points / all_events)",
                best=f"min({leave_one_out_expr}) FILTER (WHERE candidate IS NOT NULL AND events < all_events)",
            )
        )
        .selectExpr(
            "department",
            "avg_risk_score",
            "best.employee_id AS driver_id",
            "best.events AS driver_events",
            "best.mean_left AS avg_without_driver",
        )
    )


def join_roles(profiles: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``role`` to profiles, keeping only roster employees with a non-null role."""
    roles = employees.filter("role IS NOT NULL").select("employee_id", "role")
    return profiles.join(roles, "employee_id")


def compute_role_baselines(profiles: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute each role's mean behaviour metrics and each member's z-scores against them."""
    metrics = [
        ("total_download_mb", "role_download_mb", "download_z"),
        ("after_hours_pct", "role_after_hours_pct", "after_hours_z"),
        ("avg_rule_score", "role_rule_score", "rule_score_z"),
    ]
    mean_exprs = {mean_col: f"avg({metric})" for metric, mean_col, _ in metrics}
    stddev_exprs = {
        f"{metric}_spread": f"if(min({metric}) = max({metric}), 0, stddev_pop({metric}))"
        for metric, _, _ in metrics
    }
    z_score_exprs = {
        z_col: f"coalesce(try_divide({metric} - {mean_col}, {metric}_spread), 0D)"
        for metric, mean_col, z_col in metrics
    }
    members = join_roles(profiles, employees).select(
        "employee_id", "role", *(m[0] for m in metrics)
    )
    members = materialize(members, "role-members")
    baselines = members.groupBy("role").agg(
        *named_columns(peer_count="count(*)", **mean_exprs, **stddev_exprs)
    )
    return attach(
        members, materialize_if_large(baselines, "role-baselines"), "role"
    ).select(
        "employee_id",
        "role",
        "peer_count",
        *mean_exprs,
        *named_columns(**z_score_exprs),
    )
