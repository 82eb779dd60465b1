"""Datasets for the dashboard's charts and tables.

When ``by`` columns are given, each dataset is computed independently per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, expr, get

from watchpost.functions import colors
from watchpost.functions.events import FROM_HIGH_RISK_LOCATION, TOTAL_MB
from watchpost.functions.sql import (
    columns,
    literal,
    map_lookup,
    named_columns,
    is_in,
    partition_by_clause,
)
from watchpost.operators.roster import IDENTITY_COLUMNS, join_roster_to_summaries
from watchpost.operators.totals import get_total_exprs
from watchpost.vocabulary import ELEVATED_LEVELS, SENSITIVITY_LEVELS

_IS_ELEVATED = is_in("risk_level", ELEVATED_LEVELS)


def _count_events(events: DataFrame, *group_cols: str) -> DataFrame:
    return events.groupBy(*group_cols).agg(
        *named_columns(event_count=get_total_exprs(events).events)
    )


def _grand_total(count_expr: str, counts: DataFrame, by: Sequence[str]) -> Column:
    """Sum ``count_expr`` per ``by`` group, or overall, reusing the ``counts`` shuffle if ungrouped."""
    if by:
        return expr(f"sum({count_expr}) OVER ({partition_by_clause(by)})")
    return counts.agg(expr(f"sum({count_expr})")).scalar()


def compute_event_breakdown(
    events: DataFrame, category_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the event count and percentage for each value of a column, including null."""
    counts = _count_events(events, *by, category_col)
    pct_of_events = col("event_count") * 100.0 / _grand_total("event_count", counts, by)
    return counts.withColumn("pct_of_events", pct_of_events)


def location_breakdown(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the event count and percentage per access location."""
    return compute_event_breakdown(events, "location", by)


def action_distribution(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the event count and percentage per action type."""
    return compute_event_breakdown(events, "action", by)


def sensitivity_breakdown(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count events per sensitivity level. Known levels get the percentage at that level or above."""
    counts = _count_events(events, *by, "sensitivity_level")
    severity_rank = map_lookup(
        "sensitivity_level", {level: n for n, level in enumerate(SENSITIVITY_LEVELS)}
    )
    cumulative_counts = [
        _grand_total(f"if({severity_rank} <= {n}, event_count, 0)", counts, by)
        for n in range(len(SENSITIVITY_LEVELS))
    ]
    total_events = _grand_total("event_count", counts, by)
    return counts.withColumns(
        {
            "pct_of_events": col("event_count") * 100.0 / total_events,
            "cumulative_pct": get(array(cumulative_counts), expr(severity_rank))
            * 100.0
            / total_events,
        }
    )


def active_alerts(risk: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return employees with an elevated risk level, an anomaly or both, with the alert reason."""
    level_reason = f"if({_IS_ELEVATED}, risk_level || ' risk level', NULL)"
    anomaly_reason = "if(is_anomaly, 'behavioural anomaly', NULL)"
    return risk.filter(f"{_IS_ELEVATED} OR is_anomaly").selectExpr(
        *by,
        *IDENTITY_COLUMNS,
        "final_risk_score",
        "risk_level",
        "is_anomaly",
        f"concat_ws(' and ', {level_reason}, {anomaly_reason}) AS reason",
    )


def investigation_list(risk: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all Critical and High risk employees, sorted by descending score."""
    return (
        risk.filter(_IS_ELEVATED)
        .selectExpr(
            *by,
            *IDENTITY_COLUMNS,
            "role",
            "employment_status",
            "final_risk_score",
            "risk_level",
        )
        .orderBy(desc("final_risk_score"), "employee_id")
    )


def download_ranking(
    events: DataFrame, employees: DataFrame, n: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` volumes by roster employee and location, flagging high-risk locations."""
    volumes = events.groupBy(*by, "employee_id", "location").agg(
        *named_columns(total_mb=TOTAL_MB)
    )
    # Spark applies the top-n limit within each task before shuffling for the window.
    window_spec = f"{partition_by_clause(by)} ORDER BY total_mb DESC, employee_id, location NULLS LAST"
    rank_expr = f"row_number() OVER ({window_spec})"
    return (
        join_roster_to_summaries(volumes, employees)
        .withColumns(
            columns(
                volume_rank=rank_expr, is_flagged=f"({FROM_HIGH_RISK_LOCATION}) IS TRUE"
            )
        )
        .filter(f"volume_rank <= {literal(n)}")
        .orderBy(*by, "volume_rank")
    )


def suspicious_records(
    events: DataFrame, at_least: int = 70, by: Sequence[str] = ()
) -> DataFrame:
    """Return events with a rule score greater than or equal to ``at_least``."""
    return events.filter(f"rule_score >= {literal(at_least)}").selectExpr(
        *by,
        "log_id",
        "timestamp",
        "employee_id",
        "department",
        "resource_type",
        "sensitivity_level",
        "action",
        "location",
        "download_size_mb",
        "ip_address",
        "rule_score",
    )


def after_hours_pattern(
    events: DataFrame, employees: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the after-hours access rate, from 0 to 1, for each roster employee with events."""
    after_hours_stats = events.groupBy(*by, "employee_id").agg(
        *named_columns(
            total_events="count(*)",
            after_hours_events="count_if(is_after_hours)",
            after_hours_rate="count_if(is_after_hours) / count(*)",
        )
    )
    return join_roster_to_summaries(after_hours_stats, employees)


def assign_team_risk_colors(risk: DataFrame, by: str = "manager_id") -> DataFrame:
    """Assign risk colours per team. A team's level or score is null unless all members share it."""
    return (
        risk.groupBy(by)
        .agg(
            *named_columns(
                team_size="count(*)",
                team_level=colors.single_value_or_null("risk_level"),
                team_score=colors.single_value_or_null("final_risk_score"),
            )
        )
        .withColumns(
            columns(
                level_color=colors.risk_level_color("team_level"),
                **colors.risk_level_badge("team_level"),
                score_color=colors.risk_score_color("team_score"),
            )
        )
    )
