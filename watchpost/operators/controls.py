"""Backtests of scoring policies and controls, plus recertification and SIEM records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, to_json

from watchpost.functions.calendar import EVENT_DAY, EVENT_MONTH, month_label
from watchpost.functions.events import (
    IS_FOREIGN,
    IS_HIGH_RISK,
    IS_HIGHLY_CONFIDENTIAL,
    TOTAL_MB_OR_ZERO,
    is_larger_than,
)
from watchpost.functions.scores import FLAG_FACTORS, LABEL_FACTORS, factor_points
from watchpost.functions.sql import columns, literal, named_columns
from watchpost.operators.joins import attach
from watchpost.policy import DEFAULT_POLICY, RiskPolicy
from watchpost.sources.schemas import SCORED_EVENTS
from watchpost.sources.scratch import materialize
from watchpost.vocabulary import HIGH_RISK_SCORE_THRESHOLD

RECOMMENDED_CONTROLS = {
    "geo_block": IS_FOREIGN,
    "large_transfer": is_larger_than(500),
    "second_factor": f"is_after_hours AND {IS_HIGHLY_CONFIDENTIAL}",
}

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}


def _group_by_risk_factors(logs: DataFrame, policy: RiskPolicy) -> DataFrame:
    """Count ``events`` per department and risk factor combination, and add the uncapped score."""
    point_exprs = factor_points(policy)
    group_cols = ("department", *LABEL_FACTORS, *FLAG_FACTORS)
    size_points = point_exprs.pop("size_points")
    return (
        logs.groupBy(*group_cols, *named_columns(size_points=size_points))
        .agg(*named_columns(events="count(*)"))
        .withColumns(
            columns(uncapped=" + ".join(["size_points", *point_exprs.values()]))
        )
    )


def _compute_score_deltas(
    event_groups: DataFrame, weights: DataFrame, policy: RiskPolicy
) -> DataFrame:
    """Compute the score delta (``shift``) per candidate policy and affected event group."""
    point_exprs = factor_points(policy)
    stack_rows = [
        f"'{label}', {label}, {point_exprs[name]}"
        for label, name in LABEL_FACTORS.items()
    ]
    stack_rows += [
        f"'flag', if({flag}, '{flag}', NULL), {point_exprs[name]}"
        for flag, name in FLAG_FACTORS.items()
    ]
    unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (factor, factor_value, given)"
    return (
        event_groups.selectExpr("*", unpivot_expr)
        .join(weights, ["factor", "factor_value"])
        .groupBy("policy_name", *event_groups.columns)
        .agg(*named_columns(shift="sum(points) - sum(given)"))
    )


def backtest_policies(
    logs: DataFrame, weights: DataFrame, current_policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the change in high-risk event counts per candidate policy and department.

    A candidate is the current policy with points overridden or added by its rows in ``weights``.
    The log is scanned once regardless of the number of candidates: each starts from the baseline
    totals and applies deltas for only the event groups it affects.
    """
    event_groups = materialize(
        _group_by_risk_factors(logs, current_policy), "event-kinds"
    )
    cap = literal(current_policy.score_cap)
    old_score = f"least(uncapped, {cap})"
    new_score = f"least(uncapped + shift, {cap})"
    was_high, is_high = (
        f"{score} >= {HIGH_RISK_SCORE_THRESHOLD}" for score in (old_score, new_score)
    )
    baseline_totals = (
        event_groups.groupBy("department")
        .agg(
            *named_columns(
                events="sum(events)",
                points=f"sum({old_score} * events)",
                high=f"sum(if({was_high}, events, 0))",
            )
        )
        .withColumn("candidates", weights.agg(collect_set("policy_name")).scalar())
        .selectExpr("* EXCEPT (candidates)", "explode(candidates) AS policy_name")
    )
    deltas = _compute_score_deltas(event_groups, weights, current_policy).selectExpr(
        "policy_name",
        "department",
        f"({new_score} - {old_score}) * events AS points",
        f"if({is_high} AND NOT {was_high}, events, 0) AS raised",
        f"if({was_high} AND NOT {is_high}, events, 0) AS lowered",
    )
    return (
        baseline_totals.unionByName(deltas, allowMissingColumns=True)
        .fillna(0)
        .groupBy("policy_name", "department")
        .agg(
            *named_columns(
                total_events="sum(events)",
                avg_score="sum(points) / sum(events)",
                high_risk_events="sum(high + raised - lowered)",
                newly_high="sum(raised)",
                no_longer_high="sum(lowered)",
            )
        )
    )


def control_rule_hits(
    logs: DataFrame, controls: Mapping[str, str] = RECOMMENDED_CONTROLS
) -> DataFrame:
    """Aggregate the events, employees and volume each control would have blocked, per department.

    ``controls`` maps control names to SQL predicates. An event may match several controls.
    """
    stack_args = ", ".join(
        f"{literal(name)}, {condition}" for name, condition in controls.items()
    )
    return (
        logs.filter(" OR ".join(f"({condition})" for condition in controls.values()))
        .selectExpr(
            "*", f"stack({len(controls)}, {stack_args}) AS (control_name, is_hit)"
        )
        .filter("is_hit")
        .groupBy("control_name", "department")
        .agg(
            *named_columns(
                hit_events="count(*)",
                employees="count(DISTINCT employee_id)",
                total_mb=TOTAL_MB_OR_ZERO,
            )
        )
    )


def monthly_recertification(logs: DataFrame, employees: DataFrame) -> DataFrame:
    """Summarize successful highly confidential access per month, roster employee and resource.

    ``is_new`` is true if the employee had no such access to the resource in the previous
    calendar month.
    """
    prev_month = (
        "lag(month) OVER (PARTITION BY employee_id, resource_type ORDER BY month)"
    )
    return (
        logs.filter(f"{IS_HIGHLY_CONFIDENTIAL} AND resource_type IS NOT NULL")
        .filter("access_failed IS NOT TRUE")
        .groupBy("employee_id", "resource_type", *named_columns(month=EVENT_MONTH))
        .agg(
            *named_columns(
                access_count="count(*)",
                total_mb=TOTAL_MB_OR_ZERO,
                last_access="max(timestamp)",
            )
        )
        .withColumns(
            columns(is_new=f"{prev_month} IS DISTINCT FROM add_months(month, -1)")
        )
        .join(employees, "employee_id")
        .selectExpr(
            f"{month_label('month')} AS month",
            "employee_id",
            "resource_type",
            "manager_id",
            "employment_status",
            "access_count",
            "total_mb",
            "last_access",
            "is_new",
        )
    )


def build_siem_records(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Return deduplicated high-risk events, each with a single-line JSON ``payload``.

    The payload contains the event, its score, and the employee's name and status. Timestamps are
    ISO 8601 in UTC. Null and non-finite values, which are not valid JSON numbers, are omitted.
    """
    employee_cols = ("full_name", "employment_status")
    high_risk_events = events.filter(IS_HIGH_RISK).selectExpr(*SCORED_EVENTS.names)
    finite_size = "if(abs(download_size_mb) < double('inf'), download_size_mb, NULL)"
    payload_struct = expr(
        f"struct({', '.join([*SCORED_EVENTS.names, *employee_cols])})"
    )
    return (
        attach(
            high_risk_events,
            employees.select("employee_id", *employee_cols),
            "employee_id",
            "left",
        )
        .distinct()
        .withColumns(columns(download_size_mb=finite_size, event_date=EVENT_DAY))
        .withColumn("payload", to_json(payload_struct, _JSON_OPTIONS))
        .select("log_id", "event_date", "rule_score", "payload")
    )
