"""Employee risk scores and the tables that are published with them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc

from watchpost.functions.calendar import month_label
from watchpost.functions.scores import blended_risk
from watchpost.functions.sql import columns, case_when, map_lookup, named_columns
from watchpost.operators.joins import attach
from watchpost.operators.totals import roll_up, get_total_exprs
from watchpost.policy import DEFAULT_POLICY, LOWEST_LEVEL, RiskPolicy
from watchpost.sources import schemas
from watchpost.sources.tables import broadcast_room, fits_broadcast

_STORED_MONTH = "trunc(date, 'MONTH')"
# Estimated size in bytes of the scores in a broadcast hash table, which stores each ID twice.
_SCORES_SIZE_EXPR = "coalesce(sum(140 + 2 * octet_length(employee_id)), 0)"


def compute_composite_risk(
    profiles: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Combine ``avg_rule_score`` and ``anomaly_score`` into ``final_risk_score`` and a risk level."""
    return profiles.withColumns(columns(**blended_risk(policy)))


def build_employee_risk_table(employees: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join profiles and scores to the roster. Employees without events get nulls, never Low."""
    joined = employees.join(scores, "employee_id", "left")
    return joined.selectExpr(*schemas.RISK_SCORES.names)


def enrich_events(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the employee's overall scores and risk level to each event.

    The scores are broadcast whenever they fit, to avoid shuffling the events.
    """
    score_columns = schemas.EMPLOYEE_SCORES.names
    score_lookup = scores.select("employee_id", "total_events", *score_columns)
    broadcast_budget = (
        0 if fits_broadcast(score_lookup) else broadcast_room(scores.sparkSession)
    )
    if (
        broadcast_budget
        and score_lookup.selectExpr(_SCORES_SIZE_EXPR).first()[0] <= broadcast_budget
    ):
        enriched = events.join(broadcast(score_lookup), "employee_id", "left")
    else:
        enriched = attach(
            events, score_lookup, "employee_id", "left", counted="total_events"
        )
    return enriched.select(*events.columns, *score_columns)


def with_score_change(monthly_scores: DataFrame) -> DataFrame:
    """Add each score's change from the employee's previous month with events."""
    previous_score = (
        "lag(final_risk_score) OVER (PARTITION BY employee_id ORDER BY month)"
    )
    score_change = f"round(final_risk_score - {previous_score}, 2)"
    return monthly_scores.withColumns(columns(score_change=score_change))


def level_movements(
    risk: DataFrame, previous_risk: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each employee's scores with an earlier risk table and classify the change in level."""
    ascending_levels = [
        LOWEST_LEVEL,
        *sorted(policy.level_floors, key=policy.level_floors.get),
    ]
    level_ranks = {level: rank for rank, level in enumerate(ascending_levels)}
    rank_change = f"{map_lookup('risk_level', level_ranks)} - {map_lookup('previous_level', level_ranks)}"
    movement_cases = {
        "risk_level IS NULL": "unscored",
        "previous_level IS NULL": "new",
        f"{rank_change} > 0": "up",
        f"{rank_change} < 0": "down",
    }
    previous_scores = previous_risk.selectExpr(
        "employee_id",
        "final_risk_score AS previous_score",
        "risk_level AS previous_level",
    )
    return risk.join(previous_scores, "employee_id", "left").selectExpr(
        "employee_id",
        "department",
        "employment_status",
        "total_events",
        "avg_rule_score",
        "anomaly_score",
        "is_anomaly",
        "final_risk_score",
        "risk_level",
        "previous_score",
        "previous_level",
        f"{case_when(movement_cases, default='same')} AS movement",
    )


def summary_totals(events: DataFrame, *by: str) -> DataFrame:
    """Pre-aggregate events into a rollup accepted by ``monthly_trend`` and ``department_summary``."""
    return roll_up(events, *by, "department", *named_columns(date=_STORED_MONTH))


def _summary_aggs(events: DataFrame) -> list[Column]:
    total_exprs = get_total_exprs(events)
    return named_columns(
        total_events=total_exprs.events,
        high_risk_events=total_exprs.high_risk,
        avg_risk_score=total_exprs.mean_score,
        total_downloads=f"coalesce({total_exprs.mb}, 0D)",
    )


def monthly_trend(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate event counts, risk and volume by month of the ``date`` column, excluding null dates."""
    return (
        events.filter("date IS NOT NULL")
        .groupBy(*by, *named_columns(month=_STORED_MONTH))
        .agg(*_summary_aggs(events))
        .withColumns(columns(month=month_label("month")))
    )


def department_summary(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate event counts, risk and volume by the events' department column, excluding nulls."""
    return (
        events.filter("department IS NOT NULL")
        .groupBy(*by, "department")
        .agg(*_summary_aggs(events))
        .selectExpr(*by, *schemas.DEPARTMENT_SUMMARY.names)
    )


def risk_level_counts(risk: DataFrame) -> DataFrame:
    """Count scored employees per risk level, most common level first."""
    return (
        risk.filter("risk_level IS NOT NULL")
        .groupBy("risk_level")
        .agg(*named_columns(employee_count="count(*)"))
        .orderBy(desc("employee_count"), "risk_level")
    )


def riskiest_employees(risk: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` scored employees by final risk score."""
    return (
        risk.filter("final_risk_score IS NOT NULL")
        .select(
            "employee_id", "full_name", "department", "final_risk_score", "risk_level"
        )
        .orderBy(desc("final_risk_score"), "employee_id")
        .limit(n)
    )
