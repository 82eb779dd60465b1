"""Additive rule-based event scoring and per-factor score breakdowns."""

from pyspark.sql import DataFrame

from watchpost.functions.events import HAS_EMPLOYEE
from watchpost.functions.scores import factor_points, rule_score
from watchpost.functions.sql import columns, case_when, literal, named_columns
from watchpost.policy import DEFAULT_POLICY, RiskPolicy


def score_events(logs: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add a non-null ``rule_score`` to each event, computed from its stored column values."""
    return logs.withColumns(columns(rule_score=rule_score(policy)))


def compute_rule_score_breakdown(
    logs: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each account's points per factor, points removed by the score cap, and top factor."""
    factor_exprs = factor_points(policy)
    uncapped_score = " + ".join(factor_exprs)
    score_cap = literal(policy.score_cap)
    max_points = f"greatest({', '.join(factor_exprs)})"
    has_no_points = " AND ".join(f"{factor} = 0" for factor in factor_exprs)
    top_factor_cases = {has_no_points: None} | {
        f"{factor} = {max_points}": factor for factor in factor_exprs
    }
    return (
        logs.filter(HAS_EMPLOYEE)
        .select("employee_id", *named_columns(**factor_exprs))
        .groupBy("employee_id")
        .agg(
            *named_columns(
                **{factor: f"sum({factor})" for factor in factor_exprs},
                capped_points=f"sum(greatest({uncapped_score} - {score_cap}, 0))",
                sum_rule_score=f"sum(least({uncapped_score}, {score_cap}))",
            )
        )
        .withColumns(columns(top_factor=case_when(top_factor_cases)))
    )
