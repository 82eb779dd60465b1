"""Expressions for an event's rule score and an employee's blended risk."""

from collections.abc import Mapping

from watchpost.functions.numeric import nan_to_null
from watchpost.functions.sql import case_when, literal, map_lookup
from watchpost.policy import LOWEST_LEVEL, RiskPolicy

SIZE_MB = nan_to_null("download_size_mb")

# Map each scored event column to the output column that reports its points.
LABEL_FACTORS = {
    "sensitivity_level": "sensitivity_points",
    "action": "action_points",
    "location": "location_points",
}
FLAG_FACTORS = {
    "is_after_hours": "after_hours_points",
    "is_weekend": "weekend_points",
    "access_failed": "failure_points",
}


def factor_points(policy: RiskPolicy) -> dict[str, str]:
    """Return the points expression for each risk factor. Null and unmapped values score 0."""
    label_exprs = {
        name: map_lookup(label, getattr(policy, name), 0)
        for label, name in LABEL_FACTORS.items()
    }
    flag_exprs = {
        name: case_when({flag: policy.flag_points.get(flag, 0)}, 0)
        for flag, name in FLAG_FACTORS.items()
    }
    size_bands = sorted(policy.size_points.items(), reverse=True)
    size_expr = case_when(
        {
            f"{SIZE_MB} > {literal(threshold)}": points
            for threshold, points in size_bands
        },
        0,
    )
    return label_exprs | flag_exprs | {"size_points": size_expr}


def rule_score(policy: RiskPolicy) -> str:
    """Return the sum of an event's factor points, capped at the policy's maximum score."""
    return f"least({' + '.join(factor_points(policy).values())}, {literal(policy.score_cap)})"


def score_to_level(score: str, thresholds: Mapping[str, float]) -> str:
    """Return the highest risk level whose threshold the score meets, or null for a null score."""
    levels_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    branches = {
        f"{score} >= {literal(thresholds[level])}": level for level in levels_desc
    }
    return case_when({**branches, f"{score} IS NOT NULL": LOWEST_LEVEL})


def blended_risk(policy: RiskPolicy) -> dict[str, str]:
    """Return expressions for an employee's ``final_risk_score`` and ``risk_level``.

    The score is rounded half to even at 2 decimal places. The level is assigned before rounding,
    so 69.996 displays as 70.0 but is High. The weighted score is computed in whole billionths so
    that floating-point error cannot shift it off a level threshold or a rounding tie.
    """
    score_billionths = (
        f"rint(({literal(policy.rule_weight)} * avg_rule_score"
        f" + {literal(policy.anomaly_weight)} * anomaly_score) * 1e9)"
    )
    return {
        "final_risk_score": f"rint({score_billionths} / 1e7) / 100",
        "risk_level": score_to_level(f"{score_billionths} / 1e9", policy.level_floors),
    }
