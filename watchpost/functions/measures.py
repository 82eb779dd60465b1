"""Dashboard measures: named aggregates that are valid under any grouping and filter.

Event measures are derived from the additive totals in ``ACTIVITY_AGGREGATES``, so events can be
pre-aggregated to one row per employee before the join with the roster.
"""

from watchpost.functions.events import (
    FROM_HIGH_RISK_LOCATION,
    FROM_SUSPICIOUS_LOCATION,
    HIGH_RISK_EVENT_COUNT,
    TOTAL_MB,
)
from watchpost.functions.numeric import exact_sum
from watchpost.functions.scores import SIZE_MB
from watchpost.functions.sql import literal, is_in
from watchpost.vocabulary import CRITICAL, ELEVATED_LEVELS

ACTIVITY_AGGREGATES = {
    "events": "count(*)",
    "points": "sum(rule_score)",
    "high_risk": HIGH_RISK_EVENT_COUNT,
    "after_hours": "count_if(is_after_hours)",
    "weekend": "count_if(is_weekend)",
    "failed": "count_if(access_failed)",
    "suspicious": f"count_if({FROM_SUSPICIOUS_LOCATION})",
    "mb": TOTAL_MB,
    "high_risk_mb": exact_sum(f"if({FROM_HIGH_RISK_LOCATION}, {SIZE_MB}, NULL)"),
    "suspicious_mb": exact_sum(f"if({FROM_SUSPICIOUS_LOCATION}, {SIZE_MB}, NULL)"),
}

ROSTER_MEASURES = {"total_employees": "count_if(on_roster)"}

RISK_MEASURES = {
    "critical_employees": f"count_if(risk_level = {literal(CRITICAL)})",
    "high_risk_employees": f"count_if({is_in('risk_level', ELEVATED_LEVELS)})",
    "anomalies_detected": "count_if(is_anomaly)",
}


def build_event_measures(default_rate: float | None = 0.0) -> dict[str, str]:
    """Build the 13 event measures.

    With no events, counts are 0, sums are null and rates are ``default_rate``.
    """

    def sum_or_zero(column: str) -> str:
        return f"coalesce(sum({column}), 0)"

    def safe_divide(numerator: str, denominator: str) -> str:
        return (
            f"coalesce(try_divide({numerator}, {denominator}), {literal(default_rate)})"
        )

    return {
        "total_access_events": sum_or_zero("events"),
        "high_risk_events": sum_or_zero("high_risk"),
        "avg_risk_score": "try_divide(sum(points), sum(events))",
        "high_risk_rate": safe_divide("sum(high_risk)", "sum(events)"),
        "after_hours_events": sum_or_zero("after_hours"),
        "after_hours_rate": safe_divide("sum(after_hours)", "sum(events)"),
        "weekend_events": sum_or_zero("weekend"),
        "failed_access_attempts": sum_or_zero("failed"),
        "suspicious_location_events": sum_or_zero("suspicious"),
        "total_downloads_mb": exact_sum("mb"),
        "high_risk_downloads_mb": exact_sum("high_risk_mb"),
        "exfiltration_risk_score": safe_divide(
            exact_sum("high_risk_mb"), exact_sum("mb")
        ),
        "exfiltration_risk_mb": exact_sum("suspicious_mb"),
    }


EVENT_MEASURES = build_event_measures()
MEASURES = ROSTER_MEASURES | RISK_MEASURES | EVENT_MEASURES
