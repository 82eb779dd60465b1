"""Shared predicates and aggregate expressions for scored events."""

from watchpost import vocabulary
from watchpost.functions.numeric import exact_sum
from watchpost.functions.scores import SIZE_MB
from watchpost.functions.sql import literal, is_in

IS_HIGH_RISK = f"rule_score >= {vocabulary.HIGH_RISK_SCORE_THRESHOLD}"
IS_TRANSFER = is_in("action", vocabulary.TRANSFER_ACTIONS)
IS_HIGHLY_CONFIDENTIAL = (
    f"sensitivity_level = {literal(vocabulary.HIGHLY_CONFIDENTIAL)}"
)
IS_SENSITIVE = is_in("sensitivity_level", vocabulary.SENSITIVE_LEVELS)
IS_FOREIGN = "location = 'Foreign_IP'"
FROM_HIGH_RISK_LOCATION = is_in("location", vocabulary.HIGH_RISK_LOCATIONS)
FROM_SUSPICIOUS_LOCATION = is_in("location", vocabulary.SUSPICIOUS_LOCATIONS)
HAS_EMPLOYEE = "employee_id IS NOT NULL"

HIGH_RISK_EVENT_COUNT = f"count_if({IS_HIGH_RISK})"
ROUNDED_MEAN_SCORE = "round(avg(rule_score), 2)"
TOTAL_MB = exact_sum(SIZE_MB)
TOTAL_MB_OR_ZERO = f"coalesce({TOTAL_MB}, 0D)"
ROUNDED_TOTAL_MB = f"round({TOTAL_MB}, 2)"


def is_larger_than(threshold_mb: float) -> str:
    """Match events with a known size above the threshold. Supports predicate pushdown."""
    return (
        f"(download_size_mb > {literal(threshold_mb)} AND NOT isnan(download_size_mb))"
    )


def is_exfiltration(threshold_mb: float) -> str:
    """Match after-hours transfers of confidential data larger than the threshold."""
    return f"is_after_hours AND {IS_SENSITIVE} AND {IS_TRANSFER} AND {is_larger_than(threshold_mb)}"
