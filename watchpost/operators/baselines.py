"""Compare each account's daily activity with its own rolling baseline.

Events are aggregated by day before any window function is applied, so each window partition (an
account, or one of its resources or IP addresses) has at most one row per calendar day.
"""

from pyspark.sql import DataFrame

from watchpost.functions.calendar import EVENT_DAY
from watchpost.functions.events import HAS_EMPLOYEE, TOTAL_MB_OR_ZERO
from watchpost.functions.numeric import exact_sum
from watchpost.functions.sql import columns, literal, named_columns

BASELINE_DAYS = 30


def _aggregate_daily_activity(events: DataFrame, lookback_days: int) -> DataFrame:
    """Compute daily totals per account, including counts of new resources and IP addresses.

    A resource or address is new if the account did not use it in the previous ``lookback_days``.
    """
    last_used = "lag(event_date) OVER (PARTITION BY employee_id, kind, item ORDER BY event_date)"
    is_new = f"item IS NOT NULL AND (datediff(event_date, {last_used}) <= {lookback_days}) IS NOT TRUE"
    return (
        events.filter(HAS_EMPLOYEE)
        .selectExpr(
            "*", "stack(2, 'resource', resource_type, 'ip', ip_address) AS (kind, item)"
        )
        .groupBy("employee_id", "kind", "item", *named_columns(event_date=EVENT_DAY))
        .agg(*named_columns(points="sum(rule_score)", mb=TOTAL_MB_OR_ZERO))
        .withColumns(columns(is_new=is_new))
        .groupBy("employee_id", "event_date")
        .agg(
            *named_columns(
                risk_points="sum(if(kind = 'resource', points, 0))",
                total_mb=exact_sum("if(kind = 'resource', mb, 0D)"),
                new_resources="count_if(is_new AND kind = 'resource')",
                new_addresses="count_if(is_new AND kind = 'ip')",
            )
        )
    )


def compute_personal_baselines(
    events: DataFrame, lookback_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compare each account's active days with its active days in the previous ``lookback_days``.

    ``points_z`` is the z-score of the day's risk points against that baseline, and is null if the
    baseline has no variance. Without a baseline, the means are null and every resource and IP
    address counts as new.
    """
    baseline_window = (
        "OVER (PARTITION BY employee_id ORDER BY unix_date(event_date) "
        f"RANGE BETWEEN {literal(lookback_days)} PRECEDING AND 1 PRECEDING)"
    )
    decimal_points = "CAST(risk_points AS DECIMAL(17, 0))"
    # Integer arithmetic keeps the variance exact, so a constant baseline gives exactly 0.
    scaled_stddev = "sqrt(baseline_days * squares - points * points)"
    return (
        _aggregate_daily_activity(events, lookback_days)
        .withColumns(
            columns(
                baseline_days=f"count(*) {baseline_window}",
                points=f"sum({decimal_points}) {baseline_window}",
                squares=f"sum({decimal_points} * {decimal_points}) {baseline_window}",
                baseline_mb=f"avg(total_mb) {baseline_window}",
            )
        )
        .selectExpr(
            "employee_id",
            "event_date",
            "risk_points",
            "total_mb",
            "baseline_days",
            "try_divide(double(points), baseline_days) AS baseline_points",
            "baseline_mb",
            f"try_divide(double(baseline_days * risk_points - points), {scaled_stddev}) AS points_z",
            "new_resources",
            "new_addresses",
        )
    )
