"""Detect bursts of failed access attempts using sliding time windows.

To avoid a range self-join, events are aggregated to one row per account and timestamp, then
partitioned into short time buckets (the ``stretch`` column) that are processed independently.
Window counts are derived from running totals.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from watchpost.functions.calendar import MICROSECOND, time_bucket
from watchpost.functions.events import HAS_EMPLOYEE, IS_TRANSFER
from watchpost.functions.sql import columns, literal, named_columns
from watchpost.operators.joins import attach
from watchpost.sources.scratch import materialize

# Larger buckets replicate fewer rows across boundaries; smaller ones reduce skew from hot accounts.
WINDOWS_PER_BUCKET = 4

ATTEMPT_COLUMNS = (
    "log_id",
    "employee_id",
    "timestamp",
    "resource_type",
    "action",
    "ip_address",
)

# An event whose access_failed is null is neither a failure nor a success.
IS_FAILURE_OR_TRANSFER = (
    f"{HAS_EMPLOYEE} AND (access_failed OR ({IS_TRANSFER} AND NOT access_failed))"
)


def count_trailing_failures(
    logs: DataFrame, window: timedelta, include_now: bool
) -> DataFrame:
    """Count failures in the trailing ``window`` for each account and event ``timestamp``.

    The result has ``fail_count`` and, when it is nonzero, ``first_failure`` and ``last_failure``.
    The window start is inclusive. Failures at the timestamp itself count only if ``include_now``
    is true.
    """
    window_micros = window // MICROSECOND
    bucket_micros = window_micros * WINDOWS_PER_BUCKET
    source_bucket = f"micros div {bucket_micros}"
    # Replicate failures near the end of a bucket into the next one, whose windows overlap them.
    target_buckets = f"sequence({source_bucket}, (micros + if(failures > 0, {window_micros}, 0)) div {bucket_micros})"

    def over(order_by: str, offset: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {offset}L PRECEDING"
        return f"OVER (PARTITION BY employee_id, stretch ORDER BY {order_by} {frame})"

    through_end = over("micros", 0 if include_now else 1)
    before_start = over("micros", window_micros + 1)
    failure_exprs = {
        "fail_count": f"nvl(sum(failures) {through_end}, 0) - nvl(sum(failures) {before_start}, 0)",
        "first_failure": f"nvl(max(next_failure) {before_start}, min(failed_at) {through_end})",
        "last_failure": f"max(failed_at) {through_end}",
    }
    return (
        logs.groupBy("employee_id", "timestamp")
        .agg(
            *named_columns(
                failures="count_if(access_failed)",
                micros=time_bucket("timestamp", MICROSECOND),
            )
        )
        .withColumns(
            columns(
                failed_at="if(failures > 0, timestamp, NULL)",
                stretch=f"explode({target_buckets})",
            )
        )
        .withColumns(columns(next_failure=f"min(failed_at) {over('micros DESC', 1)}"))
        .withColumns(columns(**failure_exprs))
        .filter(f"stretch = {source_bucket}")
        .selectExpr("employee_id", "timestamp", *failure_exprs)
    )


def detect_failure_bursts(
    logs: DataFrame, window: timedelta = timedelta(minutes=10), min_failures: int = 3
) -> DataFrame:
    """Return each account's window with the most failures, if it has at least ``min_failures``.

    Ties are broken by the earliest window.
    """
    failures = logs.filter(f"access_failed AND {HAS_EMPLOYEE}")
    peak_windows = (
        count_trailing_failures(failures, window, include_now=True)
        .filter(f"fail_count >= {literal(min_failures)}")
        .groupBy("employee_id")
        .agg(
            *named_columns(
                peak="min(struct(-fail_count, last_failure, first_failure, fail_count))"
            )
        )
        .selectExpr(
            "employee_id",
            "peak.fail_count",
            "peak.first_failure AS window_start",
            "peak.last_failure AS window_end",
        )
    )
    failure_ips = failures.select("timestamp", "employee_id", "ip_address")
    return (
        attach(failure_ips, materialize(peak_windows, "peaks"), "employee_id")
        .filter("timestamp BETWEEN window_start AND window_end")
        .groupBy(*peak_windows.columns)
        .agg(*named_columns(distinct_ips="count(DISTINCT ip_address)"))
    )


def select_failures_and_transfers(logs: DataFrame) -> DataFrame:
    """Select the rows and columns required by ``detect_transfers_after_failures``."""
    return logs.filter(IS_FAILURE_OR_TRANSFER).select(*ATTEMPT_COLUMNS, "access_failed")


def detect_transfers_after_failures(
    logs: DataFrame, window: timedelta = timedelta(minutes=30), min_failures: int = 3
) -> DataFrame:
    """Return successful transfers preceded by at least ``min_failures`` failures in ``window``."""
    attempts = select_failures_and_transfers(logs)
    flagged_timestamps = count_trailing_failures(
        attempts, window, include_now=False
    ).filter(f"fail_count >= {literal(min_failures)}")
    return (
        attempts.filter("NOT access_failed")
        .join(flagged_timestamps, ["employee_id", "timestamp"])
        .selectExpr(*ATTEMPT_COLUMNS, "fail_count", "first_failure", "last_failure")
        .withColumnRenamed("fail_count", "prior_failures")
    )
