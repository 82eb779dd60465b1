"""Gap-based sessionization of each account's events.

Events are first pre-aggregated into spans, one per time bucket the width of the session gap. All
events in a bucket belong to the same session, so the per-account window processes at most one row
per bucket, regardless of how many events the account has.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from watchpost.functions.calendar import time_bucket
from watchpost.functions.events import HAS_EMPLOYEE, TOTAL_MB_OR_ZERO
from watchpost.functions.numeric import exact_sum
from watchpost.functions.sql import columns, literal, named_columns

SESSION_GAP = timedelta(minutes=30)


def build_activity_spans(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate events per account and time bucket into partial sessions with the session schema."""
    return (
        events.filter(HAS_EMPLOYEE)
        .groupBy("employee_id", *named_columns(slot=time_bucket("timestamp", gap)))
        .agg(
            *named_columns(
                session_start="min(timestamp)",
                session_end="max(timestamp)",
                event_count="count(*)",
                failed_attempts="count_if(access_failed)",
                total_mb=TOTAL_MB_OR_ZERO,
                max_rule_score="max(rule_score)",
            )
        )
        .drop("slot")
    )


def assign_session_ids(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Assign the same ``session`` ID to an account's spans that overlap or are at most ``gap`` apart."""
    window_spec = "PARTITION BY employee_id ORDER BY session_start"
    preceding_window = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    is_new_session = (
        f"session_start > max(session_end) OVER ({preceding_window}) + {literal(gap)}"
    )
    session_id = f"count_if(opens) OVER ({window_spec})"
    return spans.withColumns(columns(opens=is_new_session)).withColumns(
        columns(session=session_id)
    )


def aggregate_sessions(spans: DataFrame) -> DataFrame:
    """Merge spans by session ID into one row per session. The spans must not share any events."""
    return (
        spans.groupBy("employee_id", "session")
        .agg(
            *named_columns(
                session_start="min(session_start)",
                session_end="max(session_end)",
                event_count="sum(event_count)",
                failed_attempts="sum(failed_attempts)",
                total_mb=exact_sum("total_mb"),
                max_rule_score="max(max_rule_score)",
            )
        )
        .drop("session")
    )


def access_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session. An event more than ``gap`` after the previous one starts a new session."""
    return aggregate_sessions(
        assign_session_ids(build_activity_spans(events, gap), gap)
    )
