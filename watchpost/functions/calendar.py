"""Date and time expressions for wall-clock timestamps (``timestamp_ntz``).

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert these timestamps through the
session time zone, which shifts times in a daylight saving gap. These expressions avoid that shift.
"""

from datetime import timedelta

from watchpost.functions.sql import literal

EVENT_DAY = "CAST(timestamp AS DATE)"
EVENT_MONTH = f"trunc({EVENT_DAY}, 'MONTH')"
EVENT_HOUR = (
    f"CAST({EVENT_DAY} AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(timestamp))"
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MICROSECOND = timedelta(microseconds=1)


def day_name(date_expr: str) -> str:
    """Return the full English weekday name of a date."""
    return f"array({', '.join(map(literal, DAY_NAMES))})[weekday({date_expr})]"


def month_label(date_expr: str) -> str:
    """Format a date as a month label, such as ``2025-03``."""
    return f"date_format({date_expr}, 'yyyy-MM')"


def week_start(date_expr: str) -> str:
    """Return the first day of a date's week. Weeks start on Mondays and on January 1."""
    return f"greatest(date_sub({date_expr}, weekday({date_expr})), trunc({date_expr}, 'YEAR'))"


def week_label(date_expr: str) -> str:
    """Format a date's week, such as ``2025-W03``. Days before the year's first Monday are week 00."""
    week_number = f"(dayofyear({date_expr}) + 6 - weekday({date_expr})) div 7"
    return f"format_string('%04d-W%02d', year({date_expr}), {week_number})"


def time_bucket(timestamp: str, bucket_width: timedelta) -> str:
    """Return the index of a timestamp's fixed-width bucket, counted from 0001-01-01."""
    return f"(({timestamp}) - TIMESTAMP_NTZ '0001-01-01 00:00:00') div {literal(bucket_width)}"
