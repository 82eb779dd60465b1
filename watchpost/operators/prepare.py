"""Deduplication and enrichment of the collector's raw events into the access log."""

from pyspark.sql import DataFrame

from watchpost.functions.calendar import EVENT_DAY, day_name
from watchpost.functions.events import IS_TRANSFER
from watchpost.functions.numeric import nan_to_null
from watchpost.functions.sql import columns, literal
from watchpost.operators.joins import attach
from watchpost.sources.schemas import ACCESS_LOGS

WORKDAY_START = 9
WORKDAY_END = 18

CALENDAR_FIELDS = {
    "date": EVENT_DAY,
    "hour": "hour(timestamp)",
    "day_of_week": day_name(EVENT_DAY),
}


def off_hours_exprs(
    start_hour: int = WORKDAY_START, end_hour: int = WORKDAY_END
) -> dict[str, str]:
    """Return SQL for the two off-hours flags, given working hours ``[start_hour, end_hour)``."""
    is_early = f"hour(timestamp) < {literal(start_hour)}"
    is_late = f"hour(timestamp) >= {literal(end_hour)}"
    return {
        "is_weekend": f"weekday({EVENT_DAY}) >= 5",
        "is_after_hours": f"{is_early} OR {is_late}",
    }


def collapse_repeats(rows: DataFrame) -> DataFrame:
    """Deduplicate events. Rows that share a ``log_id`` are assumed to be exact duplicates."""
    return rows.distinct()


def derive_calendar(events: DataFrame) -> DataFrame:
    """Add the ``date``, ``hour`` and ``day_of_week`` of each event's timestamp."""
    return events.withColumns(columns(**CALENDAR_FIELDS))


def flag_off_hours(
    events: DataFrame, start_hour: int = WORKDAY_START, end_hour: int = WORKDAY_END
) -> DataFrame:
    """Add ``is_weekend`` and ``is_after_hours``. Working hours apply to every day of the week."""
    return events.withColumns(columns(**off_hours_exprs(start_hour, end_hour)))


def derive_transfer_fields(events: DataFrame) -> DataFrame:
    """Add ``download_size_mb``, which is 0 for non-transfer actions, and ``vpn_used``."""
    size_expr = f"if({IS_TRANSFER}, bround({nan_to_null('size_mb')}, 2), 0D)"
    return events.withColumns(
        columns(download_size_mb=size_expr, vpn_used="location <=> 'VPN'")
    )


def classify_sensitivity(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the resource's ``sensitivity_level``, null if the catalog does not list it."""
    sensitivity_lookup = catalog.select("resource_type", "sensitivity_level")
    return attach(events, sensitivity_lookup, "resource_type", "left")


def attach_department(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Add the employee's ``department``, null if they are not on the roster."""
    return attach(
        events, employees.select("employee_id", "department"), "employee_id", "left"
    )


def derive_risk_factors(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add every column required by the scoring rules. Also supports streaming DataFrames."""
    return classify_sensitivity(derive_transfer_fields(flag_off_hours(events)), catalog)


def prepare_access_logs(
    raw_events: DataFrame, employees: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build the access log with one row per ``log_id``. Events with no lookup match are kept."""
    deduplicated = collapse_repeats(
        attach_department(raw_events.drop("received_at"), employees)
    )
    return derive_calendar(derive_risk_factors(deduplicated, catalog)).selectExpr(
        *ACCESS_LOGS.names
    )
