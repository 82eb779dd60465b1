"""Joins that add employee roster columns to events and per-employee aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from watchpost.operators.joins import attach
from watchpost.sources.scratch import materialize
from watchpost.sources.tables import fits_broadcast

IDENTITY_COLUMNS = ("employee_id", "full_name", "department")

_EXTRA_CANDIDATE_EVENTS = 1_000


def join_roster_to_summaries(
    summaries: DataFrame, employees: DataFrame, *extra_columns: str
) -> DataFrame:
    """Prepend roster columns to per-employee aggregates, dropping accounts not on the roster.

    Aggregating before the join avoids joining the individual events.
    """
    return employees.select(*IDENTITY_COLUMNS, *extra_columns).join(
        summaries, "employee_id"
    )


def join_roster_to_events(
    events: DataFrame, employees: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner join events to the roster, taking the name and department from the roster."""
    return attach(
        events.drop("department"),
        employees.select(*IDENTITY_COLUMNS, *extra_columns),
        "employee_id",
    )


def join_roster_to_top_events(
    events: DataFrame,
    employees: DataFrame,
    sort_keys: Sequence[Column | str],
    n: int,
    *extra_columns: str,
) -> DataFrame:
    """Return the top ``n`` rows of ``join_roster_to_events``. ``sort_keys`` must use only event columns.

    A roster too large to broadcast is first joined to the top candidate events only. The full shuffle
    join runs only if fewer than ``n`` candidates belong to roster employees.
    """
    roster = employees.select(*IDENTITY_COLUMNS, *extra_columns)
    if not fits_broadcast(roster):
        candidates = materialize(
            events.orderBy(*sort_keys).limit(n + _EXTRA_CANDIDATE_EVENTS),
            "leading-events",
        )
        matched_events = candidates.drop("department").join(roster, "employee_id")
        if matched_events.count() >= n:
            return matched_events.orderBy(*sort_keys).limit(n)
    return (
        join_roster_to_events(events, employees, *extra_columns)
        .orderBy(*sort_keys)
        .limit(n)
    )
