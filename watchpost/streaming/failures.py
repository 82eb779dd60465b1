"""Monitors that raise and update alerts on failed access attempts."""

from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame

from watchpost.functions.calendar import EVENT_DAY
from watchpost.functions.events import HAS_EMPLOYEE
from watchpost.functions.sql import columns, literal
from watchpost.operators.bursts import (
    ATTEMPT_COLUMNS,
    IS_FAILURE_OR_TRANSFER,
    detect_transfers_after_failures,
)
from watchpost.operators.reports.access import count_daily_failures
from watchpost.sources.schemas import (
    ACCESS_FEED,
    DATE,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    select_fields,
    schema,
)
from watchpost.sources.store import Batch, Table
from watchpost.streaming.monitor import BoundedLatenessMonitor, define_event_table

_ATTEMPT_SCHEMA = select_fields(ACCESS_FEED, *ATTEMPT_COLUMNS, "access_failed")


@dataclass
class BruteForceAlerts(BoundedLatenessMonitor):
    """Upserts one alert per account and day with ``at_least`` or more failed attempts.

    ``triggered_at`` is the timestamp of the failure that reached the threshold, in event-time order.
    """

    at_least: int = 3

    ledger = define_event_table("failures", _ATTEMPT_SCHEMA)
    alerts = Table(
        "alerts",
        schema(
            employee_id=STRING,
            event_date=DATE,
            fail_count=LONG,
            window_start=TIMESTAMP_NTZ,
            window_end=TIMESTAMP_NTZ,
            triggered_at=TIMESTAMP_NTZ,
            distinct_ips=LONG,
            distinct_resources=LONG,
        ),
        key=("employee_id", "event_date"),
        clock="window_end",
    )

    def select(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.filter(f"access_failed AND {HAS_EMPLOYEE}")

    def update(
        self, batch: Batch, events_df: DataFrame, min_event_time: datetime
    ) -> None:
        day_start = datetime.combine(min_event_time, time.min)
        failures_df = self.with_history(
            events_df, day_start, f"{EVENT_DAY} >= date(first_new)"
        )
        failures_df = failures_df.withColumns(columns(event_date=EVENT_DAY))
        join_keys = list(self.alerts.key)
        row_number_expr = "row_number() OVER (PARTITION BY employee_id, event_date ORDER BY timestamp)"
        triggers_df = (
            failures_df.withColumns(columns(place=row_number_expr))
            .filter(f"place = {literal(self.at_least)}")
            .selectExpr(*join_keys, "timestamp AS triggered_at")
        )
        alerts_df = count_daily_failures(failures_df, self.at_least).join(
            triggers_df, join_keys
        )
        batch.write(self.alerts, self.store.changed(self.alerts, alerts_df, day_start))

    def results(self) -> DataFrame:
        return self.store.read(self.alerts)


@dataclass
class BreachAlerts(BoundedLatenessMonitor):
    """Upserts one alert per successful transfer preceded by repeated failures within ``window``.

    A failure that arrives out of order, after the transfer, still raises or updates the alert.
    """

    window: timedelta = timedelta(minutes=30)
    at_least: int = 3

    ledger = define_event_table("attempts", _ATTEMPT_SCHEMA)
    alerts = Table(
        "alerts",
        schema(
            select_fields(ACCESS_FEED, "log_id", "employee_id", "timestamp"),
            select_fields(ACCESS_FEED, "resource_type", "action", "ip_address"),
            prior_failures=LONG,
            first_failure=TIMESTAMP_NTZ,
            last_failure=TIMESTAMP_NTZ,
        ),
        key=("log_id",),
        clock="timestamp",
    )

    def select(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.filter(IS_FAILURE_OR_TRANSFER)

    def update(
        self, batch: Batch, events_df: DataFrame, min_event_time: datetime
    ) -> None:
        # Transfers before an account's first new event are unaffected, but earlier failures
        # can still fall within a later transfer's lookback window.
        history_filter = f"timestamp >= if(access_failed, first_new - {literal(self.window)}, first_new)"
        attempts_df = self.with_history(
            events_df, min_event_time - self.window, history_filter
        )
        alerts_df = detect_transfers_after_failures(
            attempts_df, self.window, self.at_least
        )
        batch.write(
            self.alerts, self.store.changed(self.alerts, alerts_df, min_event_time)
        )

    def results(self) -> DataFrame:
        return self.store.read(self.alerts)
