"""Streaming monitors that incrementally merge micro-batch aggregates into stored aggregates."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from watchpost.functions.calendar import EVENT_HOUR
from watchpost.functions.events import (
    HAS_EMPLOYEE,
    HIGH_RISK_EVENT_COUNT,
    TOTAL_MB_OR_ZERO,
)
from watchpost.functions.numeric import exact_sum
from watchpost.functions.sql import named_columns
from watchpost.operators.prepare import attach_department, derive_risk_factors
from watchpost.operators.rules import score_events
from watchpost.operators.sessions import (
    SESSION_GAP,
    build_activity_spans,
    assign_session_ids,
    aggregate_sessions,
)
from watchpost.plans.stored_profiles import (
    PROFILE_EVENT_SCHEMA,
    PROFILES,
    add_to_profiles,
)
from watchpost.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    SCORED_EVENTS,
    STRING,
    TIMESTAMP_NTZ,
    select_fields,
    schema,
)
from watchpost.sources.store import Batch, Table
from watchpost.streaming.monitor import (
    Monitor,
    BoundedLatenessMonitor,
    define_event_table,
)


@dataclass
class LiveProfiles(Monitor):
    """Incrementally updates each account's behavioural profile, with no limit on event lateness."""

    catalog: DataFrame

    ledger = define_event_table("counted_events", PROFILE_EVENT_SCHEMA)

    def select(self, feed_df: DataFrame) -> DataFrame:
        enriched_df = derive_risk_factors(feed_df.filter(HAS_EMPLOYEE), self.catalog)
        return score_events(enriched_df, self.policy)

    def update(
        self, batch: Batch, events_df: DataFrame, min_event_time: datetime
    ) -> None:
        add_to_profiles(self.store, batch, events_df)

    def results(self) -> DataFrame:
        return self.store.read(PROFILES)


@dataclass
class HourlyDepartmentRisk(BoundedLatenessMonitor):
    """Aggregates event risk by roster department and clock hour, including incomplete hours."""

    employees: DataFrame
    catalog: DataFrame

    ledger = define_event_table(
        "counted_events",
        select_fields(SCORED_EVENTS, "department", "download_size_mb", "rule_score"),
    )
    hours = Table(
        "hours",
        schema(
            hour_start=TIMESTAMP_NTZ,
            department=STRING,
            total_events=LONG,
            high_risk_events=LONG,
            avg_risk_score=DOUBLE,
            total_mb=DOUBLE,
            points=LONG,
        ),
        key=("hour_start", "department"),
        clock="hour_start",
    )

    def select(self, feed_df: DataFrame) -> DataFrame:
        enriched_df = derive_risk_factors(
            attach_department(feed_df, self.employees), self.catalog
        )
        return score_events(enriched_df, self.policy)

    def update(
        self, batch: Batch, events_df: DataFrame, min_event_time: datetime
    ) -> None:
        delta_df = events_df.groupBy(
            *named_columns(hour_start=EVENT_HOUR), "department"
        ).agg(
            *named_columns(
                total_events="count(*)",
                high_risk_events=HIGH_RISK_EVENT_COUNT,
                total_mb=TOTAL_MB_OR_ZERO,
                points="sum(rule_score)",
            )
        )
        since = min_event_time - timedelta(hours=1)
        existing_df = self.store.read(
            self.hours, since, matching=delta_df.select(*self.hours.key)
        )
        merged_df = (
            delta_df.unionByName(existing_df.drop("avg_risk_score"))
            .groupBy(*self.hours.key)
            .agg(
                *named_columns(
                    total_events="sum(total_events)",
                    high_risk_events="sum(high_risk_events)",
                    avg_risk_score="sum(points) / sum(total_events)",
                    total_mb=exact_sum("total_mb"),
                    points="sum(points)",
                )
            )
        )
        batch.write(self.hours, merged_df)

    def results(self) -> DataFrame:
        return self.store.read(self.hours).drop("points")


@dataclass
class LiveSessions(BoundedLatenessMonitor):
    """Sessionizes events, merging sessions when an out-of-order event closes the gap between them."""

    catalog: DataFrame
    gap: timedelta = SESSION_GAP

    ledger = define_event_table(
        "counted_events",
        select_fields(
            SCORED_EVENTS,
            "employee_id",
            "access_failed",
            "download_size_mb",
            "rule_score",
        ),
    )
    sessions = Table(
        "sessions",
        schema(
            employee_id=STRING,
            session_start=TIMESTAMP_NTZ,
            session_end=TIMESTAMP_NTZ,
            event_count=LONG,
            failed_attempts=LONG,
            total_mb=DOUBLE,
            max_rule_score=INT,
        ),
        key=("employee_id", "session_start"),
        clock="session_end",
    )

    def select(self, feed_df: DataFrame) -> DataFrame:
        enriched_df = derive_risk_factors(feed_df.filter(HAS_EMPLOYEE), self.catalog)
        return score_events(enriched_df, self.policy)

    def update(
        self, batch: Batch, events_df: DataFrame, min_event_time: datetime
    ) -> None:
        accounts_df = events_df.select("employee_id").distinct()
        existing_df = self.store.read(
            self.sessions, min_event_time - self.gap, accounts_df
        )
        spans_df = build_activity_spans(events_df, self.gap).selectExpr(
            "*", "TRUE AS is_new"
        )
        affected_df = (
            assign_session_ids(
                spans_df.unionByName(existing_df.selectExpr("*", "FALSE AS is_new")),
                self.gap,
            )
            .selectExpr(
                "*",
                "bool_or(is_new) OVER (PARTITION BY employee_id, session) AS touched",
            )
            .filter("touched")
        )
        batch.write(
            self.sessions,
            aggregate_sessions(affected_df),
            remove=affected_df.filter("NOT is_new"),
        )

    def results(self) -> DataFrame:
        return self.store.read(self.sessions)
