"""Append-only monitors that emit individual events exactly once, with no limit on lateness."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from watchpost.functions.events import is_exfiltration
from watchpost.operators.dashboard import active_alerts
from watchpost.operators.joins import attach
from watchpost.operators.prepare import (
    attach_department,
    derive_calendar,
    derive_risk_factors,
)
from watchpost.operators.roster import IDENTITY_COLUMNS, join_roster_to_events
from watchpost.operators.rules import score_events
from watchpost.sources import schemas
from watchpost.sources.schemas import SCORED_EVENTS, select_fields, schema
from watchpost.sources.scratch import materialize_if_large
from watchpost.sources.store import Table
from watchpost.streaming.monitor import Monitor, define_event_table

_WATCHLIST_SCORE_COLUMNS = ("final_risk_score", "risk_level", "is_anomaly")


@dataclass
class ScoredLog(Monitor):
    """Enriches and scores every event, and appends it to the scored log."""

    employees: DataFrame
    catalog: DataFrame

    ledger = define_event_table("scored_events", SCORED_EVENTS)

    def select(self, feed_df: DataFrame) -> DataFrame:
        enriched_df = derive_risk_factors(
            attach_department(feed_df, self.employees), self.catalog
        )
        return score_events(derive_calendar(enriched_df), self.policy)


@dataclass
class ExfiltrationAlerts(Monitor):
    """Appends large after-hours transfers of confidential data by roster employees to an outbox."""

    employees: DataFrame
    catalog: DataFrame
    above_mb: float = 50

    ledger = define_event_table(
        "outbox",
        schema(
            select_fields(SCORED_EVENTS, "log_id", "timestamp"),
            select_fields(schemas.EMPLOYEES, *IDENTITY_COLUMNS, "employment_status"),
            select_fields(SCORED_EVENTS, "resource_type", "action", "location"),
            download_mb=schemas.DOUBLE,
            rule_score=schemas.INT,
        ),
    )

    def select(self, feed_df: DataFrame) -> DataFrame:
        flagged_df = derive_risk_factors(feed_df, self.catalog).filter(
            is_exfiltration(self.above_mb)
        )
        alerts_df = join_roster_to_events(
            score_events(flagged_df, self.policy), self.employees, "employment_status"
        )
        return alerts_df.withColumnRenamed("download_size_mb", "download_mb")


@dataclass
class WatchlistActivity(Monitor):
    """Appends all events for employees with an active alert in the published risk scores."""

    catalog: DataFrame

    scores = Table("risk_scores", schemas.PUBLISHED_RISK_SCORES)
    ledger = define_event_table(
        "watched_events",
        schema(
            select_fields(
                SCORED_EVENTS,
                "log_id",
                "employee_id",
                "timestamp",
                "resource_type",
                "action",
            ),
            select_fields(SCORED_EVENTS, "location", "download_size_mb", "rule_score"),
            select_fields(schemas.EMPLOYEE_SCORES, *_WATCHLIST_SCORE_COLUMNS),
        ),
    )

    @property
    def has_scores(self) -> bool:
        return self.scores.name in self.store.applied

    def publish_scores(self, risk_scores_df: DataFrame) -> bool:
        """Store the risk score snapshot for this job. No-op if scores were already published."""
        return self.store.apply(
            lambda batch: batch.write(self.scores, risk_scores_df), self.scores.name
        )

    @property
    def watchlist(self) -> DataFrame:
        """The watchlisted employees and their scores. Not affected by incoming feed events."""
        if not self.has_scores:
            raise RuntimeError("publish the risk scores before starting the stream")
        alerts_df = active_alerts(self.store.read(self.scores))
        return materialize_if_large(
            alerts_df.select("employee_id", *_WATCHLIST_SCORE_COLUMNS), "watchlist"
        )

    def select(self, feed_df: DataFrame) -> DataFrame:
        watchlist_events_df = attach(feed_df, self.watchlist, "employee_id")
        return score_events(
            derive_risk_factors(watchlist_events_df, self.catalog), self.policy
        )
