"""Base classes for streaming jobs: exactly-once processing, late data handling and safe restarts.

Spark's watermarks drop rows depending on micro-batch boundaries, and its state store processes all
events for a hot key in a single task. Neither is acceptable for security monitoring, so a monitor
keeps its state in ``Store`` tables and updates them with the same skew-resistant operators as the
batch jobs:

- Each micro-batch is deduplicated against a ledger of processed events, then appended to it.
  Duplicates share the same ``received_at``, so only ledger batches from that time on are scanned.
- The job then updates only the keys affected by the new events. The lookback starts from the
  earliest new event, so a redelivered old event does not widen it.
- The ledger, late events and results are committed atomically. If Spark retries a micro-batch after
  a restart, either nothing was committed or all of its events are dropped as duplicates.
"""

import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from watchpost.functions.sql import literal, named_columns
from watchpost.operators.joins import attach
from watchpost.operators.prepare import collapse_repeats
from watchpost.plans.outputs import run_concurrently
from watchpost.policy import DEFAULT_POLICY, RiskPolicy
from watchpost.sources.feed import read_feed_stream, stage_feed_for_replay
from watchpost.sources.schemas import ACCESS_FEED, select_fields, schema
from watchpost.sources.scratch import (
    new_scratch_path,
    scratch_step,
    materialize_if_large,
)
from watchpost.sources.store import Batch, Store, Table

ALLOWED_LATENESS = timedelta(hours=24)

LATE_EVENTS = Table("late_events", ACCESS_FEED, clock="received_at")


def define_event_table(name: str, event_schema: StructType) -> Table:
    """Define a table of deduplicated events that can be queried by arrival time or event time."""
    required_fields = select_fields(ACCESS_FEED, "log_id", "timestamp", "received_at")
    return Table(
        name,
        schema(event_schema, required_fields),
        clock="greatest(timestamp, received_at)",
    )


@dataclass
class Monitor(ABC):
    """A streaming job that stores its tables and checkpoints under one directory."""

    spark: SparkSession
    folder: str
    policy: RiskPolicy = field(default=DEFAULT_POLICY, kw_only=True)

    ledger: ClassVar[Table]

    def __post_init__(self) -> None:
        self.store = Store(self.spark, self.folder)

    @abstractmethod
    def select(self, feed_df: DataFrame) -> DataFrame:
        """Return the feed events relevant to this job, with the columns in the ledger schema."""

    def update(
        self, batch: Batch, events_df: DataFrame, min_event_time: datetime
    ) -> None:
        """Update the results with new events, all of which occurred at or after ``min_event_time``.

        The default is a no-op, since the ledger itself serves as the result table.
        """

    def results(self) -> DataFrame:
        """Return the committed contents of the job's result table."""
        return self.store.read(self.ledger).drop("received_at")

    def start(
        self, feed_dir: str, files_per_batch: int | None = None, **trigger_options
    ) -> StreamingQuery:
        """Stream ``feed_dir`` from the last checkpoint, passing ``trigger_options`` to Spark."""
        writer = read_feed_stream(self.spark, feed_dir, files_per_batch).writeStream
        return (
            (writer.trigger(**trigger_options) if trigger_options else writer)
            .option("checkpointLocation", self._checkpoint(feed_dir))
            .foreachBatch(lambda delivery, _: self.process(delivery))
            .start()
        )

    def catch_up(self, feed_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files in ``feed_dir``, then stop and return the results."""
        self.start(feed_dir, files_per_batch, availableNow=True).awaitTermination()
        return self.results()

    def replay(self, feed_df: DataFrame, num_batches: int = 3) -> DataFrame:
        """Replay an archived feed as a series of micro-batches and return the results."""
        feed_dir = new_scratch_path(self.spark, "replay")
        return self.catch_up(
            feed_dir, stage_feed_for_replay(feed_df, feed_dir, num_batches)
        )

    def process(self, delivery: DataFrame) -> None:
        """Apply one micro-batch of raw feed rows atomically."""
        delivery.persist()
        try:
            min_received_at = delivery.selectExpr("min(received_at)").first()[0]
            if min_received_at is not None:
                with scratch_step(self.spark):
                    self.store.apply(
                        partial(self._apply, delivery=delivery, since=min_received_at)
                    )
        finally:
            delivery.unpersist()

    def _apply(self, batch: Batch, delivery: DataFrame, since: datetime) -> None:
        events_df = self._append_unseen(
            batch, self.ledger, self.select(delivery), since
        )
        if self.ledger in batch.parts:
            self.update(
                batch, events_df, events_df.selectExpr("min(timestamp)").first()[0]
            )

    def _append_unseen(
        self, batch: Batch, table: Table, events_df: DataFrame, since: datetime
    ) -> DataFrame:
        deduped_df = collapse_repeats(events_df.selectExpr(*table.schema.names))
        return batch.write(
            table, deduped_df.join(self.store.read(table, since), "log_id", "left_anti")
        )

    def _checkpoint(self, feed_dir: str) -> str:
        """Return a checkpoint path unique to ``feed_dir``, so backfills don't affect the live stream."""
        return (
            f"{self.folder}/checkpoints/{uuid.uuid5(uuid.NAMESPACE_URL, feed_dir).hex}"
        )


@dataclass
class BoundedLatenessMonitor(Monitor):
    """A monitor that routes events delayed by more than ``lateness`` to a late events table.

    This bounds how much history a micro-batch can affect.
    """

    lateness: timedelta = field(default=ALLOWED_LATENESS, kw_only=True)

    def late_events(self) -> DataFrame:
        """Return the deduplicated raw events that exceeded the allowed lateness."""
        return self.store.read(LATE_EVENTS)

    def with_history(
        self, events_df: DataFrame, since: datetime, history_filter: str
    ) -> DataFrame:
        """Union new events with the same accounts' stored events that match ``history_filter``.

        The filter may reference ``first_new``, the timestamp of the account's earliest new event.
        It must not match any event that occurred before ``since``.
        """
        accounts_df = events_df.groupBy("employee_id").agg(
            *named_columns(first_new="min(timestamp)")
        )
        recent_df = self.store.read(self.ledger, since)
        history_df = attach(
            recent_df, materialize_if_large(accounts_df, "accounts"), "employee_id"
        )
        return events_df.unionByName(
            history_df.filter(history_filter).drop("first_new")
        )

    def _apply(self, batch: Batch, delivery: DataFrame, since: datetime) -> None:
        is_late = f"received_at > timestamp + {literal(self.lateness)}"
        late_df = delivery.filter(is_late)
        on_time_df = delivery.filter(f"NOT {is_late}")
        run_concurrently(
            self.spark,
            partial(super()._apply, batch, on_time_df, since),
            partial(self._append_unseen, batch, LATE_EVENTS, late_df, since),
        )
