"""Incrementally update the stored access log with new and corrected events."""

from pyspark.sql import DataFrame

from watchpost.operators.prepare import collapse_repeats, prepare_access_logs
from watchpost.sources.publishing import publishing
from watchpost.sources.repeats import resolve_duplicates
from watchpost.sources.schemas import ACCESS_LOGS, STRING, schema
from watchpost.sources.scratch import materialize, materialize_with_metrics
from watchpost.sources.store import Batch, Store, Table
from watchpost.sources.tables import write_table

# origin is "kept" (initial load), "corrected" (initial row since replaced) or "added" (new row).
LOG = Table("access_logs", schema(ACCESS_LOGS, origin=STRING), key=("log_id",))
_IS_FROM_FEED = "origin != 'kept'"


def publish_prepared_feed(
    feed: DataFrame, employees: DataFrame, catalog: DataFrame, output_dir: str
) -> DataFrame:
    """Prepare the full feed and publish it as ``access_logs``, replacing any previous version."""
    with publishing(feed.sparkSession, output_dir) as folder:
        return write_table(
            prepare_access_logs(feed, employees, catalog), f"{folder}/access_logs"
        )


def initialize_log(store: Store, logs: DataFrame) -> bool:
    """Deduplicate and store the initial log, unless the store is already initialized."""

    def write_initial_log(batch: Batch) -> None:
        events = resolve_duplicates(logs, LOG.key, collapse_repeats)
        batch.write(LOG, events.selectExpr("*", "'kept' AS origin"))

    return store.apply(write_initial_log, name="initial")


def _drop_unchanged_events(
    store: Store, events: DataFrame, redelivered: DataFrame
) -> DataFrame:
    """Drop events whose id is in ``redelivered`` and that match the stored row in every column."""
    stored = store.read(LOG, matching=materialize(redelivered, "redelivered"))
    stored = materialize(stored.filter(_IS_FROM_FEED), "delivered-before")
    join_conditions = [
        events[name].eqNullSafe(stored[name]) for name in LOG.schema.names
    ]
    return events.join(stored, join_conditions, "left_anti")


def merge_into_log(store: Store, name: str, logs: DataFrame) -> bool:
    """Upsert a named batch of prepared events, which must be unique by ``log_id``.

    An incoming event overwrites every column of the stored row with the same id, regardless of age.
    Only new and changed events are written. Only ``log_id`` and ``origin`` are read from the stored
    log, except for redelivered events. Returns False if the batch was already applied.
    """

    def upsert(batch: Batch) -> None:
        # Materialize for accurate size stats, so Spark can broadcast the ids and not shuffle the log.
        incoming = materialize(logs, "delivery")
        stored = store.read(LOG, matching=incoming.select("log_id"))
        existing, metrics = materialize_with_metrics(
            stored.select("log_id", "origin"),
            "known",
            redelivered=f"count_if({_IS_FROM_FEED})",
        )
        corrected = existing.filter("origin != 'added'").selectExpr(
            "log_id", "'corrected' AS origin"
        )
        merged = incoming.join(corrected, "log_id", "left").fillna({"origin": "added"})
        if metrics["redelivered"]:
            merged = _drop_unchanged_events(
                store, merged, existing.filter(_IS_FROM_FEED).select("log_id")
            )
        batch.write(LOG, merged)

    return store.apply(upsert, name)
