"""Ingest CSV exports and the collector feed into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from watchpost.operators import prepare
from watchpost.operators.rules import score_events
from watchpost.plans import log_exports, stored_log, stored_profiles, stored_roster
from watchpost.queries.inputs import Inputs
from watchpost.sources.feed import split_by_received_at
from watchpost.sources.scratch import new_scratch_path
from watchpost.sources.store import Store


def load_access_log_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the access log exports, quarantine malformed lines, and return typed valid records."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "log-exports")
    store = Store(spark, folder)
    log_exports.load_log_exports(store, data.table("access_log_lines"))
    return store.read(log_exports.EVENTS).drop("file_name")


def load_roster_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the roster exports, quarantine malformed lines, and return typed valid records."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "roster-exports")
    lines = data.table("roster_lines")
    return stored_roster.load_roster_exports(lines, folder)


def prepare_access_logs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Convert the feed to deduplicated access log rows, then write and return them."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "prepared")
    return stored_log.publish_prepared_feed(
        data.feed, data.employees, data.catalog, folder
    )


def merge_feed_into_logs(
    spark: SparkSession, data_dir: str, folder: str | None = None, batches: int = 2
) -> DataFrame:
    """Initialize the log, upsert the feed in batches, and return the log with each row's origin."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "stored-log")
    store = Store(spark, folder)
    stored_log.initialize_log(store, data.logs)
    for batch_name, feed_batch in split_by_received_at(data.feed, batches):
        logs = prepare.prepare_access_logs(feed_batch, data.employees, data.catalog)
        stored_log.merge_into_log(store, batch_name, logs)
    return store.read(stored_log.LOG)


def roster_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Initialize the roster, upsert the exports, and return it with each row's change type."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "stored-roster")
    store = Store(spark, folder)
    stored_roster.initialize_roster(store, data.employees)
    stored_roster.apply_roster_exports(store, data.table("roster_lines"))
    return stored_roster.diff_roster(store, data.employees)


def incremental_profile_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None, batches: int = 2
) -> DataFrame:
    """Build profiles from the log, refresh them incrementally from the feed, and return them."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "stored-profiles")
    store = Store(spark, folder)
    stored_profiles.refresh_profiles(store, "initial", data.events)
    for batch_name, feed_batch in split_by_received_at(data.feed, batches):
        events = score_events(prepare.derive_risk_factors(feed_batch, data.catalog))
        stored_profiles.refresh_profiles(store, batch_name, events)
    return store.read(stored_profiles.PROFILES)
