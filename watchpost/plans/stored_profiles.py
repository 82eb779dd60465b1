"""Incrementally update the stored employee profiles.

Each profile is derived from stored partial aggregates. New events are aggregated separately and
merged in. A maximum cannot be retracted, so when a correction replaces an event, that employee's
aggregates are recomputed from the stored events. Unaffected profiles are neither read nor written.
"""

from pyspark.sql import DataFrame

from watchpost.functions.events import HAS_EMPLOYEE
from watchpost.operators.joins import attach
from watchpost.operators.prepare import collapse_repeats
from watchpost.operators.profiles import (
    RESOURCE_GROUP_KEYS,
    PROFILE_AGGS,
    aggregate_employee_events,
    merge_partial_aggregates,
    build_profiles_from_aggregates,
)
from watchpost.sources import schemas
from watchpost.sources.schemas import select_fields, schema
from watchpost.sources.scratch import materialize, materialize_with_metrics
from watchpost.sources.store import Batch, Store, Table

PROFILE_EVENT_SCHEMA = select_fields(
    schemas.SCORED_EVENTS,
    "log_id",
    "employee_id",
    "is_weekend",
    "is_after_hours",
    "resource_type",
    "sensitivity_level",
    "action",
    "location",
    "download_size_mb",
    "access_failed",
    "rule_score",
)

EVENTS = Table("events", PROFILE_EVENT_SCHEMA, key=("log_id",))
RESOURCE_AGGREGATES = Table(
    "tallies",
    schema(
        select_fields(PROFILE_EVENT_SCHEMA, *RESOURCE_GROUP_KEYS),
        select_fields(schemas.PROFILES, *PROFILE_AGGS),
    ),
    key=RESOURCE_GROUP_KEYS,
)
PROFILES = Table("profiles", schemas.PROFILES, key=("employee_id",))


def add_to_profiles(store: Store, batch: Batch, events: DataFrame) -> None:
    """Merge scored events into their employees' profiles. The events must be new to the store."""
    stored_aggs = store.read(
        RESOURCE_AGGREGATES, matching=events.select("employee_id").distinct()
    )
    aggs = merge_partial_aggregates(
        aggregate_employee_events(events, RESOURCE_GROUP_KEYS).unionByName(stored_aggs)
    )
    batch.write(
        PROFILES, build_profiles_from_aggregates(batch.write(RESOURCE_AGGREGATES, aggs))
    )


def _apply_profile_corrections(
    store: Store, batch: Batch, events: DataFrame, replaced: DataFrame
) -> None:
    """Merge events into the profiles, recomputing those of employees with ``replaced`` events."""
    recompute_ids = replaced.select("employee_id").distinct()
    history = attach(store.read(EVENTS), recompute_ids, "employee_id")
    current_events = events.unionByName(history.join(replaced, "log_id", "left_anti"))
    append_only_ids = (
        events.select("employee_id")
        .distinct()
        .join(recompute_ids, "employee_id", "left_anti")
    )
    aggs = aggregate_employee_events(current_events, RESOURCE_GROUP_KEYS).unionByName(
        store.read(RESOURCE_AGGREGATES, matching=append_only_ids)
    )
    stale_keys = store.read(RESOURCE_AGGREGATES, matching=recompute_ids).select(
        *RESOURCE_GROUP_KEYS
    )
    aggs = batch.write(
        RESOURCE_AGGREGATES, merge_partial_aggregates(aggs), remove=stale_keys
    )
    batch.write(PROFILES, build_profiles_from_aggregates(aggs), remove=recompute_ids)


def refresh_profiles(store: Store, name: str, events: DataFrame) -> bool:
    """Apply a named batch of scored events to ``PROFILES``. Return False if already applied.

    Events are deduplicated and upserted by ``log_id``. The first batch serves as the initial load.
    Events identical to their stored row are dropped before anything is written.
    """

    def refresh(batch: Batch) -> None:
        incoming = collapse_repeats(events.selectExpr(*PROFILE_EVENT_SCHEMA.names))
        if not store.parts(EVENTS):
            add_to_profiles(store, batch, batch.write(EVENTS, incoming))
            return
        incoming = materialize(incoming, "delivery")
        stored = materialize(
            store.read(EVENTS, matching=incoming.select("log_id")), "known"
        )
        incoming = batch.write(EVENTS, incoming.subtract(stored))
        replaced = stored.filter(HAS_EMPLOYEE).join(incoming, "log_id", "left_semi")
        replaced = replaced.select("log_id", "employee_id")
        replaced, metrics = materialize_with_metrics(
            replaced, "replaced", events="count(*)"
        )
        if metrics["events"]:
            _apply_profile_corrections(store, batch, incoming, replaced)
        else:
            add_to_profiles(store, batch, incoming)

    return store.apply(refresh, name)
