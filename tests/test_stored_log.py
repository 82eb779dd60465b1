"""Tests for which rows the stored log shuffles and writes when it is too large to broadcast."""

from pyspark.sql.functions import col

from tests.support import assert_same_rows, create_df, to_tuples
from watchpost.plans import stored_log
from watchpost.sources.repeats import resolve_duplicates
from watchpost.sources.schemas import ACCESS_LOGS
from watchpost.sources.scratch import materialize
from watchpost.sources.store import Store


def events(spark, ids, action="VIEW"):
    rows = (
        {"log_id": event_id and f"L{event_id}", "action": action} for event_id in ids
    )
    return materialize(create_df(spark, ACCESS_LOGS, rows), "events")


def test_initialize_log_shuffles_only_duplicate_events(
    all_large, tmp_path, monkeypatch
):
    shuffled_counts = []
    original_collapse = stored_log.collapse_repeats

    def collapse_spy(df):
        shuffled_counts.append(df.count())
        return original_collapse(df)

    monkeypatch.setattr(stored_log, "collapse_repeats", collapse_spy)
    store = Store(all_large, str(tmp_path))
    logs_df = events(all_large, [*range(1, 500), 7, 7, 9])
    stored_log.initialize_log(store, logs_df)
    assert shuffled_counts == [5]
    assert_same_rows(store.read(stored_log.LOG).drop("origin"), logs_df.distinct())


def test_resolve_duplicates_handles_null_keys_and_conflicting_rows(all_large):
    logs_df = events(all_large, [None, None, 1, 2, 2, 3]).union(
        events(all_large, [None, 3], "COPY")
    )
    deduplicated_df = resolve_duplicates(logs_df, ["log_id"], lambda df: df.distinct())
    assert_same_rows(deduplicated_df, logs_df.distinct())


def test_merge_handles_out_of_order_ids_and_writes_only_changes(all_large, tmp_path):
    store = Store(all_large, str(tmp_path))
    stored_log.initialize_log(store, events(all_large, range(2, 100, 2)))
    stored_log.merge_into_log(store, "first", events(all_large, [2, 3, 5]))
    second_batch_df = events(all_large, [2, 3]).union(events(all_large, [4, 5], "COPY"))
    stored_log.merge_into_log(store, "second", second_batch_df)

    log_df = store.read(stored_log.LOG)
    assert [part.rows for part in store.parts(stored_log.LOG)] == [
        49,
        3,
        2,
    ] and log_df.count() == 51
    assert sorted(
        to_tuples(log_df.filter(col("origin") != "kept"), "log_id", "action", "origin")
    ) == [
        ("L2", "VIEW", "corrected"),
        ("L3", "VIEW", "added"),
        ("L4", "COPY", "corrected"),
        ("L5", "COPY", "added"),
    ]
