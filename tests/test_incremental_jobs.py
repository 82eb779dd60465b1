"""Tests for incremental jobs under replays, out-of-order batches and restarts."""

import pytest

from tests import awkward_data
from tests.support import (
    assert_same_rows,
    column_values,
    expected,
    create_df,
    published,
    to_tuples,
)
from watchpost.operators.prepare import prepare_access_logs
from watchpost.operators.profiles import employee_profiles
from watchpost.operators.rules import score_events
from watchpost.plans import log_exports, stored_log, stored_profiles, stored_roster
from watchpost.queries import ingest
from watchpost.queries.inputs import Inputs
from watchpost.sources.feed import split_by_received_at
from watchpost.sources.schemas import ACCESS_LOGS
from watchpost.sources.store import Batch, Store


@pytest.fixture
def data(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a function that reopens the store to simulate a job restart."""
    return lambda: Store(spark, str(tmp_path))


def test_export_lines_are_processed_exactly_once(spark, awkward_dir, data, reopen):
    lines = data.table("access_log_lines")
    log_exports.load_log_exports(reopen(), lines.filter("file_name = '0.csv'"))
    log_exports.load_log_exports(reopen(), lines)
    counts = log_exports.load_log_exports(reopen(), lines)

    assert sorted(to_tuples(counts)) == [("0.csv", 3, 2, 2), ("1.csv", 1, 0, 5)]
    loaded_df = reopen().read(log_exports.EVENTS).drop("file_name")
    assert_same_rows(loaded_df, expected(spark, awkward_dir, "load_access_log_csv"))
    quarantine_df = reopen().read(log_exports.QUARANTINE)
    assert len(column_values(quarantine_df, "reason")) == 7 and all(
        column_values(quarantine_df, "reason")
    )
    assert quarantine_df.drop("reason").subtract(lines).isEmpty()


def test_incremental_export_load_matches_full_load(spark, awkward_dir, data, reopen):
    lines = data.table("access_log_lines")
    log_exports.load_log_exports(reopen(), lines.filter("line_id % 2 = 1"))
    counts = log_exports.load_log_exports(reopen(), lines)
    assert sorted(to_tuples(counts)) == [("0.csv", 3, 2, 2), ("1.csv", 1, 0, 5)]
    log_exports.load_log_exports(reopen(), lines)
    assert reopen().version == 2
    loaded_df = reopen().read(log_exports.EVENTS).drop("file_name")
    assert_same_rows(loaded_df, expected(spark, awkward_dir, "load_access_log_csv"))


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (ingest.merge_feed_into_logs, [stored_log.LOG]),
        (
            ingest.incremental_profile_refresh,
            [stored_profiles.EVENTS, stored_profiles.PROFILES],
        ),
    ],
)
def test_single_new_event_writes_one_row(
    spark, awkward_dir, reopen, tmp_path_factory, job, tables
):
    source_tables = awkward_data.tables()
    feed = source_tables["access_feed"]
    extended_feed = [
        *feed,
        feed[0] | {"log_id": "one more", "employee_id": awkward_data.HOT_EMPLOYEE_ID},
    ]
    tmp_dir = tmp_path_factory.mktemp("grown")
    extended_dir = awkward_data.write_tables(
        tmp_dir, source_tables | {"access_feed": extended_feed}
    )
    job(spark, awkward_dir, reopen().root)
    store_before = reopen()
    assert_same_rows(
        job(spark, extended_dir, store_before.root),
        expected(spark, extended_dir, job.__name__),
    )
    for table in tables:
        assert [
            part.rows
            for part in reopen().parts(table)[len(store_before.parts(table)) :]
        ] == [1]


def test_invalid_roster_lines_are_quarantined_with_reason(spark, data, tmp_path):
    stored_roster.load_roster_exports(data.table("roster_lines"), str(tmp_path))
    quarantine_df = published(spark, tmp_path, "quarantine").orderBy("line_id")
    assert column_values(quarantine_df, "reason") == [
        "wrong number of fields",
        "invalid hire_date",
    ]
    assert column_values(quarantine_df, "line")[0] == "junk"


def test_stale_roster_export_does_not_overwrite_newer_export(
    spark, awkward_dir, data, reopen
):
    stored_roster.initialize_roster(reopen(), data.employees)
    for day in (21, 7, 14, 7):
        export_df = data.table("roster_lines").filter(f"day(exported_on) = {day}")
        stored_roster.apply_roster_exports(reopen(), export_df)
    stored_roster.initialize_roster(reopen(), data.employees)
    roster = stored_roster.diff_roster(reopen(), data.employees)
    assert_same_rows(roster, expected(spark, awkward_dir, "roster_upsert"))
    assert sorted(
        column_values(reopen().read(stored_roster.QUARANTINE), "line_id")
    ) == [2, 3]


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, data, reopen):
    stored_log.initialize_log(reopen(), data.logs)
    batches = {
        batch_id: prepare_access_logs(feed, data.employees, data.catalog)
        for batch_id, feed in split_by_received_at(data.feed, 3)
    }
    for batch_id in reversed(batches):
        assert stored_log.merge_into_log(reopen(), batch_id, batches[batch_id])
    assert not stored_log.merge_into_log(reopen(), batch_id, batches[batch_id])
    assert stored_log.merge_into_log(reopen(), "delivered again", batches[batch_id])

    assert reopen().applied == ["initial", *reversed(batches), "delivered again"]
    merged_df = reopen().read(stored_log.LOG)
    assert_same_rows(merged_df, expected(spark, awkward_dir, "merge_feed_into_logs"))


def create_scored_transfers(spark, rows):
    columns = ("log_id", "employee_id", "resource_type", "download_size_mb")
    return score_events(
        create_df(spark, ACCESS_LOGS, (dict(zip(columns, row)) for row in rows))
    )


def test_corrections_lower_maxima_and_can_remove_a_profile(spark, reopen):
    unchanged = [
        ("1", "ann", "Wiki", 1.0),
        ("2", "idle", None, 2.0),
        ("3", "cy", None, 3.0),
    ]
    incorrect = [
        ("4", "ann", "Payroll", 900.0),
        ("5", "bo", "Wiki", 5.0),
        ("6", None, "Wiki", 6.0),
    ]
    corrected = [
        ("4", "ann", "Wiki", 0.5),
        ("5", "cy", None, 5.0),
        ("6", "di", "Wiki", None),
    ]
    stored_profiles.refresh_profiles(
        reopen(),
        "initial",
        create_scored_transfers(spark, unchanged + incorrect + incorrect),
    )
    for batch_id in ("corrections", "corrections", "the same corrections again"):
        stored_profiles.refresh_profiles(
            reopen(), batch_id, create_scored_transfers(spark, corrected)
        )

    store = reopen()
    recomputed_df = employee_profiles(
        create_scored_transfers(spark, unchanged + corrected)
    )
    assert_same_rows(store.read(stored_profiles.PROFILES), recomputed_df)
    latest_part_path = (
        f"{store.root}/{store.parts(stored_profiles.PROFILES)[-1].folder}"
    )
    assert "idle" not in column_values(
        spark.read.parquet(latest_part_path), "employee_id"
    )


def test_retry_after_interrupted_refresh_does_not_double_count(
    spark, reopen, monkeypatch
):
    first_df = create_scored_transfers(spark, [("1", "ann")])
    second_df = create_scored_transfers(spark, [("2", "ann")])
    stored_profiles.refresh_profiles(reopen(), "first", first_df)
    original_write = Batch.write

    def fail_on_profiles_write(batch, table, *args, **kwargs):
        if table == stored_profiles.PROFILES:
            raise InterruptedError
        return original_write(batch, table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Batch, "write", fail_on_profiles_write)
        stored_profiles.refresh_profiles(reopen(), "second", second_df)
    assert stored_profiles.refresh_profiles(reopen(), "second", second_df)
    assert column_values(reopen().read(stored_profiles.PROFILES), "total_events") == [2]
