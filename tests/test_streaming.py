"""Tests for the streaming monitors under restarts, duplicates and out-of-order delivery."""

from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_data
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    column_values,
    database,
    expected,
    create_df,
    run_cases_concurrently,
    to_tuples,
)
from watchpost.queries.inputs import Inputs
from watchpost.sources.schemas import ACCESS_FEED
from watchpost.sources.scratch import new_scratch_path
from watchpost.sources.store import Store
from watchpost.sources.tables import create_default_catalog
from watchpost.streaming.aggregates import (
    HourlyDepartmentRisk,
    LiveProfiles,
    LiveSessions,
)
from watchpost.streaming.events import ExfiltrationAlerts, ScoredLog, WatchlistActivity
from watchpost.streaming.failures import BreachAlerts, BruteForceAlerts
from watchpost.streaming.monitor import BoundedLatenessMonitor
from watchpost.streaming.volumes import MonthlyVolumeAlerts

MONITORS = {
    "stream_score_events": (ScoredLog, "employees", "catalog"),
    "stream_employee_profiles": (LiveProfiles, "catalog"),
    "stream_hourly_department_risk": (HourlyDepartmentRisk, "employees", "catalog"),
    "stream_brute_force_alerts": (BruteForceAlerts,),
    "stream_exfiltration_alerts": (ExfiltrationAlerts, "employees", "catalog"),
    "stream_monthly_volume_alerts": (MonthlyVolumeAlerts,),
    "stream_access_sessions": (LiveSessions, "catalog"),
    "stream_breach_alerts": (BreachAlerts,),
    "stream_watchlist_activity": (WatchlistActivity, "catalog"),
}


@pytest.fixture
def feed_dir(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def state_dir(tmp_path):
    return str(tmp_path / "state")


def write_feed_file(feed_dir, events):
    file_name = f"{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(ACCESS_FEED, events), feed_dir / file_name)


def make_event(log_id, event_time, received_at=None, **fields):
    timestamps = {"timestamp": event_time, "received_at": received_at or event_time}
    return {"log_id": log_id, "employee_id": "ann", **timestamps, **fields}


def process_batches(monitor, *batches):
    for events in batches:
        monitor.process(create_df(monitor.spark, ACCESS_FEED, events))
    return monitor.results()


@pytest.fixture(scope="module")
def restarted_monitors(request, spark, awkward_dir, tmp_path_factory):
    """Run each monitor on the feed followed by some duplicates, restarting it for every batch."""
    base_dir = tmp_path_factory.mktemp("restarts")
    sorted_events = sorted(
        awkward_data.tables()["access_feed"], key=lambda row: row["received_at"]
    )

    def run_monitor(name):
        inputs, (monitor_cls, *tables), feed_dir = (
            Inputs(spark, awkward_dir),
            MONITORS[name],
            base_dir / name,
        )
        feed_dir.mkdir()
        for events in [
            *batched(sorted_events, len(sorted_events) // 3 + 1),
            sorted_events[::9],
        ]:
            write_feed_file(feed_dir, events)
            monitor = monitor_cls(
                spark,
                f"{feed_dir}-state",
                *(getattr(inputs, table) for table in tables),
            )
            if monitor_cls is WatchlistActivity:
                monitor.publish_scores(inputs.risk)
            monitor.catch_up(str(feed_dir))
        return monitor

    return run_cases_concurrently(request, run_monitor)


@pytest.mark.parametrize("name", MONITORS)
def test_restarts_and_duplicates_do_not_affect_results(
    request, spark, awkward_dir, restarted_monitors, name
):
    monitor = restarted_monitors[request.node.nodeid].result()
    assert_same_rows(monitor.results(), expected(spark, awkward_dir, name))
    if isinstance(monitor, BoundedLatenessMonitor):
        late_events_sql = "SELECT DISTINCT * FROM access_feed WHERE received_at > timestamp + INTERVAL 1 DAY"
        assert_same_rows(
            monitor.late_events(),
            database(awkward_dir).sql(late_events_sql).to_arrow_table(),
        )


@pytest.mark.parametrize("committed", [False, True])
def test_batch_retried_after_crash_is_applied_exactly_once(
    spark, feed_dir, state_dir, monkeypatch, committed
):
    write_feed_file(feed_dir, [make_event("1", at()), make_event("2", at(hours=1))])
    original_commit = Store._commit

    def simulate_crash(*args):
        if committed:
            original_commit(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "_commit", simulate_crash)
        LiveProfiles(spark, state_dir, create_default_catalog(spark)).catch_up(
            str(feed_dir)
        )
    profiles_df = LiveProfiles(
        spark, state_dir, create_default_catalog(spark)
    ).catch_up(str(feed_dir))
    assert column_values(profiles_df, "total_events") == [2]


def test_running_monitor_processes_new_files(spark, feed_dir, state_dir):
    monitor = BruteForceAlerts(spark, state_dir)
    query = monitor.start(str(feed_dir))
    try:
        snapshots = []
        for minutes in ([30, 40], [50], [10]):
            write_feed_file(
                feed_dir,
                [
                    make_event(str(m), at(minutes=m), access_failed=True)
                    for m in minutes
                ],
            )
            query.processAllAvailable()
            snapshots.append(to_tuples(monitor.results(), "fail_count", "triggered_at"))
    finally:
        query.stop()
    assert snapshots == [[], [(3, at(minutes=50))], [(4, at(minutes=40))]]


def test_replay_runs_in_multiple_batches(spark, sample_dir, state_dir):
    inputs = Inputs(spark, sample_dir)
    monitor = ScoredLog(spark, state_dir, inputs.employees, inputs.catalog)
    monitor.replay(inputs.feed)
    assert len(monitor.store.parts(monitor.ledger)) == 3


def test_event_between_two_sessions_merges_them(spark, state_dir):
    monitor = LiveSessions(spark, state_dir, create_default_catalog(spark))
    assert (
        process_batches(
            monitor, [make_event("1", at()), make_event("3", at(minutes=60))]
        ).count()
        == 2
    )
    lateness_cutoff = at(minutes=30, hours=24)
    sessions_df = process_batches(
        monitor, [make_event("2", at(minutes=30), lateness_cutoff)]
    )
    assert to_tuples(sessions_df, "session_start", "session_end", "event_count") == [
        (at(), at(minutes=60), 3)
    ]


def test_old_duplicate_does_not_extend_lookback_or_rewrite_sessions(spark, state_dir):
    earliest_times = []

    class LiveSessionsSpy(LiveSessions):
        def update(self, batch, events, earliest):
            earliest_times.append(earliest)
            super().update(batch, events, earliest)

    history = [make_event(str(hour), at(hours=hour)) for hour in range(0, 100, 2)]
    monitor = LiveSessionsSpy(spark, state_dir, create_default_catalog(spark))
    sessions_df = process_batches(
        monitor, history, [history[0], make_event("new", at(hours=91), at(hours=99))]
    )
    assert sessions_df.count() == 51 and earliest_times == [at(), at(hours=91)]
    assert [part.rows for part in monitor.store.parts(monitor.sessions)] == [50, 1]


def test_scratch_files_are_removed_and_compacted_parts_are_listed_as_unused(
    no_broadcast, state_dir
):
    scratch_dir = Path(
        new_scratch_path(no_broadcast, "probe").removeprefix("file:")
    ).parent
    paths_before = set(scratch_dir.iterdir())
    monitor = BruteForceAlerts(no_broadcast, state_dir)
    process_batches(
        monitor,
        *([make_event(str(n), at(minutes=n), access_failed=True)] for n in range(2)),
    )
    assert set(scratch_dir.iterdir()) == paths_before
    old_part_paths = [
        f"{state_dir}/{part.folder}" for part in monitor.store.parts(monitor.ledger)
    ]
    assert monitor.store.unused_paths() == []
    monitor.store.compact(monitor.ledger)
    assert monitor.store.unused_paths() == old_part_paths


def test_failures_arriving_after_transfer_trigger_breach_alert(spark, state_dir):
    transfer = make_event("T", at(), action="COPY", access_failed=False)
    minutes = [-30.001, -30, -1, 0, -5]
    *initial_failures, final_failure = (
        make_event(str(m), at(minutes=m), at(hours=5), access_failed=True)
        for m in minutes
    )
    monitor = BreachAlerts(spark, state_dir)
    assert process_batches(monitor, [transfer], initial_failures).isEmpty()
    alerts_df = process_batches(monitor, [final_failure])
    assert to_tuples(
        alerts_df, "log_id", "prior_failures", "first_failure", "last_failure"
    ) == [("T", 3, at(minutes=-30), at(minutes=-1))]


def test_threshold_crossing_transfer_is_determined_by_event_time(spark, state_dir):
    def make_copy_batch(log_id, size_mb, event_time, received_at=None):
        return [
            make_event(log_id, event_time, received_at, action="COPY", size_mb=size_mb)
        ]

    def get_alerts(*batches):
        return to_tuples(
            process_batches(monitor, *batches), "total_mb", "crossing_log_id"
        )

    monitor = MonthlyVolumeAlerts(spark, state_dir)
    assert (
        get_alerts(
            make_copy_batch("a", 499.7, at())
            + make_copy_batch("b", 0.1, at())
            + make_copy_batch("c", 0.2, at(days=5))
        )
        == []
    )
    assert get_alerts(make_copy_batch("d", 0.01, at(days=5, hours=1))) == [
        (500.01, "d")
    ]
    assert get_alerts(make_copy_batch("e", 0.1, at(days=4.5), at(days=5.5))) == [
        (500.11, "c")
    ]
    assert get_alerts(make_copy_batch("f", 1e300, at(days=20))) == [
        (pytest.approx(1e300), "c")
    ]


def test_watchlist_requires_published_scores(spark, state_dir):
    with pytest.raises(RuntimeError, match="publish"):
        process_batches(
            WatchlistActivity(spark, state_dir, create_default_catalog(spark)),
            [make_event("1", at())],
        )
