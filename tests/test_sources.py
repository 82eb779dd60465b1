"""Tests for data directories, scratch files, feed splitting and the commit log."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, at, column_values, create_df
from watchpost.cli import main
from watchpost.queries.inputs import Inputs
from watchpost.sources.commits import CommitLog
from watchpost.sources.csv_files import read_published, write_csv
from watchpost.sources.feed import split_by_received_at, stage_feed_for_replay
from watchpost.sources.schemas import ACCESS_FEED
from watchpost.sources.scratch import (
    materialize,
    materialize_with_metrics,
    get_checkpoint_dir,
)


def test_data_dir_supports_csv_and_generated_catalog(spark, sample_dir, tmp_path):
    sample_inputs = Inputs(spark, sample_dir)
    csv_inputs = Inputs(spark, str(tmp_path))
    write_csv(sample_inputs.employees, str(tmp_path), "employees")
    assert_same_rows(csv_inputs.employees, sample_inputs.employees)
    with pytest.raises(FileNotFoundError, match="resource_catalog"):
        csv_inputs.table("resource_catalog")
    main(["catalog", str(tmp_path)])
    assert_same_rows(csv_inputs.catalog, sample_inputs.catalog)
    with pytest.raises(FileNotFoundError, match="access_logs"):
        csv_inputs.table("access_logs")
    with pytest.raises(FileNotFoundError, match="monthly_trend"):
        read_published(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_metrics_are_collected_without_listener_events(spark):
    session = spark.newSession()
    assert materialize_with_metrics(session.range(5), "test", top="max(id)")[1] == {
        "top": 4
    }
    session._jsparkSession.listenerManager().clear()
    assert materialize_with_metrics(session.range(7), "test", top="max(id)")[1] == {
        "top": 6
    }


def test_staging_feed_for_replay_preserves_row_order(spark, sample_data, tmp_path):
    archive_path = sample_data / "sf0.1" / "access_feed.parquet"
    files_per_batch = stage_feed_for_replay(
        spark.read.parquet(str(archive_path)), f"{tmp_path}/feed", batches=3
    )
    files = sorted(
        Path(tmp_path, "feed").glob("*.parquet"), key=lambda file: file.stat().st_mtime
    )
    assert len(files) == 3 * files_per_batch
    staged_ids = [
        log_id
        for file in files
        for log_id in column_values(pq.read_table(file), "log_id")
    ]
    assert staged_ids == column_values(pq.read_table(archive_path), "log_id")


@pytest.mark.parametrize("microseconds", [[], [0], [0, 0], [0, 1, 2, 3, 4, 5, 6]])
def test_split_by_received_at_includes_each_event_exactly_once(spark, microseconds):
    timestamps = [at(microseconds=offset) for offset in microseconds]
    feed_df = create_df(spark, ACCESS_FEED, ({"received_at": ts} for ts in timestamps))
    batches = dict(split_by_received_at(feed_df, 3))
    assert [
        ts for df in batches.values() for ts in column_values(df, "received_at")
    ] == timestamps


def test_appending_to_feed_renames_only_the_changed_batch(spark):
    def get_batch_names(days):
        feed_df = create_df(
            spark, ACCESS_FEED, ({"received_at": at(days=day)} for day in days)
        )
        return [name for name, _ in split_by_received_at(feed_df, 2)]

    before = get_batch_names([0, 100, 200])
    after = get_batch_names([0, 100, 200, 200, 900])
    assert before[:2] == after[:2] and before[2] not in after


def test_commit_log_finds_latest_version_with_logarithmic_retention(spark, tmp_path):
    for version in range(1, 71):
        commit_log = CommitLog(spark, str(tmp_path))
        assert (commit_log.version, commit_log.state.get("number", 0)) == (
            version - 1,
            version - 1,
        )
        commit_log.commit({"number": version})
        for path in commit_log.superseded():
            Path(path).unlink()
    assert len(list(tmp_path.glob("commits/*.json"))) == 9
