"""Queries that replay the full feed through each streaming job and return its results."""

from pyspark.sql import DataFrame, SparkSession

from watchpost.queries.inputs import Inputs
from watchpost.sources.scratch import new_scratch_path
from watchpost.streaming.aggregates import (
    HourlyDepartmentRisk,
    LiveProfiles,
    LiveSessions,
)
from watchpost.streaming.events import ExfiltrationAlerts, ScoredLog, WatchlistActivity
from watchpost.streaming.failures import BreachAlerts, BruteForceAlerts
from watchpost.streaming.volumes import MonthlyVolumeAlerts


def stream_score_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the feed's events, deduplicated, prepared and scored."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "scored-log")
    return ScoredLog(spark, folder, inputs.employees, inputs.catalog).replay(
        inputs.feed
    )


def stream_employee_profiles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each account's behavioural profile, aggregated over the feed."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "live-profiles")
    return LiveProfiles(spark, folder, inputs.catalog).replay(inputs.feed)


def stream_hourly_department_risk(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return event risk aggregated by department and hour."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "hourly-risk")
    return HourlyDepartmentRisk(spark, folder, inputs.employees, inputs.catalog).replay(
        inputs.feed
    )


def stream_brute_force_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return one alert per account and day with at least three failed attempts."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "brute-force")
    return BruteForceAlerts(spark, folder).replay(inputs.feed)


def stream_exfiltration_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return one alert per large after-hours transfer of confidential data."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "exfiltration")
    return ExfiltrationAlerts(spark, folder, inputs.employees, inputs.catalog).replay(
        inputs.feed
    )


def stream_monthly_volume_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return one alert per account and month whose transfers exceed 500 MB."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "monthly-volume")
    return MonthlyVolumeAlerts(spark, folder).replay(inputs.feed)


def stream_access_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each account's sessions, including those still open."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "live-sessions")
    return LiveSessions(spark, folder, inputs.catalog).replay(inputs.feed)


def stream_breach_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return one alert per successful transfer within 30 minutes of at least three failures."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "breaches")
    return BreachAlerts(spark, folder).replay(inputs.feed)


def stream_watchlist_activity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return feed events for employees rated Critical, High or anomalous from the access log."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "watchlist")
    job = WatchlistActivity(spark, folder, inputs.catalog)
    job.publish_scores(inputs.risk)
    return job.replay(inputs.feed)
