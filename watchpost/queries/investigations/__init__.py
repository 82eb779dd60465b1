"""Findings, evidence and leads for investigators."""

from pyspark.sql import DataFrame, SparkSession

from watchpost.operators import baselines, bursts, cases, findings, sessions, sketches
from watchpost.operators.prepare import collapse_repeats
from watchpost.queries.inputs import Inputs


def volume_threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts exceeding 10,000 MB in total or a monthly average of 500 MB."""
    return findings.volume_threshold_breaches(Inputs(spark, data_dir).logs)


def risk_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk level's share of total foreign access and download volume."""
    data = Inputs(spark, data_dir)
    return findings.risk_concentration(data.logs, data.scoring.scores)


def employee_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Critical employee's scores, access patterns and most transferred resources."""
    data = Inputs(spark, data_dir)
    return findings.employee_dossiers(data.logs, data.risk)


def department_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the account that raises each department's mean risk the most."""
    return findings.department_risk_drivers(Inputs(spark, data_dir).events)


def role_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's deviation from the mean behaviour for their role."""
    data = Inputs(spark, data_dir)
    return findings.compute_role_baselines(data.profiles, data.employees)


def case_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the events within each case's review period."""
    data = Inputs(spark, data_dir)
    return cases.case_evidence(data.cases, data.events)


def access_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events, splitting on inactivity gaps of more than 30 minutes."""
    return sessions.access_sessions(Inputs(spark, data_dir).events)


def rolling_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ten-minute window with the most failed attempts (minimum three)."""
    return bursts.detect_failure_bursts(Inputs(spark, data_dir).logs)


def transfers_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated successful transfers that follow three failures within 30 minutes."""
    attempts = bursts.select_failures_and_transfers(Inputs(spark, data_dir).logs)
    return bursts.detect_transfers_after_failures(collapse_repeats(attempts))


def approx_active_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account and IP address counts per day and over the trailing 30 days."""
    return sketches.approx_active_reach(Inputs(spark, data_dir).logs)


def approx_transfer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transfer size percentiles by department and sensitivity level."""
    return sketches.estimate_transfer_percentiles(Inputs(spark, data_dir).logs)


def personal_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's daily activity with its preceding 30 days to detect sudden changes."""
    return baselines.compute_personal_baselines(Inputs(spark, data_dir).events)
