"""Data quality audits, security controls, and exports for managers and downstream systems."""

from pyspark.sql import DataFrame, SparkSession

from watchpost.operators import audits, controls
from watchpost.plans import compliance
from watchpost.queries.inputs import Inputs
from watchpost.sources.scratch import new_scratch_path


def access_log_audit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the events that fail validation and return the violation count per rule."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "audit")
    return compliance.audit_access_log(data.logs, data.employees, data.catalog, folder)


def roster_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster's data quality issues for each employee."""
    data = Inputs(spark, data_dir)
    return audits.audit_roster(data.employees, data.logs)


def policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate policy's effect on high-risk event counts per department."""
    data = Inputs(spark, data_dir)
    return controls.backtest_policies(data.logs, data.table("policy_weights"))


def control_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events each of the three recommended controls would have blocked, per department."""
    return controls.control_rule_hits(Inputs(spark, data_dir).logs)


def monthly_recertification(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the monthly lists of highly confidential access for managers to review."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "recertification")
    compliance.publish_recertification(data.logs, data.employees, folder)
    return compliance.read_recertification(spark, folder)


def siem_event_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export deduplicated high-risk events as JSON Lines and return the exported records."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "siem")
    compliance.export_siem_events(data.events, data.employees, folder)
    return compliance.read_siem_export(spark, folder)
