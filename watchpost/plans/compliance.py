"""Compliance jobs: access log audits, access recertification and SIEM exports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from watchpost.functions.sql import literal
from watchpost.operators import audits, controls
from watchpost.sources.files import FileSystem
from watchpost.sources.publishing import get_current_output_paths, publishing
from watchpost.sources.schemas import DATE, RECERTIFICATION, STRING, schema
from watchpost.sources.tables import create_local_df, write_table


def audit_access_log(
    logs: DataFrame, employees: DataFrame, catalog: DataFrame, output_dir: str
) -> DataFrame:
    """Publish each failing ``log_id`` with its failed checks, and return the count per check."""
    violations = audits.find_access_log_violations(logs, employees, catalog)
    with publishing(logs.sparkSession, output_dir) as run_dir:
        return audits.count_violations(write_table(violations, f"{run_dir}/violations"))


def publish_recertification(
    logs: DataFrame, employees: DataFrame, output_dir: str
) -> None:
    """Publish a ``list=<month>`` partition for each month in the log, preserving other months."""
    recert_df = controls.monthly_recertification(logs, employees).selectExpr(
        "*", "month AS list"
    )
    with publishing(logs.sparkSession, output_dir) as run_dir:
        recert_df.hint("rebalance", "list").write.parquet(run_dir, partitionBy="list")


def republish_recertification_month(
    logs: DataFrame, employees: DataFrame, output_dir: str, year: int, month: int
) -> None:
    """Overwrite one month's partition, reading only that month and the previous one."""
    month_start = date(year, month, 1)
    prev_month = (month_start - timedelta(days=1)).replace(day=1)
    next_month = (month_start + timedelta(days=31)).replace(day=1)
    recent_logs = logs.filter(
        f"timestamp >= {literal(prev_month)} AND timestamp < {literal(next_month)}"
    )
    month_key = f"{month_start:%Y-%m}"
    recert_df = controls.monthly_recertification(recent_logs, employees).filter(
        f"month = {literal(month_key)}"
    )
    with publishing(logs.sparkSession, output_dir) as run_dir:
        write_table(recert_df, f"{run_dir}/list={month_key}")


def read_recertification(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest published recertification list for every month."""
    if partition_paths := get_current_output_paths(spark, output_dir):
        return spark.read.schema(RECERTIFICATION).parquet(*partition_paths.values())
    return create_local_df(spark, [], RECERTIFICATION)


def read_siem_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported records, parsing ``log_id`` and ``rule_score`` from each JSON payload."""
    export_schema = schema(value=STRING, event_date=DATE)
    if FileSystem(spark, export_dir).list_names(export_dir):
        lines = spark.read.schema(export_schema).text(export_dir)
    else:
        lines = create_local_df(spark, [], export_schema)
    parsed_df = lines.selectExpr(
        "*", "from_json(value, 'log_id STRING, rule_score INT') AS event"
    )
    return parsed_df.selectExpr(
        "event.log_id", "event_date", "event.rule_score", "value AS payload"
    )


def export_siem_events(
    events: DataFrame, employees: DataFrame, export_dir: str
) -> None:
    """Append high-risk events not yet exported as JSON lines, partitioned by event date.

    Existing files are never modified, so a forwarder tailing the directory sends no duplicates.
    """
    spark = events.sparkSession
    records = controls.build_siem_records(events, employees)
    if FileSystem(spark, export_dir).list_names(export_dir):
        min_date, max_date = events.selectExpr(
            "date(min(timestamp))", "date(max(timestamp))"
        ).first()
        exported_df = read_siem_export(spark, export_dir).filter(
            f"event_date BETWEEN {literal(min_date)} AND {literal(max_date)}"
        )
        records = records.join(exported_df, "log_id", "left_anti")
    (
        records.select("payload", "event_date")
        .hint("rebalance", "event_date")
        .write.mode("append")
        .partitionBy("event_date")
        .text(export_dir)
    )
