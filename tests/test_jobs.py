"""Tests for batch job outputs and idempotent reruns."""

import gzip
import json
import math
from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    column_values,
    expected,
    published,
    collect_records,
    to_tuples,
)
from watchpost.operators.slicers import Slicer
from watchpost.plans import compliance
from watchpost.plans.dashboard_refresh import refresh_dashboard
from watchpost.plans.findings_report import run_findings_report
from watchpost.plans.report_library import run_report_library
from watchpost.plans.scoring_run import (
    export_inputs,
    publish_scores,
    run_risk_scoring,
    write_risk_scores,
    write_summaries,
)
from watchpost.queries.inputs import Inputs
from watchpost.queries.reports import AUDITED_EMPLOYEE
from watchpost.sources import csv_files, schemas
from watchpost.sources.publishing import get_current_output_paths, publishing


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture(scope="module")
def wanted(spark, awkward_dir):
    return lambda name: expected(spark, awkward_dir, name)


@pytest.fixture(scope="module")
def published_dir(data, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    publish_scores(data.scoring, data.employees, output_dir)
    return output_dir


def test_rerun_replaces_previous_and_partial_outputs(spark, data, wanted, tmp_path):
    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    export_inputs(data.employees, data.logs, input_dir)
    with publishing(spark, output_dir) as run_dir:
        write_summaries(data.events.limit(5), run_dir)
    previous_paths = get_current_output_paths(spark, output_dir)
    with pytest.raises(InterruptedError), publishing(spark, output_dir) as run_dir:
        write_summaries(data.events.limit(9), run_dir)
        raise InterruptedError
    assert get_current_output_paths(spark, output_dir) == previous_paths

    summary = run_risk_scoring(spark, input_dir, output_dir)
    tables = csv_files.read_published(spark, output_dir)
    assert_same_rows(tables.pop("employees"), data.employees)
    for name, df in tables.items():
        assert_same_rows(df, wanted(name).select(df.columns))
    assert_same_rows(summary.risk_level_counts, wanted("risk_level_counts"))
    assert_same_rows(
        summary.riskiest_employees, wanted("riskiest_employees"), ordered=True
    )


def test_malformed_input_fails_before_writing_output(spark, data, tmp_path):
    export_inputs(data.employees, data.logs, str(tmp_path))
    # Add a synthetic, deliberately truncated CSV file.
    header = ",".join(schemas.ACCESS_LOGS.names)
    (tmp_path / "access_logs.csv" / "cut.csv").write_text(f"{header}\nL1,E1,IT\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_risk_scoring(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_all_risk_columns_can_be_exported(spark, data, wanted, tmp_path):
    write_risk_scores(data.risk, str(tmp_path), all_columns=True)
    scores_df = csv_files.read_csv(
        spark, f"{tmp_path}/employee_risk_scores.csv", schemas.RISK_SCORES
    )
    assert_same_rows(scores_df, wanted("employee_risk_scores"))


def test_report_library_writes_every_report(spark, data, wanted, tmp_path):
    with publishing(spark, str(tmp_path)) as previous_run_dir:
        spark.range(3).write.parquet(f"{previous_run_dir}/top_downloaders")
    index_df = run_report_library(
        data.scoring, data.employees, str(tmp_path), AUDITED_EMPLOYEE
    )
    index = to_tuples(index_df)
    assert [number for number, _, _ in index] == list(range(1, 26))
    assert (index[0][1], index[21][1]) == ("executive_summary", "audit_trail")
    for _, name, row_count in index:
        assert row_count == len(wanted(name))
        assert_same_rows(published(spark, tmp_path, name), wanted(name))
    for view in ("access_logs_enriched", "employee_risk_scores"):
        assert_same_rows(spark.sql(f"SELECT * FROM {view}"), wanted(view))


def test_findings_report_writes_every_section(spark, data, wanted, tmp_path):
    run_findings_report(data.scoring, data.employees, str(tmp_path))
    sections = get_current_output_paths(spark, str(tmp_path)).keys() - {"headline"}
    assert len(sections) == 6
    for name in sections:
        assert_same_rows(published(spark, tmp_path, name), wanted(name))


def test_filters_apply_to_dashboard_summaries(spark, published_dir, tmp_path):
    refresh_dashboard(
        spark, published_dir, str(tmp_path), Slicer(date_from=date(2025, 1, 1))
    )
    assert column_values(
        published(spark, tmp_path, "page_2/monthly_trend"), "month"
    ) == ["2025-01"]


def test_dashboard_rejects_duplicate_employees(spark, data, tmp_path):
    publish_scores(
        data.scoring, data.employees.union(data.employees.limit(1)), str(tmp_path)
    )
    with pytest.raises(ValueError, match="more than once"):
        refresh_dashboard(spark, str(tmp_path), f"{tmp_path}/pages")


def test_audit_lists_each_failing_event_once(spark, data, tmp_path):
    counts = compliance.audit_access_log(
        data.logs, data.employees, data.catalog, str(tmp_path)
    )
    violations = collect_records(published(spark, tmp_path, "violations"))
    assert len({row["log_id"] for row in violations}) == len(violations)
    assert all(row["failed_checks"] for row in violations)
    short_session_ids = {
        row["log_id"] for row in violations if "short_session" in row["failed_checks"]
    }
    assert short_session_ids == set(
        column_values(data.logs.filter("session_duration_min = 0"), "log_id")
    )
    assert all(column_values(counts, "violations"))


def test_month_rerun_overwrites_only_that_month(spark, data, wanted, tmp_path):
    output_dir = str(tmp_path)
    compliance.publish_recertification(data.logs, data.employees, output_dir)
    paths_before = get_current_output_paths(spark, output_dir)
    compliance.republish_recertification_month(
        data.logs.limit(0), data.employees, output_dir, 2024, 3
    )
    assert "2024-03" not in column_values(
        compliance.read_recertification(spark, output_dir), "month"
    )

    compliance.republish_recertification_month(
        data.logs, data.employees, output_dir, 2024, 3
    )
    recertification_df = compliance.read_recertification(spark, output_dir)
    assert_same_rows(recertification_df, wanted("monthly_recertification"))
    paths_after = get_current_output_paths(spark, output_dir)
    assert [
        name for name in paths_after if paths_after[name] != paths_before[name]
    ] == ["list=2024-03"]


def test_siem_export_contains_each_high_risk_event_once(spark, data, wanted, tmp_path):
    output_dir = f"{tmp_path}/siem"
    compliance.export_siem_events(
        data.events.filter("rule_score < 60"), data.employees, output_dir
    )
    assert compliance.read_siem_export(spark, output_dir).isEmpty()
    for events in (data.events.filter("is_weekend"), data.events, data.events):
        compliance.export_siem_events(events, data.employees, output_dir)

    employees_by_id = {
        row["employee_id"]: row for row in collect_records(data.employees)
    }
    high_risk_events = {
        row["log_id"]: row for row in wanted("score_events").to_pylist()
    }
    high_risk_events = {
        log_id: event
        for log_id, event in high_risk_events.items()
        if event["rule_score"] >= 60
    }
    exported = collect_records(compliance.read_siem_export(spark, output_dir))
    assert sorted(record["log_id"] for record in exported) == sorted(high_risk_events)
    for record in exported:
        event = high_risk_events[record["log_id"]]
        employee = employees_by_id.get(event["employee_id"], {})
        expected_fields = event | {
            name: employee.get(name) for name in ("full_name", "employment_status")
        }
        if not math.isfinite(expected_fields["download_size_mb"] or 0):
            del expected_fields["download_size_mb"]

        payload = json.loads(record["payload"])
        assert payload["timestamp"].endswith("Z")
        payload["timestamp"] = datetime.fromisoformat(
            payload["timestamp"].removesuffix("Z")
        )
        if "date" in payload:
            payload["date"] = date.fromisoformat(payload["date"])
        assert payload == {
            name: value for name, value in expected_fields.items() if value is not None
        }
        assert record["event_date"] == event["timestamp"].date()


def test_large_log_round_trips_as_gzipped_csv(
    spark, data, wanted, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "LARGE_TABLE_BYTES", 0)
    export_inputs(data.employees, data.logs, f"{tmp_path}/in")
    summary = run_risk_scoring(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    part_files = list(tmp_path.glob("**/access_logs*.csv/part-*"))
    assert {part.parent.name for part in part_files} == {
        "access_logs.csv",
        "access_logs_enriched.csv",
    }
    assert all(
        gzip.decompress(part.read_bytes()).startswith(b"log_id,") for part in part_files
    )
    enriched_df = csv_files.read_published(spark, f"{tmp_path}/out")[
        "access_logs_enriched"
    ]
    assert_same_rows(
        enriched_df, wanted("access_logs_enriched").select(enriched_df.columns)
    )
    assert_same_rows(summary.outputs, wanted("risk_scoring_run"))
