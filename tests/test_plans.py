"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_physical_plan
from watchpost.queries.catalog import QUERIES


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


def count_log_scans(plan):
    return plan.count("access_logs.parquet]")


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("large_downloads", "GreaterThan(download_size_mb,100.0)"),
        ("delete_activity", "EqualTo(action,DELETE)"),
        ("brute_force_days", "EqualTo(access_failed,true)"),
        ("cross_department_access", "In(resource_type"),
        ("audit_trail", "EqualTo(employee_id,EMP1000000)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


def test_action_distribution_prunes_unused_columns(plan_of):
    assert set(re.findall(r"ReadSchema: (.*)", plan_of("action_distribution"))) == {
        "struct<action:string>"
    }


@pytest.mark.parametrize(
    "name",
    [
        "employee_profiles",
        "event_measures_by_grain",
        "sliced_event_measures",
        "control_rule_hits",
        "department_risk_drivers",
        "case_evidence",
        "access_sessions",
        "approx_active_reach",
    ],
)
def test_log_is_scanned_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert count_log_scans(plan) == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_score_reports_do_not_rescan_log(plan_of):
    plan = plan_of("top_risk_employees")
    assert count_log_scans(plan) == 0 and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    ("name", "passes"),
    [("report_library_run", 9), ("dashboard_refresh", 6), ("findings_report_run", 4)],
)
def test_job_outputs_share_log_scans(spark, sample_dir, monkeypatch, name, passes):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    QUERIES[name](spark, sample_dir)
    # The pattern also matches scans of the published log and its parsed copy.
    assert len(re.findall(r"Location: .*access_logs", "\n".join(plans))) == passes
