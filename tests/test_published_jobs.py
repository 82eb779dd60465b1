"""Tests for downstream jobs that read published scoring outputs."""

import json
import math
from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    column_values,
    expected,
    create_df,
    published,
    collect_records,
    to_tuples,
)
from watchpost.model.anomaly import AnomalyFit
from watchpost.operators import dashboard, risk
from watchpost.operators.measures import kpi_cards
from watchpost.operators.reports.overview import risk_level_distribution
from watchpost.operators.slicers import Slicer, apply_slicers
from watchpost.plans import rescoring
from watchpost.plans.dashboard_refresh import (
    PAGES,
    load_dashboard_tables,
    refresh_saved_views,
)
from watchpost.plans.published_reports import run_published_reports
from watchpost.plans.scoring import Scoring
from watchpost.plans.sql_script import StatementError, run_sql_script, split_statements
from watchpost.queries import jobs
from watchpost.queries.inputs import Inputs
from watchpost.queries.reports import AUDITED_EMPLOYEE
from watchpost.sources.csv_files import read_published
from watchpost.sources.publishing import get_current_output_paths
from watchpost.sources.schemas import ACCESS_LOGS, EMPLOYEES

KEY_ANALYSES = [
    "top_risk_employees",
    "anomalous_employees",
    "top_downloaders",
    "highly_confidential_access",
    "monthly_escalation",
    "after_hours_exfiltration",
]
LEVELS = ["Low", "Medium", "High", "Critical"]


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture(scope="module")
def wanted(spark, awkward_dir):
    return lambda name: expected(spark, awkward_dir, name)


@pytest.fixture(scope="module")
def published_dir(data):
    return data.publish()


def test_published_reports_do_not_refit_model(
    spark, wanted, published_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(AnomalyFit, "__init__", None)
        dirs = (published_dir, str(tmp_path))
        run_published_reports(spark, *dirs, AUDITED_EMPLOYEE, only=["audit_trail"])
        assert list(get_current_output_paths(spark, str(tmp_path))) == ["audit_trail"]
        index = to_tuples(run_published_reports(spark, *dirs, AUDITED_EMPLOYEE))
    assert len(index) == 30
    for name, row_count, score_sum in index:
        assert_same_rows(published(spark, tmp_path, name), wanted(name))
        rows = wanted(name).to_pylist()
        scores = [
            row[col]
            for row in rows
            for col in ("rule_score", "avg_risk_score")
            if col in row
        ]
        assert (row_count, score_sum) == (
            len(rows),
            pytest.approx(sum(scores)) if scores else None,
        )


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    quoted_sql = r"SELECT 'a;''\';' AS `x;`, r'\', " + '";"'
    statements = [quoted_sql, "-- it's; not\nSELECT /* ; /**/ ; */ 2"]
    script = f";{statements[0]}; /* only; this */ ;\n{statements[1]}"
    assert (
        split_statements(script) == split_statements(f"{script}; -- end") == statements
    )


def test_key_analyses_match_reports(spark, awkward_dir, wanted):
    def to_json_record(row):
        non_null_fields = {
            name: value for name, value in row.items() if value is not None
        }
        return {
            name: (
                value.isoformat(timespec="microseconds")
                if isinstance(value, datetime)
                else value
            )
            for name, value in non_null_fields.items()
            if not isinstance(value, float) or math.isfinite(value)
        }

    results = to_tuples(jobs.sql_script_run(spark, awkward_dir))
    for number, name in enumerate(KEY_ANALYSES, 1):
        rows = [
            json.loads(record)
            for statement_no, record in results
            if statement_no == number
        ]
        assert sorted(rows, key=str) == sorted(
            map(to_json_record, wanted(name).to_pylist()), key=str
        )


def test_failed_statement_is_reported_and_preserves_outputs(
    spark, published_dir, tmp_path
):
    def run_script(script):
        (tmp_path / "own.sql").write_text(script)
        return run_sql_script(
            spark, f"{tmp_path}/own.sql", published_dir, f"{tmp_path}/out"
        )

    results = run_script(
        "CREATE TEMP VIEW v AS SELECT 1 AS a; SELECT a, a, NULL FROM v; TABLE v LIMIT 0"
    )
    assert [to_tuples(df) for df in results] == [[], [(1, 1, None)], []]
    paths_before = get_current_output_paths(spark, f"{tmp_path}/out")
    with pytest.raises(StatementError, match="statement 2"):
        run_script("SELECT 1;; SELECT raise_error(employee_id) FROM employees")
    assert get_current_output_paths(spark, f"{tmp_path}/out") == paths_before


def test_each_page_applies_only_its_own_filters(spark, data, published_dir, tmp_path):
    states = data.table("slicer_states")
    # Double the slicer states so they no longer fit in a single pass.
    saved_states = states.unionByName(
        states.withColumn("slicer_id", states.slicer_id + 100)
    )
    index_df = refresh_saved_views(
        spark, published_dir, str(tmp_path), dict.fromkeys(PAGES, saved_states)
    )
    index = {row[:3]: row[3:] for row in to_tuples(index_df)}
    assert len(index) == 13 * saved_states.count()

    departments = ["Finance", ""]
    levels = ["Medium", None]
    effective_slicers = {
        (107, 1): Slicer(departments=departments),
        (107, 2): Slicer(departments=departments, risk_levels=levels),
        (107, 3): Slicer(
            departments=departments, risk_levels=levels, name_contains="O"
        ),
        (1, 3): Slicer(date_to=date(2024, 2, 29), risk_levels=["Critical", "High"]),
        (5, 1): Slicer(departments=[None]),
    }
    tables = load_dashboard_tables(spark, published_dir)
    builders = {
        "kpi_cards": kpi_cards,
        "monthly_trend": lambda t: risk.monthly_trend(t.events),
        "risk_level_distribution": lambda t: risk_level_distribution(t.employees),
        "location_breakdown": lambda t: dashboard.location_breakdown(t.events),
        "active_alerts": lambda t: dashboard.active_alerts(t.employees),
        "department_summary": lambda t: risk.department_summary(t.events),
        "action_distribution": lambda t: dashboard.action_distribution(t.events),
        "sensitivity_breakdown": lambda t: dashboard.sensitivity_breakdown(t.events),
        "investigation_list": lambda t: dashboard.investigation_list(t.employees),
        "download_ranking": lambda t: dashboard.download_ranking(t.events, t.employees),
        "suspicious_records": lambda t: dashboard.suspicious_records(t.events),
        "after_hours_pattern": lambda t: dashboard.after_hours_pattern(
            t.events, t.employees
        ),
    }
    for (slicer_id, page, name), metrics in index.items():
        if slicer := effective_slicers.get((slicer_id, page)):
            expected_table = builders[name](apply_slicers(tables, slicer)).toArrow()
            actual_df = published(spark, tmp_path, f"page_{page}/{name}")
            assert_same_rows(
                actual_df.filter(f"slicer_id = {slicer_id}").drop("slicer_id"),
                expected_table,
            )
            count_cols = {"total_access_events", "total_events", "event_count"} & {
                *expected_table.column_names
            }
            assert metrics == (
                len(expected_table),
                sum(column_values(expected_table, *count_cols)) if count_cols else None,
            )


def test_rescoring_rerun_compares_against_same_baseline(
    spark, awkward_dir, wanted, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(rescoring, "write_scored_tables", None)
        jobs.rescoring_cycle(spark, awkward_dir, str(tmp_path))
    movements = jobs.rescoring_cycle(spark, awkward_dir, str(tmp_path))
    assert_same_rows(jobs.rescoring_cycle(spark, awkward_dir, str(tmp_path)), movements)

    logs = create_df(spark, ACCESS_LOGS, wanted("merge_feed_into_logs").to_pylist())
    roster = create_df(spark, EMPLOYEES, wanted("roster_upsert").to_pylist())
    recomputed_scores = Scoring(logs).risk_table(roster).toArrow()
    current_scores = read_published(spark, f"{tmp_path}/published")[
        "employee_risk_scores"
    ]
    assert_same_rows(current_scores, recomputed_scores.select(current_scores.columns))
    assert_same_rows(
        movements.select(movements.columns[:9]),
        recomputed_scores.select(movements.columns[:9]),
    )

    baseline_by_id = {
        row["employee_id"]: row for row in wanted("employee_risk_scores").to_pylist()
    }
    for row in collect_records(movements):
        baseline = baseline_by_id.get(row["employee_id"], {})
        old_level = baseline.get("risk_level")
        new_level = row["risk_level"]
        assert (row["previous_score"], row["previous_level"]) == (
            baseline.get("final_risk_score"),
            old_level,
        )
        if old_level and new_level:
            level_delta = LEVELS.index(new_level) - LEVELS.index(old_level)
            assert row["movement"] == (
                "up" if level_delta > 0 else "down" if level_delta else "same"
            )
        else:
            assert row["movement"] == ("new" if new_level else "unscored")
