import shutil

import pytest

from tests.support import assert_same_rows, expected, published
from watchpost.cli import main
from watchpost.plans.scoring_run import export_inputs
from watchpost.queries.catalog import QUERIES
from watchpost.queries.inputs import Inputs


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_command_prints_all_queries(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)


def test_query_command_writes_parquet_output(spark, run, sample_dir, tmp_path):
    run("query", sample_dir, "kpi_cards", "--output", tmp_path / "cards")
    cards_df = spark.read.parquet(f"{tmp_path}/cards")
    assert_same_rows(cards_df, expected(spark, sample_dir, "kpi_cards"))


def test_score_sql_and_filtered_dashboard_end_to_end_from_csv(
    spark, run, sample_dir, tmp_path
):
    inputs = Inputs(spark, sample_dir)
    export_inputs(inputs.employees, inputs.logs, f"{tmp_path}/in")
    assert "final_risk_score" in run("score", tmp_path / "in", tmp_path / "published")
    assert "monthly_trend.csv" in run("outputs", tmp_path / "published")
    query = "SELECT count(*) AS people FROM employee_risk_scores"
    assert f"|{inputs.employees.count()}" in run("sql", tmp_path / "in", query)
    stdout = run("sql", tmp_path / "published", query, "--published")
    assert f"|{inputs.employees.count()}" in stdout
    run(
        "dashboard", tmp_path / "published", tmp_path / "pages", "--department", "Sales"
    )
    cards = published(spark, tmp_path / "pages", "page_1/kpi_cards").first()
    assert (
        cards.total_employees == inputs.employees.filter("department = 'Sales'").count()
    )


def test_monitor_command_processes_available_feed_files(run, sample_dir, tmp_path):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{sample_dir}/access_feed.parquet", tmp_path / "feed")
    stdout = run(
        "monitor", sample_dir, tmp_path / "feed", tmp_path / "state", "hourly-risk"
    )
    assert "hour_start" in stdout and "2025-03" in stdout
