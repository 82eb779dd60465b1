"""Tests for how much data the reports shuffle and materialize, using synthetic events and employees."""

import pytest

from tests.support import assert_same_rows, at, column_values, create_df, to_tuples
from watchpost.operators import roster
from watchpost.operators.reports import access, data_loss, overview
from watchpost.plans import report_inputs
from watchpost.plans.report_inputs import ReportInputs
from watchpost.plans.report_library import get_report_builders
from watchpost.plans.scoring import Scoring
from watchpost.sources.schemas import ACCESS_LOGS, EMPLOYEES, SCORED_EVENTS


@pytest.mark.parametrize(
    ("days", "roll_up_rows"), [(20, 21), (29, 30), (30, 31), (300, 39)]
)
def test_account_rollup_has_one_row_per_month_and_per_trend_day(
    spark, days, roll_up_rows
):
    events = [
        {
            "timestamp": at(days=day),
            "date": at(days=day).date(),
            "download_size_mb": day / 10,
        }
        for day in range(days)
    ]
    events.append({"timestamp": at(), "hour": 12, "day_of_week": "Monday"})
    scoring = Scoring(
        create_df(
            spark, ACCESS_LOGS, ({"employee_id": "E1", **event} for event in events)
        )
    )
    employees = create_df(spark, EMPLOYEES, [{"employee_id": "E1"}])
    inputs = ReportInputs.of(scoring, employees, stored=("monthly", "hourly"))
    assert inputs.monthly.count() == roll_up_rows

    builders = get_report_builders(inputs, "E1")
    for report in (
        overview.daily_risk_trend,
        overview.week_over_week_risk,
        overview.monthly_escalation,
        access.hourly_heatmap,
    ):
        assert_same_rows(
            builders[report.__name__](), report(scoring.events), ordered=True
        )


def test_heatmap_counts_null_scores_but_excludes_them_from_mean(spark):
    events = create_df(
        spark,
        SCORED_EVENTS,
        ({"timestamp": at(), "rule_score": score} for score in (80, None)),
    )
    for df in (events, report_inputs._aggregate_by_hour(events)):
        assert to_tuples(access.hourly_heatmap(df)) == [(None, None, 2, 80.0, 1)]


@pytest.mark.parametrize(
    ("strangers", "joins_all"), [(10, False), (1_001, True), (2_000, True)]
)
def test_top_events_are_joined_to_large_roster_before_full_join_fallback(
    no_broadcast, monkeypatch, strangers, joins_all
):
    confidential_event = {
        "sensitivity_level": "Highly Confidential",
        "action": "DELETE",
        "timestamp": at(),
    }
    employee_scores = [("E1", score) for score in range(5)] + [("X1", 100)] * strangers
    events = [
        {
            "log_id": f"L{i}",
            "employee_id": employee_id,
            "rule_score": score,
            **confidential_event,
        }
        for i, (employee_id, score) in enumerate(employee_scores)
    ]
    employees = create_df(no_broadcast, EMPLOYEES, [{"employee_id": "E1"}])
    scores = employees.selectExpr("employee_id", "'Low' AS risk_level")
    join_calls, original_attach = [], roster.attach
    monkeypatch.setattr(
        roster,
        "attach",
        lambda *args: join_calls.append(args) or original_attach(*args),
    )

    top_events_df = data_loss.highly_confidential_access(
        create_df(no_broadcast, SCORED_EVENTS, events), employees, scores, n=3
    )
    assert column_values(top_events_df, "log_id") == ["L4", "L3", "L2"]
    assert bool(join_calls) == joins_all
