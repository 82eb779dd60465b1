"""Boundary tests for thresholds, tie-breaking and rounding, using hand-computed cases."""

import random
from datetime import date, datetime

from tests.support import MONDAY_NOON, at, column_values, create_df, to_tuples
from watchpost.operators import findings
from watchpost.operators.bursts import detect_failure_bursts
from watchpost.operators.cases import case_evidence
from watchpost.operators.dashboard import assign_team_risk_colors
from watchpost.operators.reports import access, employees, overview
from watchpost.operators.sessions import access_sessions
from watchpost.sources.schemas import (
    EMPLOYEES,
    INCIDENT_CASES,
    RISK_SCORES,
    SCORED_EVENTS,
)


def events(spark, *rows):
    defaults = {"employee_id": "ann", "timestamp": MONDAY_NOON, "rule_score": 0}
    return create_df(spark, SCORED_EVENTS, (defaults | row for row in rows))


def roster(spark, *employee_ids):
    return create_df(
        spark, EMPLOYEES, ({"employee_id": employee_id} for employee_id in employee_ids)
    )


def risk(spark, **rows):
    return create_df(
        spark, RISK_SCORES, ({"employee_id": name} | row for name, row in rows.items())
    )


def test_weekend_activity_requires_at_least_six_events(spark):
    ann, bo = ({"employee_id": name, "is_weekend": True} for name in ("ann", "bo"))
    weekend_events_df = events(spark, *[ann] * 5, *[bo] * 6)
    result_df = access.weekend_activity(weekend_events_df, roster(spark, "ann", "bo"))
    assert to_tuples(result_df, "employee_id", "weekend_downloads_mb") == [("bo", None)]


def test_midnight_splits_failure_days_but_not_bursts(spark):
    failures_df = events(
        spark,
        *(
            {"access_failed": True, "timestamp": at(hours=12, minutes=m)}
            for m in (-2, -1, 8)
        )
    )
    assert access.brute_force_days(failures_df).isEmpty()
    repeated_df = access.repeated_failures(failures_df, roster(spark, "ann"))
    assert to_tuples(repeated_df, "failed_attempts", "days_with_failures") == [(3, 2)]
    assert column_values(detect_failure_bursts(failures_df), "fail_count") == [3]


def test_burst_ties_are_broken_by_earliest_start(spark):
    minutes = (0, 0, 10, 10.001, 60, 61, 62)
    failures = [{"access_failed": True, "timestamp": at(minutes=m)} for m in minutes]
    bursts_df = detect_failure_bursts(events(spark, *failures))
    assert to_tuples(bursts_df) == [("ann", 3, at(), at(minutes=10), 0)]


def test_gap_equal_to_session_timeout_continues_session(spark):
    times = [at(), at(minutes=30), at(minutes=60), at(minutes=90, microseconds=1)]
    sessions_df = access_sessions(
        events(spark, *({"timestamp": time} for time in times))
    )
    assert sorted(to_tuples(sessions_df, "session_start", "event_count")) == [
        (at(), 3),
        (times[3], 1),
    ]


def test_week_splits_at_year_boundary_and_pct_change_from_zero_is_null(spark):
    scores = {
        datetime(2024, 12, 30): 0,
        datetime(2025, 1, 1): 80,
        datetime(2025, 2, 3): 79,
    }
    rows = [{"timestamp": time, "rule_score": score} for time, score in scores.items()]
    weekly_df = overview.week_over_week_risk(events(spark, *rows))
    assert to_tuples(weekly_df, "week", "risk_change_wow", "risk_pct_change") == [
        ("2024-W53", None, None),
        ("2025-W00", 80.0, None),
        ("2025-W05", -1.0, -1.3),
    ]


def test_daily_trend_sorts_null_dates_last(spark):
    days = [date(2025, 3, 9), date(2025, 3, 1), None]
    events_df = events(spark, *({"date": day} for day in days))
    for n in (2, 3, 4):
        assert (
            column_values(overview.daily_risk_trend(events_df, n), "date") == days[:n]
        )


def test_departing_high_risk_threshold_is_exclusive(spark):
    ann, bo = (
        {"employment_status": "Terminating", "final_risk_score": s}
        for s in (30.0, 30.01)
    )
    departing_df = employees.departing_high_risk(risk(spark, ann=ann, bo=bo))
    assert column_values(departing_df, "employee_id") == ["bo"]


def test_percentage_rounds_half_up(spark):
    top_risk_df = employees.top_risk_employees(
        risk(spark, ann={"after_hours_pct": 23 / 80})
    )
    assert column_values(top_risk_df, "after_hours_pct") == [28.8]


def test_department_deviation_returns_one_row_per_employee_with_nulls_last(spark):
    scores = {"ann": 10.0, "bo": None, "cy": 60.0, "di": 20.0}
    team = {
        name: {"department": "IT", "final_risk_score": score}
        for name, score in scores.items()
    }
    deviations_df = employees.department_deviation(risk(spark, **team))
    assert column_values(deviations_df, "deviation_from_dept_avg") == [
        30.0,
        -10.0,
        -20.0,
        None,
    ]


def test_volume_thresholds_use_exact_decimal_sums(spark):
    sizes = [0.1] * 4999 + [0.07, 0.03]
    at_threshold = [{"download_size_mb": size} for size in sizes]
    above_threshold = {"employee_id": "bo", "download_size_mb": 500.01}
    breaches_df = findings.volume_threshold_breaches(
        events(spark, *at_threshold, above_threshold)
    )
    assert to_tuples(breaches_df) == [("bo", 500.01, 500.01, False, True)]


def test_distinct_ips_are_counted_per_case_period(spark):
    accesses = [(0, "a"), (1, "a"), (1, "b"), (2, "a"), (2, None)]
    rows = [{"timestamp": at(days=day), "ip_address": ip} for day, ip in accesses]
    periods = [(0, 2), (1, 2), (2, 2), (2, 1)]
    cases = [
        {"case_id": case_id, "employee_id": "ann"}
        | {"period_start": at(days=start).date(), "period_end": at(days=end).date()}
        for case_id, (start, end) in enumerate(periods)
    ]
    evidence_df = case_evidence(
        create_df(spark, INCIDENT_CASES, cases), events(spark, *rows)
    )
    counts = to_tuples(evidence_df.orderBy("case_id"), "total_events", "distinct_ips")
    assert counts == [(5, 2), (4, 2), (2, 1), (0, 0)]


def test_overlapping_cases_over_ten_years_match_brute_force(no_broadcast):
    rng = random.Random(1)
    accesses = [
        (rng.randrange(3650), rng.choice([None, *"abcdefghijkl"])) for _ in range(4000)
    ]
    periods = [
        (day, day + rng.choice([-1, 0, 9, 40, 3000])) for day in range(0, 3650, 11)
    ] * 2
    rows = [{"timestamp": at(days=day), "ip_address": ip} for day, ip in accesses]
    cases = [
        {"case_id": case_id, "employee_id": "ann"}
        | {"period_start": at(days=start).date(), "period_end": at(days=end).date()}
        for case_id, (start, end) in enumerate(periods)
    ]
    cases = create_df(no_broadcast, INCIDENT_CASES, cases)
    evidence_df = case_evidence(cases, events(no_broadcast, *rows)).orderBy("case_id")
    ips_per_case = [
        [ip for day, ip in accesses if start <= day <= end] for start, end in periods
    ]
    expected = [(len(ips), len(set(ips) - {None})) for ips in ips_per_case]
    assert to_tuples(evidence_df, "total_events", "distinct_ips") == expected


def test_team_with_unscored_member_has_no_risk_level(spark):
    high_risk = {"risk_level": "High", "final_risk_score": 70.0}
    teams_df = risk(spark, ann=high_risk | {"manager_id": "x"}, bo=high_risk, cy={})
    colors = to_tuples(
        assign_team_risk_colors(teams_df).orderBy("manager_id"),
        "level_color",
        "score_color",
    )
    assert colors == [("#888780", "#378ADD"), ("#EF9F27", "#E24B4A")]
