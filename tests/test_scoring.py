"""Tests for event preparation, rule scores and composite risk, using hand-calculated cases."""

import math
from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import column_values, create_df, to_tuples
from watchpost.operators import prepare
from watchpost.operators.controls import backtest_policies
from watchpost.operators.risk import compute_composite_risk
from watchpost.operators.rules import compute_rule_score_breakdown, score_events
from watchpost.policy import DEFAULT_POLICY, ForestSettings
from watchpost.sources.schemas import (
    ACCESS_FEED,
    ACCESS_LOGS,
    DOUBLE,
    POLICY_WEIGHTS,
    schema,
)
from watchpost.sources.tables import create_local_df, create_default_catalog

DOWNLOAD = {"sensitivity_level": "Internal", "action": "DOWNLOAD", "location": "Office"}
MAX_RISK_EVENT = {
    "sensitivity_level": "Highly Confidential",
    "action": "DELETE",
    "location": "Foreign_IP",
    "is_after_hours": True,
    "is_weekend": True,
    "access_failed": True,
    "download_size_mb": 101.0,
}


def scores(spark, events, policy=DEFAULT_POLICY):
    return column_values(
        score_events(create_df(spark, ACCESS_LOGS, events), policy), "rule_score"
    )


def test_size_thresholds_are_exclusive(spark):
    sizes = [10.0, 10.01, 50.0, 50.01, 100.0, 100.01, -1.0, math.nan, None]
    events = [DOWNLOAD | {"download_size_mb": size} for size in sizes]
    assert scores(spark, events) == [25, 33, 33, 40, 40, 50, 25, 25, 25]


def test_points_are_summed_and_capped(spark):
    flagged_event = {
        "location": "VPN",
        "action": "EDIT",
        "is_weekend": True,
        "access_failed": True,
    }
    assert scores(spark, [flagged_event, MAX_RISK_EVENT]) == [38, 100]


def test_null_and_unknown_values_score_zero(spark):
    unknown_values = {"sensitivity_level": "public", "action": "SHARE ", "location": ""}
    assert scores(spark, [{}, unknown_values]) == [0, 0]


def test_policy_can_override_add_and_remove_points(spark):
    policy = DEFAULT_POLICY.with_points("location", "Office", -30).with_points(
        "action", "it's", 4
    )
    policy = replace(policy, size_points={}, score_cap=200)
    assert scores(spark, [DOWNLOAD, {"action": "it's"}, MAX_RISK_EVENT], policy) == [
        -5,
        4,
        135,
    ]
    assert DEFAULT_POLICY.location_points["Office"] == 0


@pytest.mark.parametrize(
    "wrong", [{"trees": 0}, {"contamination": 8}, {"sample_size": 10**6}]
)
def test_invalid_forest_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        ForestSettings(**wrong)


def test_backtest_caps_scores_but_allows_negative_values(spark):
    max_int = 2**31 - 1
    weights = [
        ("huge", "action", "DOWNLOAD", max_int),
        ("huge", "location", "Office", max_int),
        ("lax", "location", "Foreign_IP", -150),
        ("slightly lax", "flag", "is_weekend", 0),
    ]
    logs = create_df(spark, ACCESS_LOGS, [DOWNLOAD, MAX_RISK_EVENT])
    assert sorted(
        to_tuples(
            backtest_policies(logs, create_local_df(spark, weights, POLICY_WEIGHTS))
        )
    ) == [
        ("huge", None, 2, 100.0, 2, 1, 0),
        ("lax", None, 2, 0.0, 0, 0, 1),
        ("slightly lax", None, 2, 62.5, 1, 0, 0),
    ]


def test_breakdown_breaks_top_factor_ties_by_factor_order(spark):
    events = [
        MAX_RISK_EVENT | {"employee_id": "capped"},
        {"employee_id": "none"},
        {"employee_id": "tie", "action": "SHARE", "is_after_hours": True},
    ]
    breakdown_df = compute_rule_score_breakdown(
        create_df(spark, ACCESS_LOGS, events)
    ).orderBy("employee_id")
    assert to_tuples(breakdown_df, "capped_points", "sum_rule_score", "top_factor") == [
        (60, 100, "location_points"),
        (0, 0, None),
        (0, 40, "action_points"),
    ]


def test_risk_level_uses_unrounded_composite_score(spark):
    cases = {
        (70.0, 69.99): (70.0, "High"),
        (70.0, 70.0): (70.0, "Critical"),
        (50 / 3, 100.0): (50.0, "High"),
        (49.0, 1.5): (30.0, "Medium"),
        (48.04, 0.0): (28.82, "Low"),
        (45.125, 12.35): (32.02, "Medium"),
        (45.375, 12.0): (32.02, "Medium"),
        (None, None): (None, None),
    }
    risk_df = compute_composite_risk(
        create_local_df(
            spark, cases, schema(avg_rule_score=DOUBLE, anomaly_score=DOUBLE)
        )
    )
    assert to_tuples(risk_df, "final_risk_score", "risk_level") == list(cases.values())


def test_working_hours_are_start_inclusive_and_end_exclusive(spark):
    timestamps = [
        "2025-03-07 08:59:59",
        "2025-03-07 09:00",
        "2025-03-08 17:59:59",
        "2025-03-09 18:00",
    ]
    feed = create_df(
        spark,
        ACCESS_FEED,
        ({"timestamp": datetime.fromisoformat(ts)} for ts in timestamps),
    )
    flags = to_tuples(prepare.flag_off_hours(feed), "is_after_hours", "is_weekend")
    assert flags == [(True, False), (False, False), (False, True), (True, True)]
    assert column_values(prepare.flag_off_hours(feed, 8, 17), "is_after_hours") == [
        0,
        0,
        1,
        1,
    ]


def test_download_size_is_zero_for_non_transfer_actions(spark):
    action_sizes = [
        ("COPY", 0.125),
        ("SHARE", 0.375),
        ("DOWNLOAD", math.nan),
        ("PRINT", 9.0),
        (None, 9.0),
    ]
    feed = create_df(
        spark,
        ACCESS_FEED,
        ({"action": action, "size_mb": mb} for action, mb in action_sizes),
    )
    derived_df = prepare.derive_transfer_fields(feed)
    assert column_values(derived_df, "download_size_mb") == [0.12, 0.38, None, 0.0, 0.0]
    assert column_values(derived_df, "vpn_used") == [False] * 5


def test_unknown_resource_has_null_sensitivity(spark):
    resource_types = ["Salary_Data", "salary_data", None]
    feed = create_df(
        spark, ACCESS_FEED, ({"resource_type": name} for name in resource_types)
    )
    classified_df = prepare.classify_sensitivity(feed, create_default_catalog(spark))
    levels = dict(to_tuples(classified_df, "resource_type", "sensitivity_level"))
    assert levels == {
        "Salary_Data": "Highly Confidential",
        "salary_data": None,
        None: None,
    }


def test_download_size_rounds_half_to_even(spark):
    sizes = {0.545: 0.54, 0.575: 0.58, 1.015: 1.02, 0.025: 0.02, 0.5451: 0.55}
    feed = create_df(
        spark, ACCESS_FEED, ({"action": "COPY", "size_mb": size} for size in sizes)
    )
    assert column_values(
        prepare.derive_transfer_fields(feed), "download_size_mb"
    ) == list(sizes.values())
