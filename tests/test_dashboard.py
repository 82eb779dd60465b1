from datetime import date
from functools import partial

import pytest

from tests.support import assert_same_rows, expected, to_tuples
from watchpost.operators.measures import DashboardTables, evaluate_measures
from watchpost.operators.slicers import (
    Slicer,
    apply_slicers,
    evaluate_measures_by_slicer,
    iter_saved_slicers,
)
from watchpost.plans.outputs import run_concurrently
from watchpost.queries.inputs import Inputs


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture(scope="module")
def tables(data):
    return DashboardTables(data.employees, data.events)


def test_single_slicer_matches_batch_result(spark, awkward_dir, data, tables):
    expected_table = expected(spark, awkward_dir, "sliced_event_measures")
    slicers = dict(iter_saved_slicers(data.table("slicer_states")))

    def assert_slicer_measures(slicer_id, *expected_values):
        filtered_tables = apply_slicers(tables, slicers[slicer_id])
        (actual,) = to_tuples(
            evaluate_measures(filtered_tables, expected_table.column_names[1:])
        )
        assert actual == pytest.approx(expected_values)

    run_concurrently(
        spark,
        *(partial(assert_slicer_measures, *row) for row in to_tuples(expected_table))
    )


def test_evaluates_slicers_across_multiple_batches(spark, awkward_dir, data, tables):
    expected_table = expected(spark, awkward_dir, "sliced_event_measures")
    slicers = (
        s
        for s in iter_saved_slicers(data.table("slicer_states"))
        if not s[1].risk_levels
    )
    assert_same_rows(
        evaluate_measures_by_slicer(
            tables, slicers, expected_table.column_names[1:], 5
        ),
        expected_table,
    )


def test_no_matching_events_gives_zero_or_null_rates_and_keeps_employee_count(tables):
    filtered_tables = apply_slicers(tables, Slicer(date_from=date(2030, 1, 1)))
    measures = [
        "total_employees",
        "total_access_events",
        "high_risk_rate",
        "total_downloads_mb",
    ]
    assert to_tuples(evaluate_measures(filtered_tables, measures)) == [
        (40, 0, 0.0, None)
    ]
    assert to_tuples(evaluate_measures(filtered_tables, measures, empty_rate=None)) == [
        (40, 0, None, None)
    ]


def test_event_measures_group_by_event_and_employee_columns(data, tables):
    def count_events(events_df, *group_cols):
        return (
            events_df.groupBy(*group_cols)
            .count()
            .withColumnRenamed("count", "total_access_events")
        )

    by_location_df = evaluate_measures(tables, ["total_access_events"], by=["location"])
    assert_same_rows(by_location_df, count_events(data.logs, "location"))
    by_role_location_df = evaluate_measures(
        tables, ["total_access_events"], by=["role", "location"]
    )
    joined_df = data.logs.join(data.employees, "employee_id")
    assert_same_rows(by_role_location_df, count_events(joined_df, "role", "location"))


@pytest.mark.parametrize(
    ("name", "by"), [("no_such_measure", []), ("total_employees", ["action"])]
)
def test_rejects_unknown_measure_or_invalid_grouping(tables, name, by):
    with pytest.raises(ValueError):
        evaluate_measures(tables, [name], by)
