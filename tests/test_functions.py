import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import column_values, create_df, to_tuples
from watchpost.functions import calendar, numeric
from watchpost.functions.sql import case_when, literal, map_lookup, is_in
from watchpost.sources.schemas import DATE, DOUBLE, TIMESTAMP_NTZ, schema


def evaluate(spark, *expressions):
    aliased = (f"{expression} AS c{i}" for i, expression in enumerate(expressions))
    return list(to_tuples(spark.range(1).selectExpr(*aliased))[0])


def create_doubles_df(spark, values):
    return create_df(spark, schema(x=DOUBLE), ({"x": value} for value in values))


def test_literals_round_trip(spark):
    texts = [
        "",
        "plain",
        "it's",
        "back\\slash\\",
        "') OR ('1",
        "${env:HOME}",
        "Ë\n--",
        "{x}",
    ]
    other_values = [None, True, -12, 2**40, 0.1, -1e-300, math.inf, date(2024, 2, 29)]
    times = [datetime(2024, 3, 10, 2, 30, 0, 1), timedelta(minutes=30)]
    values = texts + other_values + times
    assert evaluate(spark, *map(literal, values)) == values


def test_literal_rejects_unsupported_type():
    with pytest.raises(TypeError):
        literal(object())


def test_empty_lists_and_mappings_match_nothing(spark):
    expressions = is_in("id", []), map_lookup("id", {}, 7), case_when({})
    assert evaluate(spark, *expressions) == [False, 7, None]


def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark):
    df = create_doubles_df(spark, [0.1] * 1000 + [0.07, 9_899.93, None])
    for num_partitions in (1, 7):
        total_df = df.repartition(num_partitions).selectExpr(numeric.exact_sum("x"))
        assert to_tuples(total_df) == [(10_000.0,)]


def test_exact_sum_near_one_trillion_is_independent_of_partitioning(spark):
    df = create_doubles_df(spark, [333_333_333.33, 0.07] * 3000)
    totals = {
        to_tuples(df.repartition(n).selectExpr(numeric.exact_sum("x")))[0]
        for n in (1, 3, 7)
    }
    assert totals == {(1_000_000_000_200.0,)}
    assert to_tuples(
        create_doubles_df(spark, [1e303]).selectExpr(numeric.exact_sum("x"))
    ) == [(1e303,)]


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([], None),
        ([1e-9, 2e-9], 3e-9),
        ([1e30, 1e30], 2e30),
        ([1.0, math.inf], math.inf),
    ],
)
def test_exact_sum_handles_extreme_magnitudes(spark, values, total):
    total_df = create_doubles_df(spark, values).selectExpr(numeric.exact_sum("x"))
    assert to_tuples(total_df) == [(pytest.approx(total),)]


def test_exact_mean_rounds_half_away_from_zero(spark):
    rounded_df = create_doubles_df(spark, [0.57, 0.58]).selectExpr(
        f"round({numeric.exact_mean('x')}, 2)"
    )
    assert to_tuples(rounded_df) == [(0.58,)]


def test_half_even_and_half_up_rounding(spark):
    half_even_exprs = [
        numeric.round_half_even("0.125D"),
        numeric.round_half_even("0.375D"),
    ]
    assert evaluate(spark, *half_even_exprs, "round(0.125D, 2)") == [0.12, 0.38, 0.13]


def test_date_labels_match_strftime_over_thirty_years(spark):
    days = [date(2000, 1, 1) + timedelta(days=n) for n in range(11_000)]
    labels_df = create_df(
        spark, schema(day=DATE), ({"day": day} for day in days)
    ).selectExpr(
        f"{calendar.week_label(calendar.week_start('day'))} AS week",
        f"{calendar.month_label('day')} AS month",
        f"{calendar.day_name('day')} AS name",
    )
    assert to_tuples(labels_df) == [
        (f"{day:%Y-W%W}", f"{day:%Y-%m}", f"{day:%A}") for day in days
    ]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 5)
    df = create_df(
        spark, schema(timestamp=TIMESTAMP_NTZ), [{"timestamp": dst_gap_time}]
    ).selectExpr(
        f"{calendar.EVENT_HOUR} AS hour",
        f"{calendar.time_bucket('timestamp', calendar.MICROSECOND)} AS micros",
    )
    assert column_values(df, "hour") == [datetime(2024, 3, 10, 2)]
    assert column_values(df, "micros") == [
        (dst_gap_time - datetime.min) // calendar.MICROSECOND
    ]
