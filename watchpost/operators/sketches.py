"""Approximate aggregations using mergeable sketches, where exact results would need a large shuffle."""

from pyspark.sql import DataFrame

from watchpost.functions.calendar import EVENT_DAY
from watchpost.functions.events import IS_TRANSFER, is_larger_than
from watchpost.functions.sql import literal, named_columns


def approx_active_reach(
    logs: DataFrame, days: int = 30, precision: int = 13
) -> DataFrame:
    """Estimate distinct accounts and IP addresses for each day with events and its trailing ``days``.

    Theta sketches retain ``2 ** precision`` hashes. They are exact up to that cardinality, with about
    1% error above it. Unlike HyperLogLog estimates, the results do not depend on row order.
    """

    def build_sketch_expr(column: str) -> str:
        # Hash the values first: sketches ignore empty strings, which must count as a value here.
        return f"theta_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {literal(precision)})"

    def build_estimate_expr(sketch_expr: str) -> str:
        return f"theta_sketch_estimate(theta_union_agg({sketch_expr}, {literal(precision)}))"

    return (
        logs.groupBy(*named_columns(day=EVENT_DAY))
        .agg(
            *named_columns(
                events="count(*)",
                users=build_sketch_expr("employee_id"),
                ips=build_sketch_expr("ip_address"),
            )
        )
        .selectExpr("*", f"explode(sequence(0, {literal(days - 1)})) AS age")
        .groupBy(*named_columns(event_date="date_add(day, age)"))
        .agg(
            *named_columns(
                total_events="sum(if(age = 0, events, 0))",
                active_users=build_estimate_expr("if(age = 0, users, NULL)"),
                distinct_ips=build_estimate_expr("if(age = 0, ips, NULL)"),
                **{
                    f"active_users_{days}d": build_estimate_expr("users"),
                    f"distinct_ips_{days}d": build_estimate_expr("ips"),
                },
            )
        )
        .filter("total_events > 0")
    )


def estimate_transfer_percentiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 transfer sizes per department and sensitivity level.

    Each percentile is an observed size, with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = f"percentile_approx(download_size_mb, array(0.5D, 0.9D, 0.99D), {literal(accuracy)})"
    return (
        logs.filter(f"{IS_TRANSFER} AND {is_larger_than(0)}")
        .groupBy("department", "sensitivity_level")
        .agg(
            *named_columns(
                transfer_count="count(*)",
                p50_mb=f"{percentiles}[0]",
                p90_mb=f"{percentiles}[1]",
                p99_mb=f"{percentiles}[2]",
                max_mb="max(download_size_mb)",
            )
        )
    )
