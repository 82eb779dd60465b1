"""Behavioural profiles: one row of event counts, volumes and ratios per account.

Profiles are built from partial aggregates, which can be merged across disjoint sets of events.
Batch, incremental and streaming profiles therefore share one definition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from watchpost.functions.calendar import EVENT_MONTH, month_label
from watchpost.functions.events import (
    HAS_EMPLOYEE,
    IS_FOREIGN,
    IS_HIGHLY_CONFIDENTIAL,
    TOTAL_MB_OR_ZERO,
)
from watchpost.functions.numeric import exact_sum
from watchpost.functions.scores import SIZE_MB
from watchpost.functions.sql import columns, named_columns
from watchpost.sources.schemas import PROFILES

# Aggregating at this grain gives an exact distinct count of resources without storing sets.
RESOURCE_GROUP_KEYS = ("employee_id", "resource_type")

PROFILE_AGGS = {
    "total_events": "count(*)",
    "after_hours_events": "count_if(is_after_hours)",
    "weekend_events": "count_if(is_weekend)",
    "failed_attempts": "count_if(access_failed)",
    "total_download_mb": TOTAL_MB_OR_ZERO,
    "max_single_download_mb": f"max({SIZE_MB})",
    "highly_conf_accesses": f"count_if({IS_HIGHLY_CONFIDENTIAL})",
    "foreign_ip_events": f"count_if({IS_FOREIGN})",
    "proxy_events": "count_if(location = 'Proxy')",
    "delete_events": "count_if(action = 'DELETE')",
    "share_events": "count_if(action = 'SHARE')",
    "max_rule_score": "max(rule_score)",
    "sum_rule_score": "sum(rule_score)",
}

_MERGE_AGGS = {name: f"sum({name})" for name in PROFILE_AGGS} | {
    "total_download_mb": exact_sum("total_download_mb"),
    "max_single_download_mb": "max(max_single_download_mb)",
    "max_rule_score": "max(max_rule_score)",
}


def aggregate_employee_events(
    events: DataFrame, by: Sequence[str] = ("employee_id",)
) -> DataFrame:
    """Compute the profile aggregates per group, excluding events without an employee."""
    return events.filter(HAS_EMPLOYEE).groupBy(*by).agg(*named_columns(**PROFILE_AGGS))


def merge_partial_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates of disjoint event sets into one row per employee and resource."""
    return partial_aggregates.groupBy(*RESOURCE_GROUP_KEYS).agg(
        *named_columns(**_MERGE_AGGS)
    )


def add_behaviour_ratios(aggregates: DataFrame) -> DataFrame:
    """Add the mean rule score and the after-hours, failure and high-sensitivity rates (0 to 1)."""
    return aggregates.selectExpr(
        "*",
        "sum_rule_score / greatest(total_events, 1) AS avg_rule_score",
        "after_hours_events / greatest(total_events, 1) AS after_hours_pct",
        "failed_attempts / greatest(total_events, 1) AS failed_pct",
        "highly_conf_accesses / greatest(total_events, 1) AS high_sens_pct",
    )


def build_profiles_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Build complete profiles from aggregates with one row per employee and resource."""
    merged = aggregates.groupBy("employee_id").agg(
        *named_columns(**_MERGE_AGGS, unique_resources="count(resource_type)")
    )
    return add_behaviour_ratios(merged).selectExpr(*PROFILES.names)


def employee_profiles(events: DataFrame) -> DataFrame:
    """Build one complete profile per account with events, including accounts not on the roster."""
    return build_profiles_from_aggregates(
        aggregate_employee_events(events, RESOURCE_GROUP_KEYS)
    )


def build_model_profiles(events: DataFrame) -> DataFrame:
    """Build profiles without ``unique_resources``, which needs a second shuffle and no model uses."""
    return add_behaviour_ratios(aggregate_employee_events(events))


def build_monthly_profiles(events: DataFrame) -> DataFrame:
    """Build the same profiles as ``build_model_profiles``, per account and ``month``."""
    events_with_month = events.withColumns(columns(month=EVENT_MONTH))
    aggregates = aggregate_employee_events(events_with_month, ("employee_id", "month"))
    return add_behaviour_ratios(aggregates).withColumns(
        columns(month=month_label("month"))
    )


def with_unique_resources(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``unique_resources`` to the output of ``build_model_profiles``.

    Spark eliminates this join from plans that do not use the column.
    """
    resource_counts = events.groupBy("employee_id").agg(
        *named_columns(unique_resources="count(DISTINCT resource_type)")
    )
    return profiles.join(resource_counts, "employee_id", "left")
