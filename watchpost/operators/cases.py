"""Aggregate access events into evidence summaries for investigation cases."""

from pyspark.sql import DataFrame

from watchpost.functions.calendar import EVENT_DAY
from watchpost.functions.events import HIGH_RISK_EVENT_COUNT, TOTAL_MB
from watchpost.functions.numeric import exact_sum
from watchpost.functions.sql import columns, named_columns
from watchpost.operators.joins import prefilter_by_keys

_EVIDENCE_AGGS = {
    "total_events": "count(*)",
    "high_risk_events": HIGH_RISK_EVENT_COUNT,
    "failed_attempts": "count_if(access_failed)",
    "total_mb": TOTAL_MB,
    "distinct_ips": "bigint(ip_address IS NOT NULL)",
    "first_event": "min(timestamp)",
    "last_event": "max(timestamp)",
}
_TIME_AGGS = {"first_event": "min(first_event)", "last_event": "max(last_event)"}
_MERGE_AGGS = {name: _TIME_AGGS.get(name, f"sum({name})") for name in _EVIDENCE_AGGS}
_MERGE_AGGS["total_mb"] = exact_sum("total_mb")


def _aggregate_daily_evidence(events: DataFrame, cases: DataFrame) -> DataFrame:
    """Aggregate evidence per employee and ``day``.

    The ``returns`` column counts the day's IP addresses by the day they were previously seen.
    """
    previous_seen_day = (
        "lag(day) OVER (PARTITION BY employee_id, ip_address ORDER BY day)"
    )
    returning_ip_counts = (
        "collect_list(struct(seen_before AS since, distinct_ips AS addresses))"
    )
    return (
        prefilter_by_keys(events, cases, "employee_id")
        .groupBy(
            "employee_id", "ip_address", *named_columns(day=f"unix_date({EVENT_DAY})")
        )
        .agg(*named_columns(**_EVIDENCE_AGGS))
        .withColumns(columns(seen_before=previous_seen_day))
        .groupBy("employee_id", "day", "seen_before")
        .agg(*named_columns(**_MERGE_AGGS))
        .groupBy("employee_id", "day")
        .agg(*named_columns(**_MERGE_AGGS, returns=returning_ip_counts))
    )


def _expand_by_period_start(daily_evidence: DataFrame, cases: DataFrame) -> DataFrame:
    """Replicate each daily row once per distinct ``first_day`` of the periods that cover it.

    An IP address is counted only on its first occurrence since ``first_day``, which makes the
    distinct count additive. A single running sum over the day's ``returns``, in descending date
    order, computes this count for every period start.
    """
    period_starts = (
        cases.groupBy("employee_id", "first_day")
        .agg(*named_columns(until="max(last_day)"))
        .groupBy("employee_id")
        .agg(*named_columns(starts="collect_list(struct(first_day, until))"))
    )
    covering_starts = "filter(starts, start -> day >= start.first_day AND day <= start.until).first_day"
    start_markers = "transform(covering, since -> struct(since AS since, bigint(NULL) AS addresses))"
    seen_ip_count = "sum(addresses) OVER (PARTITION BY employee_id, day ORDER BY since DESC NULLS LAST)"
    return (
        daily_evidence.join(period_starts, "employee_id")
        .selectExpr(*daily_evidence.columns, f"{covering_starts} AS covering")
        .filter("size(covering) > 0")
        .repartition("employee_id", "day")
        .selectExpr(
            "employee_id", "day", *_EVIDENCE_AGGS, f"inline(returns || {start_markers})"
        )
        .withColumns(columns(distinct_ips=f"distinct_ips - nvl({seen_ip_count}, 0)"))
        .filter("addresses IS NULL")
        .selectExpr("employee_id", "since AS first_day", "day", *_EVIDENCE_AGGS)
    )


def case_evidence(cases: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per case, summarizing the employee's events during the review period.

    Period bounds are inclusive, a null bound is open-ended, and a reversed period matches no
    events. Cases are joined to daily aggregates rather than raw events, so each period sums one
    row per day, and a hot account's days and periods are distributed across tasks.
    """
    cases = cases.selectExpr(
        "case_id",
        "employee_id",
        f"nvl(unix_date(period_start), {-(2**31)}) AS first_day",
        f"nvl(unix_date(period_end), {2**31 - 1}) AS last_day",
    )
    start_key = ["employee_id", "first_day"]
    period_key = ["employee_id", "first_day", "last_day"]
    period_totals = (
        _expand_by_period_start(_aggregate_daily_evidence(events, cases), cases)
        .join(cases.select(*period_key).distinct(), start_key)
        .filter("day <= last_day")
        .groupBy(*period_key)
        .agg(*named_columns(**_MERGE_AGGS))
    )
    output_exprs = {
        name: name if name in _TIME_AGGS else f"nvl({name}, 0)"
        for name in _EVIDENCE_AGGS
    }
    return cases.join(period_totals, period_key, "left").select(
        "case_id", "employee_id", *named_columns(**output_exprs)
    )
