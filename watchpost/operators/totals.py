"""Additive event aggregates that let multiple summaries share one scan of the log.

A summary built with ``get_total_exprs`` accepts either scored events or the output of ``roll_up``,
provided that the rollup's grain includes the summary's grouping columns.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from watchpost.functions.events import (
    FROM_HIGH_RISK_LOCATION,
    HIGH_RISK_EVENT_COUNT,
    IS_FOREIGN,
    TOTAL_MB,
)
from watchpost.functions.numeric import exact_sum
from watchpost.functions.sql import named_columns


class TotalExprs(NamedTuple):
    """SQL aggregate expressions, one for each total."""

    events: str
    scored: str
    points: str
    high_risk: str
    after_hours: str
    failed: str
    from_abroad: str
    from_high_risk_location: str
    mb: str

    @property
    def mean_score(self) -> str:
        return f"try_divide({self.points}, {self.events})"

    @property
    def rounded_mean_score(self) -> str:
        return f"round({self.mean_score}, 2)"

    @property
    def rounded_mb(self) -> str:
        return f"round({self.mb}, 2)"


SCORE_TOTALS = ("events", "scored", "points", "high_risk")

_EVENT_TOTAL_EXPRS = TotalExprs(
    events="count(*)",
    scored="count(rule_score)",
    points="sum(rule_score)",
    high_risk=HIGH_RISK_EVENT_COUNT,
    after_hours="count_if(is_after_hours)",
    failed="count_if(access_failed)",
    from_abroad=f"count_if({IS_FOREIGN})",
    from_high_risk_location=f"count_if({FROM_HIGH_RISK_LOCATION})",
    mb=TOTAL_MB,
)
_ROLLUP_TOTAL_EXPRS = TotalExprs(
    **{name: f"coalesce(sum({name}), 0)" for name in TotalExprs._fields}
    | {"mb": exact_sum("mb")}
)


def get_total_exprs(df: DataFrame) -> TotalExprs:
    """Return the aggregate expressions for ``df``: either events or a rollup, which may omit unused totals."""
    return (
        _ROLLUP_TOTAL_EXPRS
        if set(SCORE_TOTALS) <= set(df.columns)
        else _EVENT_TOTAL_EXPRS
    )


def roll_up(df: DataFrame, *grain: str | Column) -> DataFrame:
    """Aggregate totals at the given grain, keeping each group's earliest ``timestamp``."""
    return df.groupBy(*grain).agg(
        *named_columns(timestamp="min(timestamp)", **get_total_exprs(df)._asdict())
    )
