"""Input tables shared by a job's reports, to avoid repeated scans of the log."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from watchpost.functions.calendar import EVENT_DAY, EVENT_MONTH
from watchpost.functions.events import (
    FROM_SUSPICIOUS_LOCATION,
    is_exfiltration,
    is_larger_than,
)
from watchpost.functions.sql import literal, named_columns
from watchpost.operators.reports import data_loss, overview
from watchpost.operators.totals import SCORE_TOTALS, roll_up
from watchpost.plans.outputs import run_concurrently
from watchpost.plans.published import PublishedScoring
from watchpost.plans.scoring import Scoring
from watchpost.sources.scratch import materialize

type AnyScoring = Scoring | PublishedScoring

SHARED_TABLES = ("risk", "monthly", "hourly", "notable")

_NOTABLE_EVENT_CONDITIONS = (
    "access_failed",
    "action = 'DELETE'",
    FROM_SUSPICIOUS_LOCATION,
    is_larger_than(data_loss.LARGE_TRANSFER_MB),
    is_exfiltration(data_loss.EXFILTRATION_MB),
    data_loss.IS_HIGHLY_CONFIDENTIAL_TRANSFER_OR_DELETE,
)
_UNUSED_COLUMNS = (
    "date",
    "hour",
    "day_of_week",
    "session_duration_min",
    "device_type",
    "vpn_used",
)


def _aggregate_by_month(events: DataFrame) -> DataFrame:
    trend_start = overview.get_trend_start_date(events)
    date_expr = (
        f"if(date >= {literal(trend_start)}, date, NULL)" if trend_start else "date"
    )
    totals = roll_up(
        events,
        "employee_id",
        "department",
        *named_columns(month=EVENT_MONTH, date=date_expr),
    )
    # Co-locate each account's few rows in one file so reports can pre-aggregate before shuffling.
    return totals.repartition("employee_id")


def _aggregate_by_hour(events: DataFrame) -> DataFrame:
    totals = roll_up(events, "hour", "day_of_week", *named_columns(day=EVENT_DAY))
    return totals.select("hour", "day_of_week", "timestamp", *SCORE_TOTALS)


@dataclass(frozen=True)
class ReportInputs:
    """Report input tables derived from one scoring run.

    ``monthly`` aggregates events by employee, department and month. Within the daily trend window
    it also groups by the stored ``date``; earlier events get a null ``date``. ``hourly`` aggregates
    event scores by day and the stored ``hour`` and ``day_of_week``. ``notable`` holds failed
    accesses, deletions, events from suspicious locations, and large or highly confidential
    transfers.
    """

    employees: DataFrame
    events: DataFrame
    scores: DataFrame
    risk: DataFrame
    monthly: DataFrame
    hourly: DataFrame
    notable: DataFrame

    @classmethod
    def of(
        cls, scoring: AnyScoring, employees: DataFrame, stored: Collection[str] = ()
    ) -> "ReportInputs":
        """Build the inputs, materializing the tables named in ``stored`` for reuse across reports.

        Tables that do not depend on model scores are written while the model is being fitted.
        """
        events = scoring.events
        is_notable = " OR ".join(f"({cond})" for cond in _NOTABLE_EVENT_CONDITIONS)
        builders = {
            "risk": lambda: scoring.risk_table(employees).drop("unique_resources"),
            "monthly": lambda: _aggregate_by_month(events),
            "hourly": lambda: _aggregate_by_hour(events),
            "notable": lambda: events.filter(is_notable).drop(*_UNUSED_COLUMNS),
        }

        def build_table(name: str) -> DataFrame:
            df = builders[name]()
            return materialize(df, name) if name in stored else df

        tables = run_concurrently(
            events.sparkSession, *(partial(build_table, name) for name in builders)
        )
        return cls(
            employees,
            events,
            scoring.scores,
            **dict(zip(builders, tables, strict=True)),
        )
