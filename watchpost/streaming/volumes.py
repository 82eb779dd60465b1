"""Monitor that raises an alert when an account's monthly transfer volume exceeds the review limit."""

import math
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from watchpost.functions.calendar import EVENT_DAY, EVENT_HOUR, month_label
from watchpost.functions.events import HAS_EMPLOYEE
from watchpost.functions.numeric import exact_sum
from watchpost.functions.sql import columns, literal, named_columns
from watchpost.operators.joins import prefilter_by_keys
from watchpost.operators.prepare import derive_transfer_fields
from watchpost.sources.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema
from watchpost.sources.store import Batch, Table
from watchpost.streaming.monitor import BoundedLatenessMonitor, define_event_table

_KEY_COLUMNS = ("employee_id", "month")
_VOLUME_SCHEMA = schema(
    employee_id=STRING, month=STRING, total_mb=DOUBLE, transfer_count=LONG
)
_MONTH_START = "CAST(month || '-01' AS TIMESTAMP_NTZ)"


@dataclass
class MonthlyVolumeAlerts(BoundedLatenessMonitor):
    """Upserts one alert per account and calendar month whose transfer volume exceeds ``limit_mb``.

    The alert identifies the transfer at which the running total first exceeded the limit, ordered by
    ``timestamp`` and then ``log_id``. To stay exact and avoid overflow, running totals use each
    transfer's ``weight``: its size in integer hundredths of an MB, capped just above the limit.
    """

    limit_mb: float = 500

    ledger = define_event_table(
        "transfers",
        schema(employee_id=STRING, month=STRING, download_size_mb=DOUBLE, weight=LONG),
    )
    volumes = Table(
        "volumes", schema(_VOLUME_SCHEMA, total_weight=LONG), _KEY_COLUMNS, _MONTH_START
    )
    alerts = Table(
        "alerts",
        schema(_VOLUME_SCHEMA, crossing_log_id=STRING, crossed_at=TIMESTAMP_NTZ),
        _KEY_COLUMNS,
        _MONTH_START,
    )

    @property
    def _limit(self) -> int:
        return math.floor(Decimal(str(self.limit_mb)) * 100)

    def select(self, feed_df: DataFrame) -> DataFrame:
        weight_expr = f"bigint(least(rint(download_size_mb * 100), {self._limit + 1}))"
        return (
            derive_transfer_fields(feed_df)
            .filter(f"{HAS_EMPLOYEE} AND download_size_mb > 0")
            .withColumns(columns(month=month_label(EVENT_DAY), weight=weight_expr))
        )

    def update(
        self, batch: Batch, events_df: DataFrame, min_event_time: datetime
    ) -> None:
        month_start = datetime(min_event_time.year, min_event_time.month, 1)
        delta_df = events_df.selectExpr(
            *_KEY_COLUMNS,
            "download_size_mb AS total_mb",
            "1L AS transfer_count",
            "weight AS total_weight",
        )
        existing_df = self.store.read(
            self.volumes, month_start, events_df.select(*_KEY_COLUMNS).distinct()
        )
        volumes_df = (
            delta_df.unionByName(existing_df)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                *named_columns(
                    total_mb=exact_sum("total_mb"),
                    transfer_count="sum(transfer_count)",
                    total_weight="sum(total_weight)",
                )
            )
        )
        over_limit_df = batch.write(self.volumes, volumes_df).filter(
            f"total_weight > {self._limit}"
        )

        # Threshold crossings before the earliest new transfer are unaffected, so reuse them.
        existing_alerts_df = self.store.read(self.alerts, month_start)
        prior_crossings_df = existing_alerts_df.filter(
            f"crossed_at < {literal(min_event_time)}"
        )
        existing_df = self.store.read(self.ledger, min_event_time).filter(
            f"timestamp >= {literal(min_event_time)}"
        )
        recent_df = prefilter_by_keys(
            events_df.unionByName(existing_df), over_limit_df, "employee_id"
        )
        crossings_df = self._crossings(recent_df, over_limit_df)
        crossings_df = crossings_df.unionByName(
            prior_crossings_df.select(*crossings_df.columns)
        )
        batch.write(self.alerts, over_limit_df.join(crossings_df, list(_KEY_COLUMNS)))

    def results(self) -> DataFrame:
        return self.store.read(self.alerts)

    def _crossings(self, recent_df: DataFrame, volumes_df: DataFrame) -> DataFrame:
        """Find the recent transfers that crossed the limit, working backwards from each monthly total.

        Hourly totals locate the crossing hour first, so only that hour's transfers need sorting.
        """
        window_prefix = "PARTITION BY employee_id, month ORDER BY"
        recent_df = recent_df.withColumns(columns(hour=EVENT_HOUR))
        crossing_hours_df = (
            recent_df.groupBy(*_KEY_COLUMNS, "hour")
            .agg(*named_columns(in_hour="sum(weight)"))
            .join(volumes_df, list(_KEY_COLUMNS))
            .withColumns(
                columns(
                    before=f"total_weight - sum(in_hour) OVER ({window_prefix} hour DESC)"
                )
            )
            .filter(f"before <= {self._limit} AND before + in_hour > {self._limit}")
        )
        return (
            recent_df.join(crossing_hours_df, [*_KEY_COLUMNS, "hour"])
            .withColumns(
                columns(
                    after=f"before + sum(weight) OVER ({window_prefix} timestamp, log_id)"
                )
            )
            .filter(f"after - weight <= {self._limit} AND after > {self._limit}")
            .selectExpr(
                *_KEY_COLUMNS, "log_id AS crossing_log_id", "timestamp AS crossed_at"
            )
        )
