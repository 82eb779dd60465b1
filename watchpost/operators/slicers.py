"""Dashboard slicers (filters) and evaluation of measures on the filtered data.

Filters propagate one way, from employees to their events: department, risk level and name filter
both tables, while dates filter only events. Scores are never refitted on the filtered data.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from itertools import batched, chain

from pyspark.sql import DataFrame

from watchpost.functions.measures import ACTIVITY_AGGREGATES
from watchpost.functions.sql import literal, named_columns, is_in
from watchpost.operators.joins import attach
from watchpost.operators.measures import (
    DashboardTables,
    aggregate_activity,
    build_measure_columns,
)
from watchpost.sources.scratch import new_scratch_path, materialize_if_large

# Each slicer uses one bit of a bigint mask.
SLICERS_PER_PASS = 63


@dataclass(frozen=True)
class Slicer:
    """A set of dashboard filter selections. Date bounds are inclusive, and empty fields are ignored."""

    date_from: date | None = None
    date_to: date | None = None
    departments: Sequence[str | None] | None = None
    risk_levels: Sequence[str | None] | None = None
    name_contains: str | None = None

    @property
    def filters_employees(self) -> bool:
        return bool(self.departments or self.risk_levels or self.name_contains)

    @property
    def employee_condition(self) -> str:
        """SQL predicate for the employee filters. Names use a literal, case-insensitive substring match."""
        predicates = ["TRUE"]
        if self.departments:
            predicates.append(is_in("department", self.departments))
        if self.risk_levels:
            predicates.append(is_in("risk_level", self.risk_levels))
        if self.name_contains:
            predicates.append(
                f"contains(lower(full_name), lower({literal(self.name_contains)}))"
            )
        return " AND ".join(predicates)

    @property
    def date_condition(self) -> str:
        """SQL predicate that checks whether an event's timestamp is within the date range."""
        predicates = ["TRUE"]
        if self.date_from:
            predicates.append(
                f"timestamp >= {literal(datetime.combine(self.date_from, time.min))}"
            )
        if self.date_to:
            predicates.append(
                f"timestamp <= {literal(datetime.combine(self.date_to, time.max))}"
            )
        return " AND ".join(predicates)


def iter_saved_slicers(saved_slicers: DataFrame) -> Iterator[tuple[int, Slicer]]:
    """Yield a ``(slicer_id, Slicer)`` pair for each row of a table of saved slicers."""
    for row in saved_slicers.toLocalIterator():
        filters = row.asDict()
        yield filters.pop("slicer_id"), Slicer(**filters)


def apply_slicers(tables: DashboardTables, slicer: Slicer) -> DashboardTables:
    """Filter the dashboard tables by one slicer.

    Events from accounts not on the roster are kept only when no employee filter is set.
    """
    events = tables.events.filter(slicer.date_condition)
    if not slicer.filters_employees:
        return DashboardTables(tables.employees, events)
    employees = tables.employees.filter(slicer.employee_condition)
    matched_events = attach(
        events,
        materialize_if_large(employees.select("employee_id"), "slice"),
        "employee_id",
    )
    return DashboardTables(employees, matched_events.select(*events.columns))


def evaluate_measures_by_slicer(
    tables: DashboardTables,
    slicers: Iterable[tuple[int, Slicer]],
    names: Sequence[str],
    batch_size: int = SLICERS_PER_PASS,
) -> DataFrame:
    """Evaluate the named measures for each slicer, returning one row per ``slicer_id``.

    Each batch of slicers takes one scan of the events. With multiple batches, each result is written
    to scratch storage before the next is evaluated, so memory use and query plan size stay bounded.
    """
    batches = batched(slicers, min(batch_size, SLICERS_PER_PASS))
    first_batch = next(batches, ())
    second_batch = next(batches, None)
    if second_batch is None:
        return _evaluate_slicer_batch(tables, first_batch, names)
    spark = tables.events.sparkSession
    path = new_scratch_path(spark, "sliced-measures")
    for batch in chain([first_batch, second_batch], batches):
        _evaluate_slicer_batch(tables, batch, names).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _bitmask_expr(conditions: Iterable[str]) -> str:
    """Build a bigint bitmask expression whose n-th bit is set when the n-th condition is true."""
    bit_exprs = (
        f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(conditions)
    )
    return " | ".join(["0L", *bit_exprs])


def _build_slicer_masks(slicers: Sequence[Slicer]) -> tuple[str, str, str]:
    """Build bitmasks of the slicers matched by an employee, an event timestamp and a non-roster account."""
    return (
        _bitmask_expr(slicer.employee_condition for slicer in slicers),
        _bitmask_expr(slicer.date_condition for slicer in slicers),
        _bitmask_expr(literal(not slicer.filters_employees) for slicer in slicers),
    )


def add_slicer_masks(
    tables: DashboardTables, slicers: Sequence[Slicer]
) -> DashboardTables:
    """Add a ``passes`` bitmask to both tables, with the n-th bit set if the row matches the n-th slicer."""
    if len(slicers) > SLICERS_PER_PASS:
        raise ValueError(f"one pass takes at most {SLICERS_PER_PASS} states")
    employee_mask, date_mask, default_mask = _build_slicer_masks(slicers)
    employees = tables.employees.selectExpr("*", f"{employee_mask} AS passes")
    # Only employees whose mask differs from the default for non-roster accounts need to be joined.
    mask_lookup = employees.filter(f"passes != ({default_mask})").select(
        "employee_id", "passes"
    )
    events = attach(
        tables.events,
        materialize_if_large(mask_lookup, "slices"),
        "employee_id",
        "left",
    ).selectExpr(
        *tables.events.columns,
        f"({date_mask}) & coalesce(passes, {default_mask}) AS passes",
    )
    return DashboardTables(employees, events)


def explode_slicer_mask(df: DataFrame, ids: Mapping[int, int]) -> DataFrame:
    """Explode ``passes`` into one row per set bit in ``ids``, which maps bit position to ``slicer_id``."""
    matched_ids = ", ".join(
        f"if(getbit(passes, {bit}) = 1, {literal(slicer_id)}, NULL)"
        for bit, slicer_id in ids.items()
    )
    explode_expr = f"explode(CAST(array({matched_ids}) AS ARRAY<BIGINT>)) AS slicer_id"
    return df.selectExpr("*", explode_expr).filter("slicer_id IS NOT NULL")


def measure_states(
    people: DataFrame, totals: DataFrame, ids: Mapping[int, int], names: Sequence[str]
) -> DataFrame:
    """Compute the named measures per slicer from employees and event totals with ``passes`` bitmasks."""
    # A placeholder row with all bits set ensures that slicers with no matching rows still get a result.
    placeholder = people.sparkSession.range(1, numPartitions=1).selectExpr(
        "-1L AS passes"
    )
    combined = (
        people.selectExpr("*", "TRUE AS on_roster")
        .unionByName(totals, allowMissingColumns=True)
        .unionByName(placeholder, allowMissingColumns=True)
    )
    return (
        explode_slicer_mask(combined, ids)
        .groupBy("slicer_id")
        .agg(*build_measure_columns(names))
    )


def _evaluate_slicer_batch(
    tables: DashboardTables, batch: Sequence[tuple[int, Slicer]], names: Sequence[str]
) -> DataFrame:
    """Evaluate the named measures for a batch of slicers in one scan.

    Each row has a bitmask of the slicers it matches. Events are pre-aggregated by employee and mask,
    so individual events are never joined or duplicated per slicer.
    """
    employee_mask, date_mask, default_mask = _build_slicer_masks(
        [slicer for _, slicer in batch]
    )
    employees = tables.employees.selectExpr("*", f"{employee_mask} AS passes")
    totals = (
        aggregate_activity(
            tables.events, "employee_id", *named_columns(in_period=date_mask)
        )
        .join(employees.select("employee_id", "passes"), "employee_id", "left")
        .selectExpr(
            *ACTIVITY_AGGREGATES,
            f"in_period & coalesce(passes, {default_mask}) AS passes",
        )
    )
    slicer_ids_by_bit = dict(enumerate(slicer_id for slicer_id, _ in batch))
    return measure_states(employees, totals, slicer_ids_by_bit, names)
