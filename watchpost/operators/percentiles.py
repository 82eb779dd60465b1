"""Exact percentiles that scale to any number of rows.

Spark's built-in ``percentile`` collects every distinct value in one task. These functions build a
histogram instead, then search only the bin that contains the target position.
"""

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from watchpost.functions.sql import columns, literal, named_columns

BINS = 16_384


class _Bin(NamedTuple):
    """A histogram bin with values ``low`` to ``high`` at sorted positions ``first`` to ``last``."""

    low: float
    high: float
    first: int
    last: int

    def value_at(self, position: int) -> float | None:
        """Return the value at ``position`` if the bin's bounds determine it, otherwise None."""
        if position == self.first or self.low == self.high:
            return self.low
        return self.high if position == self.last else None


def _bin_index_expr(column: str, low: float, high: float, bins: int) -> str:
    return f"width_bucket({column}, {literal(low)}, {literal(high)}, {bins})"


def _refine_bins(
    df: DataFrame, column: str, bin_by_position: dict[int, _Bin], bins: int
) -> dict[int, _Bin]:
    """Split each position's bin in a single pass and return the sub-bin containing the position."""
    parents = sorted(set(bin_by_position.values()))
    when_clauses = " ".join(
        f"WHEN {column} BETWEEN {literal(parent.low)} AND {literal(parent.high)} "
        f"THEN {index * (bins + 2)} + {_bin_index_expr(column, parent.low, parent.high, bins)}"
        for index, parent in enumerate(parents)
    )
    histogram = (
        df.groupBy(*named_columns(bin=f"CASE {when_clauses} END"))
        .agg(
            *named_columns(size="count(*)", low=f"min({column})", high=f"max({column})")
        )
        .filter("bin IS NOT NULL")
        .toArrow()
        .sort_by("bin")
    )
    sizes, lows, highs = (
        histogram[name].to_numpy() for name in ("size", "low", "high")
    )
    refined = {}
    for position, parent in bin_by_position.items():
        child_indices = np.flatnonzero((lows >= parent.low) & (highs <= parent.high))
        ends = parent.first + sizes[child_indices].cumsum()
        offset = np.searchsorted(ends, position, side="right")
        child_index = child_indices[offset]
        end = int(ends[offset])
        refined[position] = _Bin(
            float(lows[child_index]),
            float(highs[child_index]),
            end - int(sizes[child_index]),
            end - 1,
        )
    return refined


def _find_values_at_positions(
    df: DataFrame, column: str, positions: Iterable[int], root_bin: _Bin, bins: int
) -> dict[int, float]:
    values: dict[int, float | None] = {}
    pending = dict.fromkeys(positions, root_bin)
    while pending:
        pending = _refine_bins(df, column, pending, bins)
        values |= {
            position: sub_bin.value_at(position)
            for position, sub_bin in pending.items()
        }
        pending = {
            position: pending[position]
            for position in pending
            if values[position] is None
        }
    return values


def compute_percentiles(
    df: DataFrame,
    column: str,
    quantiles: Sequence[float],
    bounds: tuple[float, float],
    row_count: int,
    bins: int = BINS,
) -> list[float | None]:
    """Return the linearly interpolated value at each quantile (0 to 1), or Nones for empty input.

    All ``row_count`` values must lie within ``bounds``. Each pass narrows the search by a factor
    of ``bins`` and collects only a histogram, so even billions of rows take about three passes.
    """
    if row_count == 0:
        return [None] * len(quantiles)
    ranks = [Fraction(str(quantile)) * (row_count - 1) for quantile in quantiles]
    positions = {
        round_fn(rank) for rank in ranks for round_fn in (math.floor, math.ceil)
    }
    values = _find_values_at_positions(
        df, column, positions, _Bin(*bounds, 0, row_count - 1), bins
    )

    def interpolate(rank: Fraction) -> float:
        lower = values[math.floor(rank)]
        upper = values[math.ceil(rank)]
        return lower + float(rank % 1) * (upper - lower)

    return [interpolate(rank) for rank in ranks]


def compute_group_percentile(
    df: DataFrame,
    group_col: str,
    column: str,
    quantile: float,
    bounds: tuple[float, float],
    bins: int = BINS,
) -> DataFrame:
    """Compute each group's ``lowest`` and ``highest`` value and its interpolated ``percentile``.

    Regardless of group size, a task processes only the group's histogram and the distinct values
    of at most two bins.
    """
    numerator, denominator = Fraction(str(quantile)).as_integer_ratio()
    binned = df.select(
        group_col,
        *named_columns(value=column, bin=_bin_index_expr(column, *bounds, bins)),
    )
    group_window = f"OVER (PARTITION BY {group_col})"
    candidate_bins = (
        binned.groupBy(group_col, "bin")
        .agg(*named_columns(size="count(*)", low="min(value)", high="max(value)"))
        .withColumns(
            columns(
                lowest=f"min(low) {group_window}",
                highest=f"max(high) {group_window}",
                place=f"(sum(size) {group_window} - 1) * {numerator}D / {denominator}D",
                before=f"sum(size) OVER (PARTITION BY {group_col} ORDER BY bin) - size",
            )
        )
        .filter("before <= ceil(place) AND before + size > floor(place)")
    )
    cumulative_count = (
        f"before + sum(count) OVER (PARTITION BY {group_col}, bin ORDER BY value)"
    )
    lower = "min(value) FILTER (WHERE reached > floor(place))"
    upper = "min(value) FILTER (WHERE reached > ceil(place))"
    return (
        binned.groupBy(group_col, "bin", "value")
        .count()
        .join(candidate_bins, [group_col, "bin"])
        .withColumns(columns(reached=cumulative_count))
        .groupBy(group_col, "lowest", "highest")
        .agg(
            *named_columns(percentile=f"{lower} + max(place % 1) * ({upper} - {lower})")
        )
    )
