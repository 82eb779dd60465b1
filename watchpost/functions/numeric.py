"""Arithmetic on doubles that matches the results of decimal arithmetic.

Sizes and scores are decimal quantities stored as doubles. A floating-point sum depends on row
order, so partitioning could affect ties, threshold checks and rounding. These expressions sum
whole units and whole millionths separately. Both sums are exact for totals up to 9e15 and for more
than 1e13 rows, and use fast native arithmetic. Any residual below a millionth is summed
separately, and larger totals lose precision like any double instead of overflowing.
"""

# Scale millionths down by a power of two, which is lossless and prevents totals from overflowing.
_ONE_MILLIONTH = f"{2**-20!r}D"
_ONE_UNIT = f"{1e6 * 2**-20!r}D"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, because Spark orders NaN above every number."""
    return f"nanvl({value}, NULL)"


def to_millionths(value: str) -> str:
    """Convert a value to the nearest whole number of millionths."""
    return f"rint(({value}) * 1e6)"


def _scaled_sum(value: str) -> str:
    units = f"rint({value})"
    millionths = f"nanvl({to_millionths(f'{value} - {units}')}, 0D)"
    residual = (
        f"if(abs({value}) < 9e9, {value} - ({units} * 1e6 + {millionths}) / 1e6, 0D)"
    )
    exact_total = (
        f"sum({units}) * {_ONE_UNIT} + sum(bigint({millionths})) * {_ONE_MILLIONTH}"
    )
    return f"({exact_total} + sum({residual}) * {_ONE_UNIT})"


def exact_sum(value: str) -> str:
    """Return a sum that is independent of row order, or null if there are no values."""
    return f"({_scaled_sum(value)} / {_ONE_UNIT})"


def exact_mean(value: str) -> str:
    """Return the mean, or null if there are no values. Divides once to preserve rounding ties."""
    return f"try_divide({_scaled_sum(value)}, count({value}) * {_ONE_UNIT})"


def exact_ratio(numerator: str, denominator: str) -> str:
    """Return the ratio of two decimal quantities, or null if the denominator is 0."""
    return f"try_divide({to_millionths(numerator)}, {to_millionths(denominator)})"


def percentage(count: str, total: str) -> str:
    """Return a count as a percentage of a total, or null if the total is 0."""
    return f"try_divide(100D * {count}, {total})"


def round_half_even(value: str) -> str:
    """Round a computed score half to even at 2 decimal places. Use ``bround`` for decimal inputs."""
    return f"(rint(({value}) * 100) / 100)"
