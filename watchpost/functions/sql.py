"""Helpers for safely building Spark SQL expressions."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from numbers import Integral, Real

from pyspark.sql import Column
from pyspark.sql.functions import expr

_PLAIN_TEXT = re.compile(r"[\w #.,:;-]*", re.ASCII)


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | Integral():
            return str(value).upper()
        case Real():
            return f"double('{float(value)!r}')"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case timedelta():
            return f"INTERVAL {value // timedelta(microseconds=1)} MICROSECONDS"
        case str() if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        case str():
            # Hex-encode so that quoting, escape settings and ${...} substitution have no effect.
            return f"string(X'{value.encode().hex()}')"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def is_in(column: str, values: Iterable[object]) -> str:
    """Build an ``IN`` predicate. An empty list of values matches no rows."""
    value_list = ", ".join(map(literal, values))
    return f"{column} IN ({value_list})" if value_list else "FALSE"


def case_when(cases: Mapping[str, object], default: object = None) -> str:
    """Build a ``CASE`` expression returning the first true condition's result, or the default."""
    branches = [
        f"WHEN {condition} THEN {literal(result)}"
        for condition, result in cases.items()
    ]
    if not branches:
        return literal(default)
    return f"CASE {' '.join(branches)} ELSE {literal(default)} END"


def map_lookup(
    column: str, mapping: Mapping[object, object], default: object = None
) -> str:
    """Look up a column's value in a mapping, using the default for null and unmapped values."""
    return case_when(
        {f"{column} = {literal(key)}": mapping[key] for key in mapping}, default
    )


def partition_by_clause(partition_cols: Sequence[str]) -> str:
    """Build a window's ``PARTITION BY`` clause. With no columns, the window spans all rows."""
    return f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""


def named_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``agg`` and ``select``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def columns(**expressions: str) -> dict[str, Column]:
    """Return a name-to-column mapping from the keyword arguments, for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}
