"""Strict parsing of potentially malformed CSV lines.

Spark's ``from_csv`` is lenient: it accepts unclosed quotes, ``1e3`` as a size and a bare date as a
timestamp. Exports that feed risk scores need every such line quarantined with a reason.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from watchpost.functions.sql import case_when, literal, named_columns, is_in
from watchpost.sources import schemas

GOOD = "good"
SKIPPED = "skipped"
QUARANTINED = "quarantined"

# Possessive quantifiers keep matching linear, even on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    schemas.INT: r"-?\d+",
    schemas.DOUBLE: r"-?\d+(\.\d+)?",
    schemas.BOOLEAN: r"(?i:true|false)",
    schemas.DATE: _DATE_PATTERN,
    schemas.TIMESTAMP_NTZ: rf"{_DATE_PATTERN} \d\d:\d\d:\d\d",
}


def _fields(line_col: str) -> str:
    """Build SQL that splits a line into unquoted fields, or null if the quoting is malformed."""
    raw_fields = (
        f"regexp_extract_all({line_col} || ',', {literal(f'({_FIELD_PATTERN}),')})"
    )
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""CASE
        WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',')
        WHEN {line_col} RLIKE {literal(_RECORD_PATTERN)}
        THEN transform({raw_fields}, field -> if(startswith(field, '"'), {unquoted}, field))
    END"""


def _cast_field_expr(expr: str, field: StructField) -> str:
    """Build SQL that casts a string to the field's type, or null if it is empty or invalid."""
    if field.dataType == schemas.STRING:
        return f"nullif({expr}, '')"
    pattern = literal(rf"\A(?:{_TYPE_PATTERNS[field.dataType]})\z")
    return f"if({expr} RLIKE {pattern}, try_cast({expr} AS {field.dataType.simpleString()}), NULL)"


def parse_lines(
    lines_df: DataFrame, schema: StructType, required: Sequence[str]
) -> DataFrame:
    """Parse the ``line`` column, adding the schema's columns, a ``status`` and a ``reason``.

    Empty lines and headers are skipped. A line is good if its quotes are balanced, its field count
    matches the schema, the ``required`` fields are present, and each value is valid for its type.
    All other lines are quarantined, and only those have a reason. Fields are never trimmed, and
    empty fields become null.
    """
    raw_exprs = {
        field.name: f"get(_fields, {index})" for index, field in enumerate(schema)
    }
    cast_exprs = {
        field.name: _cast_field_expr(raw_exprs[field.name], field) for field in schema
    }
    first_col = schema.names[0]
    is_header = is_in("substring_index(line, ',', 1)", [first_col, f'"{first_col}"'])
    is_skipped = f"line = '' OR {is_header}"
    quarantine_rules = {
        is_skipped: None,
        "_fields IS NULL": "broken quotes",
        f"size(_fields) != {len(schema)}": "wrong number of fields",
        **{f"{raw_exprs[name]} = ''": f"missing {name}" for name in required},
        **{
            f"{raw_exprs[field.name]} != '' AND {field.name} IS NULL": f"invalid {field.name}"
            for field in schema
            if field.dataType != schemas.STRING
        },
    }
    status_expr = case_when(
        {"reason IS NOT NULL": QUARANTINED, is_skipped: SKIPPED}, GOOD
    )
    return (
        # Spark would inline a plain expression into every downstream filter, once per field. A
        # generator acts as an optimization barrier, so each line is split only once.
        lines_df.selectExpr("*", f"explode_outer(array({_fields('line')})) AS _fields")
        .select("*", *named_columns(**cast_exprs))
        .selectExpr("* EXCEPT (_fields)", f"{case_when(quarantine_rules)} AS reason")
        .selectExpr("*", f"{status_expr} AS status")
    )


def parse_access_log_lines(lines_df: DataFrame) -> DataFrame:
    """Parse access log export lines with ``parse_lines``."""
    return parse_lines(lines_df, schemas.ACCESS_LOGS, required=("log_id", "timestamp"))


def parse_roster_lines(lines_df: DataFrame) -> DataFrame:
    """Parse roster export lines with ``parse_lines``."""
    return parse_lines(lines_df, schemas.EMPLOYEES, required=("employee_id",))


def filter_by_status(parsed_df: DataFrame, status: str) -> DataFrame:
    """Return the parsed lines with the given status: ``GOOD``, ``SKIPPED`` or ``QUARANTINED``."""
    return parsed_df.filter(f"status = {literal(status)}")
