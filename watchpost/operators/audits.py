"""Data quality checks that validate the access log and roster against the data dictionary."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from watchpost import vocabulary
from watchpost.functions.events import IS_TRANSFER
from watchpost.functions.sql import literal, named_columns, is_in
from watchpost.operators.joins import attach
from watchpost.operators.prepare import CALENDAR_FIELDS, off_hours_exprs
from watchpost.policy import ACTION_POINTS, LOCATION_POINTS, SENSITIVITY_POINTS
from watchpost.sources.schemas import ACCESS_LOGS, EMPLOYEES

_ALLOWED_VALUES = {
    "sensitivity_level": SENSITIVITY_POINTS,
    "action": ACTION_POINTS,
    "location": LOCATION_POINTS,
}

# Maximum lengths of roster string columns, in characters.
_MAX_LENGTHS = {"full_name": 100, "email": 150, "role": 80}

# Null conditions are treated as false, so a null value only fails the missing_value check.
_EVENT_CHECKS = {
    "missing_value": " OR ".join(f"{name} IS NULL" for name in ACCESS_LOGS.names),
    "calendar_mismatch": " OR ".join(
        f"{name} != ({expr})"
        for name, expr in (CALENDAR_FIELDS | off_hours_exprs()).items()
    ),
    "unknown_resource": "resource_type IS NOT NULL AND catalog_level IS NULL",
    "sensitivity_mismatch": "sensitivity_level != catalog_level",
    "unlisted_value": " OR ".join(
        f"NOT {is_in(name, allowed)}" for name, allowed in _ALLOWED_VALUES.items()
    ),
    "vpn_mismatch": "vpn_used != (location = 'VPN')",
    "bad_size": (
        "download_size_mb < 0 OR isnan(download_size_mb)"
        f" OR (download_size_mb > 0 AND NOT {IS_TRANSFER})"
    ),
    "short_session": "session_duration_min < 1",
}
_ACCOUNT_CHECKS = {
    "unknown_employee": "employee_id IS NOT NULL AND on_roster IS NULL",
    "department_mismatch": "department != roster_department",
}
LOG_CHECKS = _EVENT_CHECKS | _ACCOUNT_CHECKS
DUPLICATE_CHECK = "repeated_log_id"

ROSTER_CHECKS = {
    "missing_value": " OR ".join(
        f"{name} IS NULL" for name in EMPLOYEES.names if name != "manager_id"
    ),
    "unlisted_department": f"NOT {is_in('department', vocabulary.DEPARTMENTS)}",
    "unlisted_status": f"NOT {is_in('employment_status', vocabulary.EMPLOYMENT_STATUSES)}",
    "too_long": " OR ".join(
        f"length({name}) > {limit}" for name, limit in _MAX_LENGTHS.items()
    ),
    "unknown_manager": "manager_id IS NOT NULL AND manager_on_roster IS NULL",
    "own_manager": "manager_id = employee_id",
    "access_before_hire": "CAST(first_access AS DATE) < hire_date",
}


def _failed_checks_expr(checks: Mapping[str, str]) -> str:
    """Build a SQL array of the names of the checks whose failure condition is true."""
    check_exprs = (
        f"if({condition}, {literal(name)}, NULL)" for name, condition in checks.items()
    )
    return f"array_compact(array({', '.join(check_exprs)}))"


def find_access_log_violations(
    logs: DataFrame, employees: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per ``log_id`` that fails a check, with ``copies`` and ``failed_checks``."""
    roster = employees.selectExpr(
        "employee_id", "department AS roster_department", "TRUE AS on_roster"
    )
    catalog_levels = catalog.selectExpr(
        "resource_type", "sensitivity_level AS catalog_level"
    )
    # Duplicate detection shuffles every ID, so pack check results into a bitmask to keep rows small.
    check_bits = {name: 1 << position for position, name in enumerate(LOG_CHECKS)}

    def build_bitmask(checks: Mapping[str, str]) -> str:
        return " | ".join(
            f"if({condition}, {check_bits[name]}, 0)"
            for name, condition in checks.items()
        )

    checked_logs = attach(logs, catalog_levels, "resource_type", "left").selectExpr(
        "log_id",
        "employee_id",
        "department",
        f"{build_bitmask(_EVENT_CHECKS)} AS verdicts",
    )
    bit_conditions = {
        name: f"(verdicts & {bit}) != 0" for name, bit in check_bits.items()
    }
    return (
        attach(checked_logs, roster, "employee_id", "left")
        .groupBy(
            "log_id",
            *named_columns(verdicts=f"verdicts | {build_bitmask(_ACCOUNT_CHECKS)}"),
        )
        .agg(*named_columns(copies="count(*)"))
        .filter("verdicts != 0 OR copies > 1")
        .select(
            "log_id",
            "copies",
            *named_columns(
                failed_checks=_failed_checks_expr(
                    bit_conditions | {DUPLICATE_CHECK: "copies > 1"}
                )
            ),
        )
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Count the log rows that fail each check, reporting 0 for checks with no failures.

    The first occurrence of an event is not counted as a duplicate.
    """
    row_count_exprs = {
        name: f"if(array_contains(failed_checks, {literal(name)}), copies, 0)"
        for name in LOG_CHECKS
    } | {DUPLICATE_CHECK: "copies - 1"}
    total_exprs = {
        name: f"coalesce(sum({expr}), 0)" for name, expr in row_count_exprs.items()
    }
    return violations.agg(*named_columns(**total_exprs)).unpivot(
        [], None, "check_name", "violations"
    )


def audit_roster(employees: DataFrame, logs: DataFrame) -> DataFrame:
    """Return one row per employee and failed check (``problem``). Valid employees are omitted."""
    managers = employees.selectExpr(
        "employee_id AS manager_id", "TRUE AS manager_on_roster"
    )
    first_access = logs.groupBy("employee_id").agg(
        *named_columns(first_access="min(timestamp)")
    )
    return (
        attach(employees, managers, "manager_id", "left")
        .join(first_access, "employee_id", "left")
        .selectExpr(
            "employee_id", f"explode({_failed_checks_expr(ROSTER_CHECKS)}) AS problem"
        )
    )
