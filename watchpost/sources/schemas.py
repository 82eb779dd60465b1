"""Explicit schemas for all input and published tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the base schemas' fields plus one nullable field per keyword."""
    field_types = {
        field.name: field.dataType for base in bases for field in base
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def select_fields(base: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([base[name] for name in names])


EMPLOYEES = schema(
    employee_id=STRING,
    full_name=STRING,
    email=STRING,
    department=STRING,
    role=STRING,
    hire_date=DATE,
    manager_id=STRING,
    employment_status=STRING,
)

ACCESS_LOGS = schema(
    log_id=STRING,
    employee_id=STRING,
    department=STRING,
    timestamp=TIMESTAMP_NTZ,
    date=DATE,
    hour=INT,
    day_of_week=STRING,
    is_weekend=BOOLEAN,
    is_after_hours=BOOLEAN,
    resource_type=STRING,
    sensitivity_level=STRING,
    action=STRING,
    location=STRING,
    download_size_mb=DOUBLE,
    session_duration_min=INT,
    access_failed=BOOLEAN,
    ip_address=STRING,
    device_type=STRING,
    vpn_used=BOOLEAN,
)

ACCESS_FEED = schema(
    log_id=STRING,
    employee_id=STRING,
    timestamp=TIMESTAMP_NTZ,
    resource_type=STRING,
    action=STRING,
    location=STRING,
    size_mb=DOUBLE,
    session_duration_min=INT,
    access_failed=BOOLEAN,
    ip_address=STRING,
    device_type=STRING,
    received_at=TIMESTAMP_NTZ,
)

ACCESS_LOG_LINES = schema(line_id=LONG, file_name=STRING, line=STRING)
ROSTER_LINES = schema(line_id=LONG, exported_on=DATE, line=STRING)
RESOURCE_CATALOG = schema(resource_type=STRING, sensitivity_level=STRING)
POLICY_WEIGHTS = schema(
    policy_name=STRING, factor=STRING, factor_value=STRING, points=INT
)

INCIDENT_CASES = schema(
    case_id=LONG,
    employee_id=STRING,
    opened_on=DATE,
    period_start=DATE,
    period_end=DATE,
    confirmed=BOOLEAN,
    notes=STRING,
)

SLICER_STATES = schema(
    slicer_id=LONG,
    date_from=DATE,
    date_to=DATE,
    departments=ArrayType(STRING),
    risk_levels=ArrayType(STRING),
    name_contains=STRING,
)

INPUT_TABLES = {
    "employees": EMPLOYEES,
    "access_logs": ACCESS_LOGS,
    "access_feed": ACCESS_FEED,
    "access_log_lines": ACCESS_LOG_LINES,
    "roster_lines": ROSTER_LINES,
    "incident_cases": INCIDENT_CASES,
    "resource_catalog": RESOURCE_CATALOG,
    "policy_weights": POLICY_WEIGHTS,
    "slicer_states": SLICER_STATES,
}

SCORED_EVENTS = schema(ACCESS_LOGS, rule_score=INT)

PROFILES = schema(
    employee_id=STRING,
    total_events=LONG,
    after_hours_events=LONG,
    weekend_events=LONG,
    failed_attempts=LONG,
    total_download_mb=DOUBLE,
    max_single_download_mb=DOUBLE,
    highly_conf_accesses=LONG,
    foreign_ip_events=LONG,
    proxy_events=LONG,
    delete_events=LONG,
    share_events=LONG,
    unique_resources=LONG,
    avg_rule_score=DOUBLE,
    max_rule_score=INT,
    sum_rule_score=LONG,
    after_hours_pct=DOUBLE,
    failed_pct=DOUBLE,
    high_sens_pct=DOUBLE,
)

EMPLOYEE_SCORES = schema(
    final_risk_score=DOUBLE, risk_level=STRING, anomaly_score=DOUBLE, is_anomaly=BOOLEAN
)

PUBLISHED_RISK_SCORES = schema(
    EMPLOYEES,
    select_fields(
        PROFILES, "total_events", "total_download_mb", "after_hours_pct", "failed_pct"
    ),
    select_fields(PROFILES, "high_sens_pct", "foreign_ip_events", "avg_rule_score"),
    select_fields(
        EMPLOYEE_SCORES, "anomaly_score", "final_risk_score", "risk_level", "is_anomaly"
    ),
)

RISK_SCORES = schema(
    PUBLISHED_RISK_SCORES,
    select_fields(PROFILES, "after_hours_events", "weekend_events", "failed_attempts"),
    select_fields(
        PROFILES,
        "highly_conf_accesses",
        "proxy_events",
        "delete_events",
        "share_events",
    ),
    select_fields(PROFILES, "unique_resources", "sum_rule_score", "max_rule_score"),
    select_fields(PROFILES, "max_single_download_mb"),
)

ENRICHED_EVENTS = schema(SCORED_EVENTS, EMPLOYEE_SCORES)

MONTHLY_TREND = schema(
    month=STRING,
    total_events=LONG,
    high_risk_events=LONG,
    avg_risk_score=DOUBLE,
    total_downloads=DOUBLE,
)

DEPARTMENT_SUMMARY = schema(
    department=STRING,
    total_events=LONG,
    avg_risk_score=DOUBLE,
    high_risk_events=LONG,
    total_downloads=DOUBLE,
)

RECERTIFICATION = schema(
    month=STRING,
    employee_id=STRING,
    resource_type=STRING,
    manager_id=STRING,
    employment_status=STRING,
    access_count=LONG,
    total_mb=DOUBLE,
    last_access=TIMESTAMP_NTZ,
    is_new=BOOLEAN,
)

PUBLISHED_TABLES = {
    "employees": EMPLOYEES,
    "employee_risk_scores": PUBLISHED_RISK_SCORES,
    "access_logs_enriched": ENRICHED_EVENTS,
    "monthly_trend": MONTHLY_TREND,
    "department_summary": DEPARTMENT_SUMMARY,
}
