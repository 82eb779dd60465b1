"""Small input tables that cover many edge cases.

All data here, including names, addresses and the deliberately malformed lines, is synthetic test
data.
"""

import math
import random
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from watchpost.policy import ACTION_POINTS, LOCATION_POINTS
from watchpost.sources.schemas import ACCESS_LOGS, EMPLOYEES, INPUT_TABLES
from watchpost.vocabulary import RESOURCES_BY_CLASSIFICATION

HOT_EMPLOYEE_ID = "EMP1000000"
EMPLOYEE_IDS = [f"EMP{1_000_000 + index}" for index in range(40)]
CATALOG = {
    name: level
    for level, names in RESOURCES_BY_CLASSIFICATION.items()
    for name in names
}
NAMES = [
    "Ada Vor",
    'Bo "B" Ëk, Jr.',
    " padded ",
    "",
    "two\nlines",
    "50% it's",
    "Зина\\",
    "x" * 101,
]
SIZES = [
    0.0,
    0.1,
    0.2,
    10.0,
    10.01,
    50.0,
    50.01,
    100.0,
    100.01,
    250.0,
    500.0,
    500.01,
    -1.0,
]

# Covers midnight, New Year, a leap day, month ends, and both DST transitions in New York.
LOG_START_TIMES = [
    datetime(2023, 12, 31, 23, 50),
    datetime(2024, 2, 29, 23, 45),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 11, 3, 0, 55),
    datetime(2024, 11, 5, 8, 50),
    datetime(2024, 12, 31, 17, 40),
    datetime(2025, 1, 1, 12),
]
FEED_START_TIMES = [
    datetime(2025, 3, 9, 1, 45),
    datetime(2025, 3, 12, 17, 45),
    datetime(2025, 3, 31, 23, 40),
    datetime(2025, 4, 1, 20),
    datetime(2025, 4, 20, 11),
]
# Gaps between events, including values at and just past the 10- and 30-minute window boundaries.
EVENT_GAP_SECONDS = [0, 0, 0.000001, 1, 60, 300, 600, 600.000001, 1800, 1800.000001]
ARRIVAL_DELAY_SECONDS = [-90, 0, 5, 5, 5, 3600, 86_400, 86_400.000001, 15 * 86_400]

VALID_LOG_LINE = (
    "L1,E1,IT,2024-03-10 02:30:00,2024-03-10,2,Sunday,True,TRUE,Source_Code,Internal,COPY,VPN,"
    "7.25,3,false,192.0.2.1,Laptop,True"
)


def _generate_employees(rng: random.Random) -> list[dict]:
    managers = {index: EMPLOYEE_IDS[index // 2] for index in range(1, 20)}
    managers |= {
        20: "nobody",
        21: EMPLOYEE_IDS[20],
        22: EMPLOYEE_IDS[22],
        23: EMPLOYEE_IDS[22],
    }
    managers |= {index: EMPLOYEE_IDS[index + 1] for index in range(24, 34)} | {
        34: EMPLOYEE_IDS[30]
    }
    return [
        {
            "employee_id": employee_id,
            "full_name": rng.choice([*NAMES, None]),
            "email": f"{index}@example.com",
            "department": rng.choice(
                ["Finance", "Sales", "Engineering", "IT", "Sales ", "", None]
            ),
            "role": (
                "Owner"
                if index == 1
                else rng.choice(["Clerk", "Clerk", "Lead", "", None])
            ),
            "hire_date": rng.choice([date(2020, 1, 1), date(2024, 1, 1), None]),
            "manager_id": managers.get(index),
            "employment_status": rng.choice(
                ["Active", "On_Leave", "Terminating", "active", None]
            ),
        }
        for index, employee_id in enumerate(EMPLOYEE_IDS)
    ]


def _generate_event_bursts(
    rng: random.Random, id_prefix: str, start_times: list[datetime], num_bursts: int
) -> list[dict]:
    employee_ids = (
        [HOT_EMPLOYEE_ID] * 16 + EMPLOYEE_IDS[1:36] + ["stranger", "", None, None]
    )
    events = []
    for _ in range(num_bursts):
        employee_id = rng.choice(employee_ids)
        event_time = rng.choice(start_times)
        failure_flags = rng.choice([[False] * 5 + [None], [True, True, False]])
        for _ in range(rng.randint(1, 9)):
            event_time += timedelta(seconds=rng.choice(EVENT_GAP_SECONDS))
            events.append(
                {
                    "log_id": f"{id_prefix}{len(events)}",
                    "employee_id": employee_id,
                    "timestamp": event_time,
                    "resource_type": rng.choice(
                        [*CATALOG, "Zeta", 'a,"b"\r\n', "", None]
                    ),
                    "action": rng.choice(
                        [*ACTION_POINTS, "COPY", "SHARE", "copy", "", None]
                    ),
                    "location": rng.choice([*LOCATION_POINTS, " VPN", "", None]),
                    "session_duration_min": rng.choice([0, 1, 30, 30, None]),
                    "access_failed": rng.choice(failure_flags),
                    "ip_address": rng.choice(
                        [f"192.0.2.{rng.randrange(200)}"] * 8 + ["", None]
                    ),
                    "device_type": rng.choice(["Laptop", "Laptop", "#1\t", None]),
                }
            )
    return events


def _add_duplicates(rng: random.Random, events: list[dict]) -> list[dict]:
    with_duplicates = events + rng.choices(events, k=len(events) // 10)
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_access_logs(rng: random.Random) -> list[dict]:
    events = _generate_event_bursts(rng, "L", LOG_START_TIMES, 220)
    for event in events:
        recorded_time = event["timestamp"] + timedelta(hours=rng.choice([0] * 9 + [5]))
        catalog_level = CATALOG.get(event["resource_type"])
        log_fields = {
            "department": rng.choice(["Finance", "Sales", "IT", "it", ""]),
            "date": recorded_time.date(),
            "hour": recorded_time.hour,
            "day_of_week": recorded_time.strftime("%A"),
            "is_weekend": recorded_time.weekday() >= 5,
            "is_after_hours": not 9 <= recorded_time.hour < 18,
            "sensitivity_level": rng.choice([catalog_level] * 9 + ["Unrated"]),
            "download_size_mb": rng.choice([*SIZES, math.nan]),
            "vpn_used": rng.random() < 0.2,
        }
        event |= {
            name: value for name, value in log_fields.items() if rng.random() < 0.95
        }
    events[0] |= {
        "department": "One account",
        "employee_id": EMPLOYEE_IDS[3],
        "download_size_mb": None,
    }
    return _add_duplicates(rng, events)


def _generate_access_feed(rng: random.Random) -> list[dict]:
    events = _generate_event_bursts(rng, "F", FEED_START_TIMES, 130)
    for index, event in enumerate(events):
        event["size_mb"] = rng.choice(
            [*SIZES, 0.125, 0.375, 50.004, 0.001, math.nan, None]
        )
        event["received_at"] = event["timestamp"] + timedelta(
            seconds=rng.choice(ARRIVAL_DELAY_SECONDS)
        )
        if index % 8 == 0:
            event["log_id"] = f"L{index}"
    return _add_duplicates(rng, events)


def _generate_incident_cases(rng: random.Random) -> list[dict]:
    period_dates = [None, *(start_time.date() for start_time in LOG_START_TIMES)]
    return [
        {
            "case_id": case_id,
            "employee_id": rng.choice(
                [HOT_EMPLOYEE_ID] * 20 + EMPLOYEE_IDS + ["stranger"]
            ),
            "opened_on": rng.choice(
                [date(2024, 6, 1), date(2024, 11, 30), date(2024, 12, 1)]
            ),
            "period_start": rng.choice(period_dates),
            "period_end": rng.choice(period_dates),
            "confirmed": rng.choice([True, False, False, None]),
        }
        for case_id in range(80)
    ]


def _generate_log_lines() -> list[dict]:
    corruptions = [
        ("7.25", "1e3"),
        ("7.25", '"7,25"'),
        ("03-10,", "02-30,"),
        ("IT", '"IT'),
        ("L1", ""),
    ]
    quoted_line = ",".join(f'"{field}"' for field in VALID_LOG_LINE.split(","))
    lines = [
        ",".join(ACCESS_LOGS.names),
        "",
        " ",
        VALID_LOG_LINE,
        VALID_LOG_LINE,
        quoted_line,
    ]
    lines += [
        VALID_LOG_LINE + ",",
        VALID_LOG_LINE.replace("IT", '" a,""b"" "').replace("7.25", '""'),
    ]
    lines += [VALID_LOG_LINE.replace(old, new) for old, new in corruptions]
    return [
        {"line_id": i, "file_name": f"{i // 7}.csv", "line": line}
        for i, line in enumerate(lines)
    ]


def _generate_roster_lines(rng: random.Random) -> list[dict]:
    lines = [
        ",".join(EMPLOYEES.names),
        "",
        "junk",
        f"{EMPLOYEE_IDS[5]},A,a@example.com,IT,,soon,,Active",
    ]
    lines += [
        f'{rng.choice([*EMPLOYEE_IDS[:4], "new"])},"Cy ""{index}"", Sr.",,IT,,2025-03-01,"",Active'
        for index in range(16)
    ]
    return [
        {
            "line_id": line_id,
            "exported_on": date(2025, 3, rng.choice([7, 14, 21])),
            "line": line,
        }
        for line_id, line in enumerate(lines)
    ]


def _generate_slicer_states() -> list[dict]:
    states = [
        {},
        {
            "departments": [],
            "risk_levels": [],
            "name_contains": "",
            "date_to": date(2024, 2, 29),
        },
        {"date_from": date(2024, 3, 1), "date_to": date(2024, 3, 1)},
        {"date_from": date(2025, 1, 1), "date_to": date(2024, 1, 1)},
        {"departments": ["Sales", "IT", "IT", None], "date_from": date(2024, 3, 10)},
        {"departments": [None]},
        {"risk_levels": ["Critical", "High"]},
        {
            "risk_levels": ["Medium", None],
            "departments": ["Finance", ""],
            "name_contains": "O",
        },
        *(
            {"name_contains": text}
            for text in ("VOR", "ë", "%", "'", "\\", "${env:HOME}")
        ),
    ]
    return [{"slicer_id": slicer_id, **state} for slicer_id, state in enumerate(states)]


def _generate_policy_weights() -> list[dict]:
    weights = [
        ("it's lax", "location", "Office", -80),
        ("it's lax", "flag", "is_weekend", 0),
        ("strict", "action", "copy", 40),
        ("strict", "location", "", 15),
        ("strict", "sensitivity_level", "Public", 25),
        ("no effect", "flag", "vpn_used", 50),
        ("no effect", "device_type", "Laptop", 50),
    ]
    return [dict(zip(INPUT_TABLES["policy_weights"].names, row)) for row in weights]


@cache
def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "employees": _generate_employees(rng),
        "access_logs": _generate_access_logs(rng),
        "access_feed": _generate_access_feed(rng),
        "access_log_lines": _generate_log_lines(),
        "roster_lines": _generate_roster_lines(rng),
        "incident_cases": _generate_incident_cases(rng),
        "resource_catalog": [
            {"resource_type": name, "sensitivity_level": level}
            for name, level in CATALOG.items()
        ],
        "policy_weights": _generate_policy_weights(),
        "slicer_states": _generate_slicer_states(),
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
