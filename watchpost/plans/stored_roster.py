"""Incrementally update the stored roster from weekly CSV exports."""

from pyspark.sql import DataFrame

from watchpost.functions.sql import columns, case_when
from watchpost.sources.csv_lines import (
    GOOD,
    QUARANTINED,
    parse_roster_lines,
    filter_by_status,
)
from watchpost.sources.publishing import publishing
from watchpost.sources.schemas import (
    DATE,
    EMPLOYEES,
    LONG,
    ROSTER_LINES,
    STRING,
    schema,
)
from watchpost.sources.store import Batch, Store, Table
from watchpost.sources.tables import write_table

_RECORD_SCHEMA = schema(schema(line_id=LONG, exported_on=DATE), EMPLOYEES)

ROSTER = Table("roster", _RECORD_SCHEMA, key=("employee_id",))
QUARANTINE = Table("quarantine", schema(ROSTER_LINES, reason=STRING), key=("line_id",))


def load_roster_exports(lines: DataFrame, output_dir: str) -> DataFrame:
    """Publish valid lines as typed ``records`` and invalid lines as ``quarantine``.

    Returns the records, which are not deduplicated by employee.
    """
    parsed = parse_roster_lines(lines)
    rejected = filter_by_status(parsed, QUARANTINED).selectExpr(
        *QUARANTINE.schema.names
    )
    records = filter_by_status(parsed, GOOD).selectExpr(*_RECORD_SCHEMA.names)
    with publishing(lines.sparkSession, output_dir) as folder:
        write_table(rejected, f"{folder}/quarantine")
        return write_table(records, f"{folder}/records")


def initialize_roster(store: Store, employees: DataFrame) -> None:
    """Store the initial roster unless already initialized. Any export takes precedence over it."""
    records = employees.selectExpr(
        "*", "bigint(NULL) AS line_id", "date(NULL) AS exported_on"
    )
    store.apply(lambda batch: batch.write(ROSTER, records), name="initial")


def apply_roster_exports(store: Store, lines: DataFrame) -> None:
    """Upsert the valid lines from any number of exports and quarantine the invalid ones.

    Keeps the latest record per employee by ``exported_on``, breaking ties by highest ``line_id``.
    The stored record is included in the ranking, so the upsert is idempotent and order-independent.
    """
    parsed = parse_roster_lines(lines)
    incoming = filter_by_status(parsed, GOOD).selectExpr(
        *_RECORD_SCHEMA.names, "FALSE AS is_stored"
    )
    stored = store.read(ROSTER, matching=incoming.select("employee_id").distinct())
    newest_first = "ORDER BY exported_on DESC, line_id DESC, is_stored DESC"
    updates = (
        incoming.unionByName(stored.selectExpr("*", "TRUE AS is_stored"))
        .withColumns(
            columns(
                place=f"row_number() OVER (PARTITION BY employee_id {newest_first})"
            )
        )
        .filter("place = 1 AND NOT is_stored")
    )

    def upsert(batch: Batch) -> None:
        batch.write(QUARANTINE, filter_by_status(parsed, QUARANTINED))
        batch.write(ROSTER, updates)

    store.apply(upsert)


def diff_roster(store: Store, baseline: DataFrame) -> DataFrame:
    """Return the stored roster with each row's change type (``outcome``) versus ``baseline``."""
    record_struct = f"struct({', '.join(EMPLOYEES.names)})"
    outcome = case_when(
        {"before IS NULL": "inserted", f"before = {record_struct}": "unchanged"},
        default="updated",
    )
    return (
        store.read(ROSTER)
        .join(
            baseline.selectExpr("employee_id", f"{record_struct} AS before"),
            "employee_id",
            "left",
        )
        .selectExpr(*EMPLOYEES.names, "exported_on", f"{outcome} AS outcome")
    )
