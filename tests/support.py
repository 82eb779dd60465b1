"""Helpers for building small test tables and comparing query results with reference SQL."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import cache

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchpost.queries.expected_sql import needs_forest_scores, expected_sql
from watchpost.queries.scoring import anomaly_scores
from watchpost.sources.publishing import get_current_output_paths
from watchpost.sources.schemas import INPUT_TABLES

MONDAY_NOON = datetime(2025, 3, 3, 12)


def at(**offset: float) -> datetime:
    """Return ``MONDAY_NOON`` shifted by the given ``timedelta`` arguments."""
    return MONDAY_NOON + timedelta(**offset)


def create_arrow_table(schema: StructType, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def to_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def column_values(table: DataFrame | pa.Table, name: str) -> list:
    return [value for (value,) in to_tuples(table, name)]


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def published(spark: SparkSession, output_dir: object, name: str) -> DataFrame:
    """Read the current version of a published Parquet output. ``name`` may include a subpath."""
    output_name, _, subpath = name.partition("/")
    return spark.read.parquet(
        f"{get_current_output_paths(spark, str(output_dir))[output_name]}/{subpath}"
    )


def get_physical_plan(df: DataFrame) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> dict[str, Future]:
    """Call ``run_case`` concurrently with the parameters of each selected test using this fixture.

    Small Spark jobs spend most of their time in query planning, so threads run a long list of
    cases several times faster. Returns futures keyed by test node ID.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            test.nodeid: pool.submit(run_case, **test.callspec.params) for test in tests
        }


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@cache
def _collect_forest_scores(spark: SparkSession, data_dir: str) -> pa.Table:
    return anomaly_scores(spark, data_dir).select("employee_id", "raw_score").toArrow()


@cache
def expected(spark: SparkSession, data_dir: str, name: str) -> pa.Table:
    """Return a query's expected result by running its reference SQL in DuckDB."""
    if needs_forest_scores(name):
        database(data_dir).register(
            "forest_scores", _collect_forest_scores(spark, data_dir)
        )
    return database(data_dir).sql(expected_sql(name)).to_arrow_table()


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-11, abs_tol=1e-9)
    return value == other


def _sort_key(row: tuple) -> list[str]:
    return [
        repr(round(value, 6) + 0.0 if isinstance(value, float) else value)
        for value in row
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that both tables have the same columns and rows, including duplicate counts."""
    actual, reference = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, reference)
    )
    assert actual.column_names == reference.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in reference.schema
    ]
    actual, reference = to_tuples(actual), to_tuples(reference)
    if not ordered:
        actual, reference = sorted(actual, key=_sort_key), sorted(
            reference, key=_sort_key
        )
    assert len(actual) == len(
        reference
    ), f"{len(actual)} rows instead of {len(reference)}"
    for row, other in zip(actual, reference):
        assert all(map(_values_match, row, other)), f"{row} instead of {other}"
