"""Compare each query that can be expressed in SQL against its reference SQL."""

import inspect

import pytest

from tests.support import (
    assert_same_rows,
    expected,
    get_physical_plan,
    run_cases_concurrently,
)
from watchpost.queries import reports
from watchpost.queries.catalog import QUERIES
from watchpost.queries.expected_sql import has_expected_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_expected_sql(name)]
ORDERED_QUERIES = {
    name for name in QUERIES_WITH_SQL if QUERIES[name].__module__ == reports.__name__
} | {
    "investigation_list",
    "download_ranking",
    "risk_level_counts",
    "riskiest_employees",
}
CASES = [
    (tables, name) for tables in ("sample", "awkward") for name in QUERIES_WITH_SQL
]


def run(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    plan = get_physical_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    return result_df.toArrow()


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def query_results(request, spark, folders):
    return run_cases_concurrently(
        request, lambda tables, name: run(spark, folders[tables], name)
    )


@pytest.fixture(scope="module")
def shuffled_results(request, no_broadcast, awkward_dir):
    return run_cases_concurrently(
        request, lambda name: run(no_broadcast, awkward_dir, name)
    )


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(
    request, spark, folders, query_results, tables, name
):
    expected_table = expected(spark, folders[tables], name)
    assert len(expected_table) > 0 or tables != "awkward"
    assert_same_rows(
        query_results[request.node.nodeid].result(),
        expected_table,
        ordered=name in ORDERED_QUERIES,
    )


def test_every_query_has_docstring():
    assert all(inspect.getdoc(query) for query in QUERIES.values())
