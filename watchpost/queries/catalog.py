"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from watchpost.queries import (
    compliance,
    dashboard,
    ingest,
    investigations,
    jobs,
    models,
    reports,
    scoring,
    streams,
)

QUERY_MODULES = (
    jobs,
    ingest,
    scoring,
    reports,
    dashboard,
    investigations,
    compliance,
    models,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
}
