"""Helpers for writing a job's outputs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from watchpost.sources.tables import write_table

MAX_CONCURRENT_ACTIONS = 6


class WriteResult(NamedTuple):
    """A written dataset, read back from storage, and its row count."""

    rows: DataFrame
    row_count: int


def run_concurrently[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]


def write_datasets(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, WriteResult]:
    """Build each dataset and write it to ``<output_dir>/<name>``."""

    def write_dataset(name: str) -> WriteResult:
        df = write_table(builders[name](), f"{output_dir}/{name}")
        return WriteResult(df, df.count())

    results = run_concurrently(
        spark, *(partial(write_dataset, name) for name in builders)
    )
    return dict(zip(builders, results, strict=True))
