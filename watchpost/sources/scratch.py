"""Scratch files in the cluster's shared checkpoint directory, which survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from watchpost.sources.files import FileSystem
from watchpost.sources.tables import fits_broadcast, write_with_metrics, write_table

_run_dirs: dict[str, str] = {}
_step_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_run_dir(spark: SparkSession) -> str:
    base_dir = get_checkpoint_dir(spark)
    if base_dir not in _run_dirs:
        _run_dirs[base_dir] = FileSystem(spark, base_dir).create_temporary_folder(
            base_dir
        )
    return _run_dirs[base_dir]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is cleaned up when the run or ``scratch_step`` ends."""
    return f"{_step_dir.get() or _get_run_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Scope scratch files to this context, deleting them on exit."""
    run_dir = _get_run_dir(spark)
    with FileSystem(spark, run_dir).folder_for_block(run_dir) as step_dir:
        token = _step_dir.set(step_dir)
        try:
            yield
        finally:
            _step_dir.reset(token)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    Unlike a checkpoint, a Parquet table supports column pruning downstream and gives the planner
    accurate size statistics.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


def materialize_if_large(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the DataFrame only if its estimated size exceeds the broadcast threshold.

    The planner assumes that filters and aggregations do not reduce size, so it would otherwise
    shuffle a huge table to join it with a tiny result.
    """
    return rows if fits_broadcast(rows) else materialize(rows, purpose)


def materialize_with_metrics(
    rows: DataFrame, purpose: str, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics observed during the write."""
    return write_with_metrics(
        rows, new_scratch_path(rows.sparkSession, purpose), **metrics
    )
