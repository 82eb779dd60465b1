"""Atomic, non-destructive publishing of a job's outputs.

Each run writes to its own directory under ``<output_dir>/runs`` and commits on completion. Readers
therefore never see partial outputs or a mix of two runs, a failed run leaves the previous outputs
active, and earlier runs remain available for audit until retention removes them.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from watchpost.sources.commits import CommitLog
from watchpost.sources.files import FileSystem

logger = logging.getLogger(__name__)


@contextmanager
def publishing(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield a new run directory. On success, each entry replaces the output of the same name."""
    run_dir = f"runs/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    yield f"{output_dir}/{run_dir}"
    names = FileSystem(spark, output_dir).list_names(f"{output_dir}/{run_dir}")
    commit_log = CommitLog(spark, output_dir)
    outputs = commit_log.state.get("outputs", {}) | {
        name: f"{run_dir}/{name}" for name in names
    }
    commit_log.commit({"outputs": outputs})
    logger.info("published %s in %s/%s", ", ".join(names), output_dir, run_dir)


def get_current_output_paths(spark: SparkSession, output_dir: str) -> dict[str, str]:
    """Return each current output's path, falling back to a listing if none are committed."""
    relative_paths = CommitLog(spark, output_dir).state.get("outputs")
    if not relative_paths:
        names = FileSystem(spark, output_dir).list_names(output_dir)
        relative_paths = {
            name: name for name in names if name not in ("runs", "commits")
        }
    return {name: f"{output_dir}/{path}" for name, path in relative_paths.items()}
