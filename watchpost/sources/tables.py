"""Helpers for writing Parquet tables, estimating sizes and creating small DataFrames."""

import queue
import threading
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchpost.functions.sql import named_columns
from watchpost.sources import schemas
from watchpost.vocabulary import RESOURCES_BY_CLASSIFICATION

_OBSERVATION_TIMEOUT_SECONDS = 1.0
_BROADCAST_HEAP_FRACTION = 1 / 8


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, path: str, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``write_table``, but also return aggregate metrics observed during the write."""
    observation = Observation()
    written_df = write_table(rows.observe(observation, *named_columns(**metrics)), path)
    # Observed metrics arrive via Spark's listener bus, which lags or drops events when overloaded.
    result_queue = queue.SimpleQueue()
    threading.Thread(
        target=lambda: result_queue.put(observation.get), daemon=True
    ).start()
    try:
        return written_df, result_queue.get(timeout=_OBSERVATION_TIMEOUT_SECONDS)
    except queue.Empty:
        return written_df, written_df.agg(*named_columns(**metrics)).first().asDict()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate in bytes. For a scan, it is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows' planned size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    query_execution = rows._jdf.queryExecution()
    threshold = (
        query_execution.sparkSession()
        .sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def broadcast_room(spark: SparkSession) -> float:
    """Return the heap budget, in bytes, for a broadcast of known size that avoids a large shuffle.

    The budget is a fraction of the driver or executor heap, whichever is smaller, or zero if
    broadcast joins are disabled for the session.
    """
    if spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold() < 0:
        return 0
    sc = spark.sparkContext._jsc.sc()
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    if not sc.isLocal():
        heap_bytes = min(heap_bytes, sc.executorMemory() << 20)
    return heap_bytes * _BROADCAST_HEAP_FRACTION


def estimate_split_bytes(df: DataFrame) -> int:
    """Estimate the split size, in bytes per task, that Spark uses for a file scan."""
    query_execution = df._jdf.queryExecution()
    conf = query_execution.sparkSession().sessionState().conf()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    bytes_per_core = estimate_size_bytes(df) // num_cores
    return min(
        conf.filesMaxPartitionBytes(), max(conf.filesOpenCostInBytes(), bytes_per_core)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_default_catalog(spark: SparkSession) -> DataFrame:
    """Create the default resource catalog for deployments that do not provide their own."""
    entries = [
        (name, level)
        for level, names in RESOURCES_BY_CLASSIFICATION.items()
        for name in names
    ]
    return create_local_df(spark, entries, schemas.RESOURCE_CATALOG)
