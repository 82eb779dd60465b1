"""Shared helpers for corpus operators: materialization and distributed prefix sums."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, spark_partition_id

from watchpost.functions.sql import named_columns
from watchpost.sources.scratch import materialize, materialize_with_metrics

# A step's shuffle files are never read after it is materialized. Without eager cleanup, Spark keeps
# them until the next garbage collection, so a job would need disk space for all its steps at once.
STORAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so it survives executor loss."""
    with settings(df.sparkSession, STORAGE_CONF):
        return materialize(df, label)


def store_with_metrics(
    df: DataFrame, label: str, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``store``, but also return aggregate metrics collected during the write."""
    with settings(df.sparkSession, STORAGE_CONF):
        return materialize_with_metrics(df, label, **metrics)


def hint_shuffle_hash(build_df: DataFrame) -> DataFrame:
    """Mark the build side of a shuffle hash join, so the wide side does not need sorting.

    The build side grows with the corpus, so it is never broadcast: small runs use the same plan
    as large ones.
    """
    return build_df.hint("shuffle_hash")


def add_cumulative_position(
    df: DataFrame, order_by: Sequence[str], length_col: str
) -> DataFrame:
    """Add ``position``: the sum of ``length_col`` over all preceding rows in sort order.

    The rows are range-partitioned and materialized to fix the partition boundaries. Each partition
    then computes its own running sum, so only one total per partition is gathered and broadcast.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "sort_range", spark_partition_id()
    )
    partitioned_df = store(partitioned_df, "ranges")
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partition_offset = f"sum(total) OVER (ORDER BY sort_range {preceding_frame})"
    local_offset = f"sum({length_col}) OVER (PARTITION BY sort_range ORDER BY {', '.join(order_by)} {preceding_frame})"
    offsets_df = (
        partitioned_df.groupBy("sort_range")
        .agg(*named_columns(total=f"sum({length_col})"))
        .select(
            "sort_range", *named_columns(range_start=f"coalesce({partition_offset}, 0)")
        )
    )
    return partitioned_df.join(broadcast(offsets_df), "sort_range").select(
        *df.columns,
        *named_columns(position=f"range_start + coalesce({local_offset}, 0)"),
    )
