"""Parallelism for compute-heavy steps on small inputs, since Spark sizes tasks by bytes alone."""

from pyspark.sql import DataFrame


def estimate_task_count(df: DataFrame) -> int:
    """Return the larger of the default parallelism and the number of input files."""
    return max(df.sparkSession.sparkContext.defaultParallelism, len(df.inputFiles()))


def repartition_small_scan(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan by key if it would leave most cores idle. Large scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *key_cols)
        if 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )
