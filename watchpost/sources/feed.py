"""Read the collector's feed as a stream, and split an archived feed into batches for replay."""

import math
import time
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchpost.functions.calendar import MICROSECOND, time_bucket
from watchpost.functions.sql import literal, named_columns
from watchpost.sources.files import FileSystem
from watchpost.sources.schemas import ACCESS_FEED

_MIN_ROWS_PER_FILE = 10_000
# About seven weeks.
_MAX_PERIOD = 2**42 * MICROSECOND


def read_feed_stream(
    spark: SparkSession, feed_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that the collector delivers to ``feed_dir``."""
    reader = spark.readStream.schema(ACCESS_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def stage_feed_for_replay(feed_df: DataFrame, feed_dir: str, batches: int) -> int:
    """Copy an archived feed to ``feed_dir`` for streaming replay, preserving rows and order.

    Returns the number of files per trigger that yields about ``batches`` micro-batches.
    """
    spark = feed_df.sparkSession
    batch_size = math.ceil(feed_df.count() / batches)
    num_tasks = min(
        math.ceil(batch_size / _MIN_ROWS_PER_FILE),
        spark.sparkContext.defaultParallelism,
    )
    feed_df.write.option(
        "maxRecordsPerFile", math.ceil(batch_size / max(num_tasks, 1))
    ).parquet(feed_dir)

    # The file source orders by modification time, which parallel writes leave nondeterministic.
    fs = FileSystem(spark, feed_dir)
    now_ms = time.time_ns() // 1_000_000
    file_names = fs.list_names(feed_dir)
    for offset_ms, name in enumerate(reversed(file_names)):
        fs.set_modified(f"{feed_dir}/{name}", now_ms - offset_ms)
    return math.ceil(len(file_names) / batches) if len(file_names) >= 2 * batches else 1


def split_by_received_at(
    feed_df: DataFrame, min_periods: int
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a ``(name, DataFrame)`` batch for each fixed-width period of ``received_at``.

    Each name includes the time range, row count and checksum, so new rows change only the names of
    the periods they fall into. The period width changes only if the feed is too short to span
    ``min_periods``, in which case it is halved until the feed does.
    """
    min_ts, max_ts = feed_df.selectExpr("min(received_at)", "max(received_at)").first()
    if min_ts is None:
        return
    min_ts = min_ts - datetime.min
    max_ts = max_ts - datetime.min
    width = _MAX_PERIOD
    while width > MICROSECOND and max_ts // width - min_ts // width + 1 < min_periods:
        width //= 2
    stats_df = feed_df.groupBy(
        *named_columns(slot=time_bucket("received_at", width))
    ).agg(*named_columns(rows="count(*)", checksum="sum(decimal(hash(*)))"))
    for bucket, row_count, checksum in sorted(stats_df.collect()):
        start = datetime.min + bucket * width
        end = start + min(width - MICROSECOND, datetime.max - start)
        batch_df = feed_df.filter(
            f"received_at BETWEEN {literal(start)} AND {literal(end)}"
        )
        yield f"{start.isoformat()} to {end.isoformat()}: {row_count} rows, sum {checksum}", batch_df
