"""Skew-tolerant joins and sorts for data dominated by one key, such as an automation account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, spark_partition_id

from watchpost.functions.sql import named_columns
from watchpost.sources.tables import fits_broadcast, create_local_df

# Salted slices hash to arbitrary partitions, so several per partition are needed to balance load.
_SLICES_PER_PARTITION = 8


def attach(
    rows: DataFrame,
    details: DataFrame,
    key: str,
    how: str = "inner",
    counted: str | None = None,
) -> DataFrame:
    """Join ``rows`` many-to-one (``inner`` or ``left``) to a lookup table, salting hot keys.

    If ``details`` is small enough for Spark to broadcast, skew does not matter and a plain join is
    used. Otherwise each hot key is salted across several tasks. Hot keys are found by eagerly
    counting the keys of ``rows``, unless ``counted`` names a ``details`` column with those counts.
    Filter ``rows`` before calling, because Spark does not push predicates through the salting.
    """
    if rows.isStreaming or fits_broadcast(details):
        return rows.join(details, key, how)
    key_counts = details.select(key, counted) if counted else rows.groupBy(key).count()
    # Precomputed counts do not cover null keys, which a left join keeps, so treat null as hot.
    hot_keys = _find_hot_keys(
        key_counts.toDF("_hot_key", "count"),
        null_is_hot=bool(counted) and how == "left",
    )
    if hot_keys is None:
        return rows.join(details, key, how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_hot_keys = df.join(
            broadcast(hot_keys), expr(f"{key} <=> _hot_key"), "left"
        )
        return with_hot_keys.select(*df.columns, *named_columns(_salt=salt_expr))

    # Hash the first non-key column, usually the row id, to spread a key's rows, and the input
    # partition id to spread exact duplicates. Both are deterministic across task retries.
    hash_inputs = [name for name in rows.columns if name != key][:1] + [
        "spark_partition_id()"
    ]
    salted_rows = add_salt(
        rows, f"pmod(xxhash64({', '.join(hash_inputs)}), coalesce(_ways, 1))"
    )
    replicated_details = add_salt(
        details, "explode(sequence(0, coalesce(_ways, 1) - 1))"
    )
    return salted_rows.join(replicated_details, [key, "_salt"], how).drop("_salt")


def _find_hot_keys(key_counts: DataFrame, null_is_hot: bool) -> DataFrame | None:
    """Return the keys larger than one slice of the table and their slice counts, or None.

    The number of hot keys is bounded by the number of slices, regardless of table size.
    """
    spark = key_counts.sparkSession
    num_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    row_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
    hot_keys = key_counts.select(
        "_hot_key", ceil(row_fraction * num_slices).alias("_ways")
    ).filter("_ways > 1")
    slices_by_key = dict(hot_keys.collect()) | (
        {None: num_slices} if null_is_hot else {}
    )
    return (
        create_local_df(spark, slices_by_key.items(), hot_keys.schema.toNullable())
        if slices_by_key
        else None
    )


def sort_events(events: DataFrame, *sort_cols: Column) -> DataFrame:
    """Sort by ``sort_cols``, then ``log_id``. The partition id spreads duplicates across tasks."""
    return events.orderBy(*sort_cols, "log_id", spark_partition_id())


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df`` if its keys can be broadcast; otherwise keep all rows.

    This is only an optimization for aggregations whose result is later joined to ``keys_df``.
    """
    keys = keys_df.select(key)
    return rows.join(keys, key, "left_semi") if fits_broadcast(keys) else rows
