"""Resolve the few duplicate keys in a large stored table without shuffling its other rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from watchpost.sources.scratch import materialize_with_metrics
from watchpost.sources.tables import broadcast_room, fits_broadcast

# Memory footprint of one 64-bit key in a broadcast hash table.
_BYTES_PER_KEY = 96


def resolve_duplicates(
    df: DataFrame, key_cols: Sequence[str], resolve_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the equivalent of ``resolve_fn(df)``, applying it only to duplicate keys if possible.

    ``resolve_fn`` must operate per key and leave rows with a unique key unchanged. Only key hashes
    are shuffled to find duplicates; a hash collision just sends a unique row through ``resolve_fn``
    too. If the table is small or the duplicate keys cannot be broadcast, all rows go through it.
    """
    max_broadcast_bytes = broadcast_room(df.sparkSession)
    if not max_broadcast_bytes or fits_broadcast(df):
        return resolve_fn(df)
    key_hash = xxhash64(*key_cols)
    dup_keys_df = (
        df.groupBy(key_hash.alias("_key_hash"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    dup_keys_df, metrics = materialize_with_metrics(
        dup_keys_df, "repeated-keys", keys="count(*)"
    )
    if not metrics["keys"]:
        return df
    if metrics["keys"] * _BYTES_PER_KEY > max_broadcast_bytes:
        return resolve_fn(df)
    unique_df, duplicates_df = (
        df.join(broadcast(dup_keys_df), key_hash == col("_key_hash"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(resolve_fn(duplicates_df))
