"""Exact deduplication that handles heavy hitters before the shuffle to avoid skew.

A Misra-Gries summary of the digests finds every text frequent enough to overload a single task.
These are recounted exactly, and the id to keep for each is broadcast so that their duplicates are
resolved map-side. Only the remaining digests are shuffled, and none of them can be a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from watchpost.functions.sql import named_columns
from watchpost.llm.documents import ascii_lower, select_texts, join_annotations
from watchpost.llm.steps import store, store_with_metrics

DEFAULT_COUNTERS = 4096
MAX_COUNTERS = 10_000


def _text_digest(text_expr: str) -> str:
    return f"sha2({ascii_lower(text_expr)}, 256)"


def find_heavy_hitters(
    digests_df: DataFrame, total_rows: int, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return each duplicated ``text_sha256`` found in more than ``total_rows / counters`` rows.

    The result includes the exact ``group_size`` and ``keep_id``, and has at most ``counters`` rows.
    ``freqItems`` is Spark's mergeable Misra-Gries summary: it has no false negatives, and the exact
    recount removes its false positives.
    """
    if not 1 <= counters <= MAX_COUNTERS:
        raise ValueError(f"counters must be from 1 to {MAX_COUNTERS}")
    summary_df = digests_df.freqItems(["text_sha256"], support=1 / counters).toDF(
        "items"
    )
    candidates_df = store(
        summary_df.selectExpr("explode(items) AS text_sha256"), "suspects"
    )
    return (
        digests_df.join(broadcast(candidates_df), "text_sha256")
        .groupBy("text_sha256")
        .agg(*named_columns(keep_id="max(doc_id)", group_size="count(*)"))
        .filter(f"group_size > {max(total_rows // counters, 1)}")
    )


def _compute_digests_and_heavy_hitters(
    docs_df: DataFrame, counters: int
) -> tuple[DataFrame, DataFrame]:
    """Return the digest of each row, and the heavy hitters with a broadcast hint."""
    digests_df = select_texts(docs_df).select(
        "doc_id", *named_columns(text_sha256=_text_digest("text"))
    )
    digests_df, metrics = store_with_metrics(digests_df, "digests", total="count(*)")
    heavy_hitters_df = store(
        find_heavy_hitters(digests_df, metrics["total"], counters), "winners"
    )
    return digests_df, broadcast(heavy_hitters_df)


def _group_infrequent_digests(
    digests_df: DataFrame, heavy_hitters_df: DataFrame
) -> DataFrame:
    return digests_df.join(heavy_hitters_df, "text_sha256", "left_anti").selectExpr(
        "*",
        "max(doc_id) OVER (PARTITION BY text_sha256) AS keep_id",
        "count(*) OVER (PARTITION BY text_sha256) AS group_size",
    )


def exact_duplicate_groups(
    docs_df: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after lowercasing A to Z, with null treated as empty.
    The largest id in each group is kept. ``group_size`` counts rows, including repeated ones, and
    every row with the kept id is marked ``kept``. Rows with a null id are dropped, and empty input
    produces empty output.
    """
    digests_df, heavy_hitters_df = _compute_digests_and_heavy_hitters(docs_df, counters)
    groups_df = digests_df.join(heavy_hitters_df, "text_sha256").unionByName(
        _group_infrequent_digests(digests_df, heavy_hitters_df)
    )
    return groups_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs_df: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` marks as kept, preserving all columns.

    Duplicates of frequent texts are filtered out during the scan and are never shuffled.
    """
    digests_df, heavy_hitters_df = _compute_digests_and_heavy_hitters(docs_df, counters)
    digest_expr = _text_digest("coalesce(string(text), '')")
    prefiltered_df = (
        docs_df.filter("doc_id IS NOT NULL")
        .select(
            "doc_id", struct("*").alias("doc"), *named_columns(text_sha256=digest_expr)
        )
        .join(heavy_hitters_df, "text_sha256", "left")
        .filter("keep_id IS NULL OR keep_id = doc_id")
    )
    duplicate_ids_df = (
        _group_infrequent_digests(digests_df, heavy_hitters_df)
        .filter("doc_id != keep_id")
        .select("doc_id")
    )
    return join_annotations(
        prefiltered_df, store(duplicate_ids_df, "copies"), "left_anti"
    ).select("doc.*")
