"""Candidate generation: group hash buckets into bounded-size tiles without materializing pairs.

A bucket's *pivot* is its smallest id, and a *star* is the union of all buckets with the same pivot.
Two items that share a bucket therefore share a star, while a cluster of near duplicates, which
collides in most hash tables, produces only a few stars.
"""

from pyspark.sql import DataFrame

from watchpost.functions.sql import named_columns
from watchpost.llm.steps import store
from watchpost.operators.joins import attach

TILE_KEY = ("pivot", "low_block", "high_block")


def build_candidate_stars(hashed_df: DataFrame) -> DataFrame:
    """Return one row per ``pivot`` and member ``id``, with the ``tables`` in which they collide.

    ``hashed_df`` has an ``id`` and an array of ``buckets``, one per hash table. Bucket values must
    not overlap between tables. A pivot is a member of its own star.
    """
    entries_df = hashed_df.selectExpr("id", "posexplode(buckets) AS (table_no, bucket)")
    shared_buckets_df = (
        entries_df.groupBy("bucket")
        .agg(*named_columns(pivot="min(id)", members="count(*)"))
        .filter("members > 1")
    )
    with_pivot_df = attach(
        entries_df, store(shared_buckets_df, "buckets"), "bucket", counted="members"
    )
    return with_pivot_df.groupBy("pivot", "id").agg(
        *named_columns(tables="collect_set(table_no)")
    )


def tiles_of(members_df: DataFrame, block_load: int) -> DataFrame:
    """Assign star members to tiles so that each pair with different ``side`` is compared once.

    ``members_df`` has a ``pivot``, an ``id``, a ``side`` and a positive ``load``. Each star is
    partitioned into blocks with a load of about ``block_load``, and a tile is a pair of blocks or a
    single block. In a large star, the side with the highest load gets dedicated blocks that are
    never paired with each other, so the work is linear if few members belong to other sides. Adds
    the ``TILE_KEY`` columns and the member's ``block``.
    """
    is_large_expr = f"total > {block_load}"
    layouts_df = (
        members_df.groupBy("pivot", "side")
        .agg(*named_columns(load="sum(load)", members="count(*)"))
        .groupBy("pivot")
        .agg(
            *named_columns(
                top="max(struct(load, side))", total="sum(load)", members="sum(members)"
            )
        )
        .filter("top.load < total")
        .selectExpr(
            "pivot",
            "members",
            f"if({is_large_expr}, top.side, NULL) AS main_side",
            f"if({is_large_expr}, ceil(top.load / {block_load}), 0) AS main_blocks",
            f"ceil((total - top.load) / {block_load}) AS mixed_blocks",
        )
    )
    main_block_expr = "mixed_blocks + pmod(xxhash64(id), main_blocks)"
    partner_count_expr = "mixed_blocks + if(side = main_side, 0, main_blocks)"
    return (
        attach(members_df, store(layouts_df, "tiles"), "pivot", counted="members")
        .selectExpr(
            *members_df.columns,
            f"if(side = main_side, {main_block_expr}, pmod(xxhash64(id), mixed_blocks)) AS block",
            f"explode(sequence(0, {partner_count_expr} - 1)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
    )
