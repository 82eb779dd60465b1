"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

1. Sketch each document's shingle set and hash each band of the sketch to a bucket. Documents with
   identical words are deduplicated up front and inherit the result of the one with the smallest id.
2. Merge buckets into stars (candidate groups around a pivot document), and compare each block of a
   star with itself and the pivot. This takes linear work, fully resolves small stars and connects
   most of any duplicate group.
3. Compare members of large stars that are still in different components, so no links are missed
   between blocks. An exact upper bound first prunes members that cannot reach the similarity
   threshold, such as documents that only share boilerplate.

Comparisons use the full shingle sets, run in tiles of bounded size and return spanning trees.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watchpost.functions.sql import named_columns
from watchpost.llm.candidates import TILE_KEY, build_candidate_stars, tiles_of
from watchpost.llm.components import connected_components, find_local_roots
from watchpost.llm.documents import select_texts, join_annotations, exclude_documents
from watchpost.llm.shingles import (
    band_keys,
    exact_shingle_sets,
    hashed_shingle_sets,
    is_shared_across_sides,
    pairwise_intersection_sizes,
    similarity_sketches,
)
from watchpost.llm.steps import hint_shuffle_hash, store
from watchpost.llm.words import to_list_array, slice_batches
from watchpost.operators.joins import attach

# Minimum load per document, in shingles, since a tile's matrix grows with its document count.
_MIN_LOAD = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. A pair with similarity ``s`` shares no bucket with
    probability about ``(1 - s ** band_rows) ** bands``, which is 5e-8 at the default threshold and
    lower above it. ``block_shingles`` bounds task memory and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4
    seed: int = 0
    block_shingles: int = 150_000

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows, self.block_shingles) < 1:
            raise ValueError("shingle, band and block sizes must be positive")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")


DEFAULT_SIMILARITY = SimilarityConfig()


def _compute_word_digests(texts: pa.Array) -> pa.Array:
    """Return the SHA-256 of each text's lowercased words, which determine its shingle set."""
    normalized_texts = (
        b" ".join(text.lower().split())
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return pa.array(
        [hashlib.sha256(text).digest() for text in normalized_texts], pa.binary()
    )


def sketch_documents(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's ``doc_id``, word ``digest``, ``n_shingles`` and LSH ``buckets``."""
    sketch_size = config.bands * config.band_rows

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_indices, shingles = hashed_shingle_sets(
                batch["text"], config.shingle_words
            )
            sketches = similarity_sketches(
                row_indices, shingles, len(batch), sketch_size, config.seed
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": _compute_word_digests(batch["text"]),
                    "n_shingles": np.bincount(row_indices, minlength=len(batch)),
                    "buckets": to_list_array(band_keys(sketches, config.bands)),
                }
            )

    schema = "doc_id bigint, digest binary, n_shingles bigint, buckets array<bigint>"
    return select_texts(docs).mapInArrow(sketch_batches, schema)


def _verify_candidate_links(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the ``node`` values of similar members in each tile.

    The edges are materialized because contracting them in the same task would need a second Python
    worker, and executors retain every worker and its memory for the rest of the session.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        row_indices, shingles = exact_shingle_sets(tile["text"], config.shingle_words)
        sizes = np.bincount(row_indices, minlength=len(tile))
        is_shared = is_shared_across_sides(shingles, nodes[row_indices])
        intersections = pairwise_intersection_sizes(
            row_indices[is_shared], shingles[is_shared], len(tile)
        ).astype(np.int64)
        is_similar = 100 * intersections >= config.percent * (
            sizes[:, None] + sizes - intersections
        )
        left, right = np.nonzero(is_similar & (nodes[:, None] < nodes))
        nodes, roots = find_local_roots(nodes[left], nodes[right])
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    tiles = tiles_of(members, config.block_shingles).select(*TILE_KEY, "id", "node")
    tiles_with_text = texts.select("id", "text").join(hint_shuffle_hash(tiles), "id")
    return store(
        tiles_with_text.groupBy(*TILE_KEY).applyInArrow(
            find_tile_edges, "a bigint, b bigint"
        ),
        "links",
    )


def _count_shared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count each ``side``'s distinct shingles that also occur in another side, as ``shared``."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_indices, shingles = hashed_shingle_sets(batch["text"], shingle_words)
            sides = batch["side"].to_numpy()[row_indices]
            yield pa.record_batch({"side": sides, "shingle": shingles.view(np.int64)})

    side_shingles = texts.mapInArrow(
        explode_shingles, "side bigint, shingle bigint"
    ).distinct()
    shingle_stats = side_shingles.groupBy("shingle").agg(
        *named_columns(side="min(side)", sides="count(*)")
    )
    count_deltas = side_shingles.selectExpr("side", "1 AS tally").union(
        shingle_stats.filter("sides = 1").selectExpr("side", "-1")
    )
    return store(
        count_deltas.groupBy("side").agg(*named_columns(shared="sum(tally)")),
        "shared-shingles",
    )


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return members that may still be linked within their star, with their component as ``side``."""
    with_components = (
        members.filter("id != pivot")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "pivot", "id", "load", "n_shingles", "coalesce(component_id, id) AS side"
        )
    )
    with_components = store(with_components, "sides")
    # If a star fits in one tile, all its members have already been compared.
    is_unresolved = f"min(side) != max(side) AND sum(load) > {config.block_shingles}"
    stars = with_components.groupBy("pivot").agg(
        *named_columns(members="count(*)", is_open=is_unresolved)
    )
    unresolved = attach(with_components, stars, "pivot", counted="members").filter(
        "is_open"
    )
    unresolved = store(unresolved.select(*with_components.columns), "unsettled")
    unresolved_texts = texts.join(
        hint_shuffle_hash(unresolved.select("id", "side").distinct()), "id"
    )
    shared_counts = _count_shared_shingles(
        unresolved_texts.select("side", "text"), config.shingle_words
    )
    with_shared_counts = attach(unresolved, shared_counts, "side")
    return store(
        with_shared_counts.filter(f"100 * shared >= {config.percent} * n_shingles"),
        "undecided",
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ASCII letters are lowercased before shingling. A text shorter than one shingle yields a single
    shingle of all its words, while null or blank text has no shingles and is never linked.
    ``component_id`` is the smallest id in the component, and only that document is kept.
    Rows with a null id are dropped, duplicate rows each get the document's result, and empty input
    gives an empty result.
    """
    sketches = store(sketch_documents(docs, config), "sketches")
    digest_groups = sketches.groupBy("digest", "n_shingles", "buckets")
    unique_docs = store(
        digest_groups.agg(*named_columns(id="min(doc_id)", copies="count(*)")),
        "originals",
    )
    shingle_counts = hint_shuffle_hash(unique_docs.select("id", "n_shingles"))
    members = build_candidate_stars(unique_docs.filter("n_shingles > 0")).join(
        shingle_counts, "id"
    )
    load_expr = f"greatest(n_shingles, {_MIN_LOAD}) AS load"
    members = store(members.selectExpr("pivot", "id", "n_shingles", load_expr), "stars")
    texts = join_annotations(
        select_texts(docs), members.selectExpr("id AS doc_id"), "left_semi"
    )
    texts = store(texts.toDF("id", "text"), "candidates")

    first_pass_members = members.selectExpr("*", "id AS node", "id = pivot AS side")
    components = connected_components(
        _verify_candidate_links(first_pass_members, texts, config)
    )
    unresolved = _find_unresolved_members(
        members, components, texts, config
    ).selectExpr("*", "side AS node")
    extra_edges = _verify_candidate_links(unresolved, texts, config)
    if not extra_edges.isEmpty():
        components = connected_components(extra_edges.union(components))

    assignments = unique_docs.join(
        hint_shuffle_hash(components.withColumnRenamed("node", "id")), "id", "left"
    )
    assignments = assignments.filter(
        "copies > 1 OR component_id IS NOT NULL"
    ).selectExpr(
        "digest",
        "copies",
        "if(n_shingles > 0, coalesce(component_id, id), NULL) AS component_id",
    )
    return (
        attach(
            sketches.drop("buckets"),
            store(assignments, "outcomes"),
            "digest",
            "left",
            "copies",
        )
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        .selectExpr("*", "doc_id = component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the documents kept by ``near_duplicate_groups``, preserving all input columns."""
    return exclude_documents(
        docs, store(near_duplicate_groups(docs, config).filter("NOT kept"), "copies")
    )
