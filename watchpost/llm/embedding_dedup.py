"""Near-duplicate embedding detection using LSH, exact cosine similarity and connected components.

Each hash table buckets a vector by the signs of its projections onto random hyperplane normals
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Identical vectors are
deduplicated before comparison and weighted by their count. The core of a dense cluster is a
*clique*, whose edges are counted from each member's cosine similarity to the centroid. All other
vectors that share a bucket are compared in bounded-size tiles, which return edge counts and
spanning trees instead of pairs.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from watchpost.functions.sql import named_columns
from watchpost.llm.candidates import TILE_KEY, build_candidate_stars, tiles_of
from watchpost.llm.components import connected_components, find_local_roots
from watchpost.llm.steps import hint_shuffle_hash, store
from watchpost.llm.words import to_list_array, chain
from watchpost.operators.joins import attach

# Bits beyond those needed for one bucket per vector, so that unrelated vectors rarely collide.
_EXTRA_HASH_BITS = 6
_MATMUL_BATCH_SIZE = 1024
# Well above the rounding error of a cosine, so that no clique contains a pair below the threshold.
_TOLERANCE = 1e-9

_IS_VALID_VECTOR = (
    "label IS NOT NULL AND exists(vector, x -> x != 0) "
    "AND forall(vector, x -> coalesce(abs(x) < double('inf'), FALSE))"
)


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH with ``tables`` hash tables, each using ``bits`` random hyperplanes from ``seed``."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, miss_chance: float, seed: int = 0
    ):
        """Size for sparse buckets and a false negative rate of ``miss_chance`` at the threshold."""
        bits = min(num_vectors.bit_length() + _EXTRA_HASH_BITS, 62)
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** bits
        num_tables = (
            math.log(miss_chance) / math.log1p(-collision_prob)
            if collision_prob < 1
            else 1
        )
        return cls(bits, math.ceil(num_tables), seed)

    def buckets(self, vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return a bucket per vector and table. Only vectors in the same scope share buckets."""
        shape = (vectors.shape[1], self.tables * self.bits)
        sign_bits = (
            vectors @ np.random.default_rng(self.seed).standard_normal(shape) > 0
        )
        signatures = sign_bits.reshape(len(vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )
        table_hashes = chain(scopes[:, None], np.arange(self.tables, dtype=np.uint64))
        return chain(table_hashes, signatures.view(np.uint64)).view(np.int64)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _to_scaled_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to float64 vectors, each scaled by a power of two so squaring cannot overflow."""
    vectors = _to_matrix(list_array).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the rows into small batches in which all vectors have the same dimension."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            same_dim_batch = batch.filter(dims == dim)
            for start in range(0, len(same_dim_batch), _MATMUL_BATCH_SIZE):
                yield same_dim_batch.slice(start, _MATMUL_BATCH_SIZE)


def _hash_vectors(valid_df: DataFrame, lsh: HyperplaneLSH) -> DataFrame:
    """Add each vector's ``digest`` and LSH ``buckets``, both of which also depend on its label."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            vectors = _to_scaled_vectors(batch["vector"])
            digests = pa.array([hashlib.sha256(vector).digest() for vector in vectors])
            buckets = to_list_array(lsh.buckets(vectors, batch["scope"].to_numpy()))
            yield batch.append_column("digest", digests).append_column(
                "buckets", buckets
            )

    scoped_df = valid_df.selectExpr("*", "xxhash64(label, size(vector)) AS scope")
    output_schema = f"{scoped_df.schema.toDDL()}, digest binary, buckets array<bigint>"
    return scoped_df.mapInArrow(hash_batches, output_schema).selectExpr(
        "id", "label", "vector", "buckets", "concat(digest, binary(label)) AS digest"
    )


def _compute_centroids(clusters_df: DataFrame) -> DataFrame:
    """Return the size (``members``) and mean direction (``centre``) of each cluster (``cloud``)."""
    scale_expr = "array_max(transform(vector, x -> abs(double(x)))) AS scale"
    centroid_expr = "array_sort(collect_list(struct(axis, total))).total"
    return (
        clusters_df.selectExpr("cloud", "vector", scale_expr)
        .selectExpr("cloud", "scale", "posexplode(vector) AS (axis, x)")
        .groupBy("cloud", "axis")
        .agg(*named_columns(total="sum(x / scale)", members="count(*)"))
        .groupBy("cloud")
        .agg(*named_columns(centre=centroid_expr, members="max(members)"))
    )


def find_cliques(
    vectors_df: DataFrame, stars_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each clique member's ``id``, ``root`` and degree within the clique (``links``).

    ``root`` is the smallest id in the clique. ``vectors_df`` has an ``id``, a ``label``, a
    ``vector`` and its number of ``copies``. Vectors with the same smallest pivot in ``stars_df``
    form a cluster. By the triangle inequality, all members within half the threshold angle of the
    centroid are pairwise linked, regardless of where the centroid lies.
    """
    min_centroid_cosine = math.sqrt((1 + min_cosine) / 2) + _TOLERANCE

    def filter_near_centroid(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            vectors = _to_scaled_vectors(batch["vector"])
            centroids = _to_scaled_vectors(batch["centre"])
            norms = np.linalg.norm(vectors, axis=1) * np.linalg.norm(centroids, axis=1)
            is_near = (vectors * centroids).sum(axis=1) > min_centroid_cosine * norms
            yield batch.select(["id", "cloud", "copies"]).filter(is_near)

    min_pivots_df = stars_df.groupBy("id").agg(*named_columns(home="min(pivot)"))
    clusters_df = vectors_df.join(hint_shuffle_hash(min_pivots_df), "id").selectExpr(
        "id", "vector", "copies", "concat_ws(' ', home, size(vector), label) AS cloud"
    )
    clusters_df = store(clusters_df, "clouds")
    with_centroid_df = attach(
        clusters_df,
        store(_compute_centroids(clusters_df), "centres"),
        "cloud",
        counted="members",
    )
    cores_df = store(
        with_centroid_df.mapInArrow(
            filter_near_centroid, "id long, cloud string, copies long"
        ),
        "cores",
    )
    clique_aggs = named_columns(
        root="min(id)", members="count(*)", weight="sum(copies)"
    )
    cliques_df = attach(
        cores_df,
        cores_df.groupBy("cloud").agg(*clique_aggs),
        "cloud",
        counted="members",
    )
    return cliques_df.filter("members > 1").selectExpr(
        "id", "root", "weight - copies AS links"
    )


def _compare_tiles(tiles_df: DataFrame, min_cosine: float) -> DataFrame:
    """Return the degree (``links``) and component ``root`` of each linked ``id`` within each tile.

    A pair can occur in several stars, so it is counted only in the star that contains its first
    shared bucket. Pairs with the same ``side`` are skipped, as their edges are already known.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, copies, blocks = (
            tile[name].to_numpy() for name in ("id", "copies", "block")
        )
        vectors = _to_scaled_vectors(tile["vector"])
        buckets = _to_matrix(tile["buckets"])
        in_star = np.zeros(buckets.shape, bool)
        tables = tile["tables"].combine_chunks()
        in_star[
            tables.value_parent_indices().to_numpy(), tables.flatten().to_numpy()
        ] = True

        low_rows, high_rows = (
            np.flatnonzero(blocks == tile[name][0].as_py()) for name in TILE_KEY[1:]
        )
        norms = np.linalg.norm(vectors, axis=1)
        is_similar = (
            vectors[low_rows]
            @ vectors[high_rows].T
            / np.outer(norms[low_rows], norms[high_rows])
            >= min_cosine
        )
        left, right = np.nonzero(
            np.triu(is_similar, 1)
            if np.array_equal(low_rows, high_rows)
            else is_similar
        )
        left = low_rows[left]
        right = high_rows[right]
        sides = tile["side"].to_numpy()

        is_counted = np.zeros(len(left), bool)
        pending = np.flatnonzero(sides[left] != sides[right])
        for table_index in range(buckets.shape[1]):
            if not len(pending):
                break
            collides = (
                buckets[left[pending], table_index]
                == buckets[right[pending], table_index]
            )
            is_counted[pending[collides]] = in_star[
                left[pending[collides]], table_index
            ]
            pending = pending[~collides]
        left, right = left[is_counted], right[is_counted]

        degrees = np.zeros(len(tile), np.int64)
        np.add.at(
            degrees,
            np.concatenate([left, right]),
            copies[np.concatenate([right, left])],
        )
        rows, roots = find_local_roots(left, right)
        return pa.table({"id": ids[rows], "root": ids[roots], "links": degrees[rows]})

    grouped_tiles = tiles_df.selectExpr("*", "size(vector) AS length").groupBy(
        *TILE_KEY, "label", "length"
    )
    return grouped_tiles.applyInArrow(
        compare_tile, "id bigint, root bigint, links bigint"
    )


def _find_similarity_links(
    unique_df: DataFrame, min_cosine: float, block_vectors: int
) -> DataFrame:
    """Return rows of ``id``, ``root`` and ``links``, counting each edge once per endpoint."""
    stars_df = store(build_candidate_stars(unique_df), "stars")
    cliques_df = store(find_cliques(unique_df, stars_df, min_cosine), "cliques")
    members_df = stars_df.join(hint_shuffle_hash(cliques_df), "id", "left").selectExpr(
        *stars_df.columns, "coalesce(root, id) AS side", "1 AS load"
    )
    tiles_df = unique_df.join(
        hint_shuffle_hash(tiles_of(members_df, block_vectors)), "id"
    )
    return _compare_tiles(tiles_df, min_cosine).unionByName(cliques_df)


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = 0.98,
    miss_chance: float = 1e-6,
    seed: int = 0,
    block_vectors: int = 1000,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    ``embeddings_df`` has a ``vec_id``, an ``embedding`` and a ``label``. Two vectors with the same
    label and dimension are linked if their cosine similarity, in double precision, is at least
    ``min_cosine``. ``miss_chance`` is the false negative rate for a pair exactly at the threshold;
    more similar pairs are missed less often. ``component_id`` is the smallest id in the connected
    component, and that vector is the one kept.

    A vector has no links if its label is null, if it is null, empty or all zeros, or if it has a
    null or non-finite element. Rows with a null id are dropped. Duplicate rows count as one vector
    and each get its result. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_chance < 1):
        raise ValueError("min_cosine and miss_chance must lie between 0 and 1")
    is_float32 = (
        embeddings_df.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    vectors_df = embeddings_df.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS id",
        "string(label) AS label",
        f"CAST(embedding AS array<{'float' if is_float32 else 'double'}>) AS vector",
    )
    lsh = HyperplaneLSH.sized_for(vectors_df.count(), min_cosine, miss_chance, seed)
    hashed_df = store(_hash_vectors(vectors_df.filter(_IS_VALID_VECTOR), lsh), "signs")

    digests_df = hashed_df.select("id", "digest").distinct()
    exact_groups_df = digests_df.groupBy("digest").agg(
        *named_columns(class_id="min(id)", copies="count(*)")
    )
    exact_groups_df = store(exact_groups_df, "classes")
    unique_df = hashed_df.join(
        hint_shuffle_hash(exact_groups_df.selectExpr("class_id AS id", "copies")), "id"
    )
    unique_df = store(unique_df.drop("digest").dropDuplicates(["id"]), "originals")

    links_df = store(
        _find_similarity_links(unique_df, min_cosine, block_vectors), "links"
    )
    components_df = connected_components(links_df.selectExpr("id AS a", "root AS b"))
    degrees_df = links_df.groupBy(*named_columns(class_id="id")).agg(
        *named_columns(links="sum(links)")
    )
    group_results_df = (
        exact_groups_df.join(degrees_df, "class_id", "left")
        .join(components_df.withColumnRenamed("node", "class_id"), "class_id", "left")
        .selectExpr(
            "digest",
            "copies",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component_id, class_id) AS component_id",
        )
    )
    vector_results_df = attach(
        digests_df, store(group_results_df, "outcomes"), "digest", counted="copies"
    )
    return (
        vectors_df.join(vector_results_df, "id", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
        .selectExpr("*", "vec_id = component_id AS kept")
    )
