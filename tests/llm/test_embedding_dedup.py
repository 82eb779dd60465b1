import math
from itertools import combinations

import numpy as np

from tests.llm.corpus import sort_rows_with_id, compute_component_ids, create_padded_df
from tests.support import to_tuples
from watchpost.llm import embedding_dedup
from watchpost.llm.candidates import tiles_of
from watchpost.llm.embedding_dedup import (
    HyperplaneLSH,
    find_cliques,
    find_near_duplicate_vectors,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int, id string"


def normalize_vector(vector):
    if (
        not vector
        or None in vector
        or not all(map(math.isfinite, vector))
        or not any(vector)
    ):
        return None
    return np.array(vector) / math.hypot(*vector)


def brute_force_dedup(rows):
    valid_vectors = {
        id_: (normalize_vector(vector), (label, len(vector)))
        for id_, vector, label in sort_rows_with_id(rows)
        if label is not None and normalize_vector(vector) is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(valid_vectors, 2)
        if valid_vectors[a][1] == valid_vectors[b][1]
        and valid_vectors[a][0] @ valid_vectors[b][0] >= 0.98
    ]
    ids = [row[0] for row in sort_rows_with_id(rows)]
    component_ids = compute_component_ids(ids, edges)
    endpoints = [node for edge in edges for node in edge]
    return [
        (id_, endpoints.count(id_), component_ids[id_], component_ids[id_] == id_)
        for id_ in ids
    ]


def test_neighbor_counts_and_components_match_brute_force(no_broadcast):
    rng = np.random.default_rng(5)
    center = rng.standard_normal(16)
    # Covers a cluster with pairs above and below the similarity threshold, its dense core, a chain
    # along an arc, exact duplicates and unrelated vectors.
    vectors = (center + 0.14 * rng.standard_normal((150, 16))).tolist()
    vectors += (center + 0.02 * rng.standard_normal((40, 16))).tolist() * 2
    vectors += [
        [math.cos(angle), math.sin(angle)] + [0.0] * 14
        for angle in np.arange(0, 3, 0.19)
    ]
    vectors += [vectors[0]] * 40 + [
        (center * scale).tolist() for scale in (1e300, 1e-300, 3, -1)
    ]
    vectors += rng.standard_normal((50, 16)).tolist() + [[1.0, 0.0], [1.0, 0.01], [1.0]]
    vectors += [
        None,
        [],
        [0.0] * 16,
        [None] + [1.0] * 15,
        [math.nan] * 16,
        [math.inf] * 16,
    ] * 2
    labeled = [(vector, 1) for vector in vectors] + [
        (vectors[0], label) for label in (2, 2, None, None)
    ]
    rows = [
        (int(id_), *row) for id_, row in zip(rng.permutation(len(labeled)), labeled)
    ]
    rows += [rows[0], (None, vectors[0], 1)]
    embeddings_df = create_padded_df(no_broadcast, EMBEDDINGS_SCHEMA, rows)
    result_df = find_near_duplicate_vectors(
        embeddings_df.repartition(3), block_vectors=25
    )
    assert sorted(to_tuples(result_df)) == brute_force_dedup(rows)


def test_dense_cluster_is_counted_without_pairwise_comparison(
    no_broadcast, monkeypatch
):
    tile_dfs = []

    def spy_tiles_of(members, block_load):
        tile_dfs.append(tiles_of(members, block_load))
        return tile_dfs[-1]

    monkeypatch.setattr(embedding_dedup, "tiles_of", spy_tiles_of)
    rng = np.random.default_rng(1)
    cluster = rng.standard_normal(32) + 0.03 * rng.standard_normal((3000, 32))
    rows = [(id_, vector, 1) for id_, vector in enumerate(cluster.tolist())]
    result_df = find_near_duplicate_vectors(
        create_padded_df(no_broadcast, EMBEDDINGS_SCHEMA, rows), block_vectors=100
    )
    assert sorted(to_tuples(result_df)) == [
        (id_, 2999, 0, id_ == 0) for id_ in range(3000)
    ]
    assert [tiles_df.count() for tiles_df in tile_dfs] == [0]


def test_clique_radius_is_half_the_threshold_angle(spark):
    angles = math.acos(0.98) * np.array([0.501, -0.501, 0.499, -0.499, 0])
    rows = [
        (id_, "a", [math.cos(angle), math.sin(angle)], id_)
        for id_, angle in enumerate(angles)
    ]
    vectors_df = create_padded_df(
        spark, "id bigint, label string, vector array<double>, copies bigint", rows
    )
    cliques_df = find_cliques(
        vectors_df, vectors_df.selectExpr("id", "0 AS pivot"), 0.98
    )
    assert sorted(to_tuples(cliques_df)) == [(2, 2, 7), (3, 2, 6), (4, 2, 5)]


def test_lsh_uses_more_bits_and_hash_tables_for_larger_inputs():
    small, large = (
        HyperplaneLSH.sized_for(num_rows, 0.98, 1e-6) for num_rows in (1000, 10**10)
    )
    assert small.bits < large.bits and small.tables < large.tables
    for lsh in (small, large):
        assert (1 - (1 - math.acos(0.98) / math.pi) ** lsh.bits) ** lsh.tables <= 1e-6
