import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    sort_rows_with_id,
    lower,
    prose,
    compute_component_ids,
    build_rows_with_edge_cases,
    split_words,
)
from tests.support import to_tuples
from watchpost.llm import near_duplicates
from watchpost.llm.candidates import TILE_KEY, tiles_of
from watchpost.llm.components import connected_components, contract_chunks
from watchpost.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from watchpost.llm.shingles import similarity_sketches
from watchpost.llm.words import splitmix64


def brute_force_dedup(rows, shingle_size):
    shingles = {}
    for doc_id, text in sort_rows_with_id(rows):
        words = split_words(lower(text))
        num_shingles = max(len(words) - shingle_size + 1, 1) if words else 0
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in range(num_shingles)
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    component_ids = compute_component_ids(shingles, edges)
    return [
        (id_, len(shingles[id_]), component_ids[id_], component_ids[id_] == id_)
        for id_, _ in sort_rows_with_id(rows)
    ]


def make_similar_texts():
    rng = random.Random(1)
    base = prose(120, 1)
    boilerplate = prose(40, 2)
    long_doc = prose(30_000, 3)
    texts = [
        base,
        [word.upper() for word in base],
        long_doc,
        long_doc[:-500],
        ["ONE"],
        ["one", "two"],
    ]
    # A cluster with pairs above and below the similarity threshold, and a chain whose endpoints
    # are dissimilar.
    for _ in range(80):
        texts.append(
            [word if rng.random() > 0.025 else f"x{rng.random()}" for word in base]
        )
    texts += [
        prose(400, 4)[start : start + 100]
        for start in rng.sample(range(0, 200, 10), 20)
    ]
    # Shared boilerplate alone does not reach the threshold, but two of these are exact duplicates.
    texts += [boilerplate + prose(8, 100 + i % 39) for i in range(40)]
    # Boundary cases: one pair shares exactly 80 of 100 shingles, the other 79.
    texts += [prose(103, 5), prose(103, 5)[:83], prose(103, 6), prose(103, 6)[:82]]
    return [" ".join(words) for words in texts] + [
        "la " * 9,
        "la\n" * 50,
        "la la",
        *["same"] * 30,
    ]


def test_groups_match_brute_force_when_candidates_are_split_into_tiles(no_broadcast):
    rows = build_rows_with_edge_cases(make_similar_texts()[::-1])
    config = SimilarityConfig(shingle_words=4, block_shingles=3000)
    groups_df = near_duplicate_groups(documents(no_broadcast, rows), config)
    assert sorted(to_tuples(groups_df)) == brute_force_dedup(rows, 4)


def test_large_duplicate_groups_just_below_threshold_are_compared_once(
    no_broadcast, monkeypatch
):
    tile_row_counts = []

    def spy_tiles_of(members, block_load):
        tiles_df = tiles_of(members, block_load)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "tiles_of", spy_tiles_of)
    variants = [" ".join(prose(90, 1) + prose(14, seed)) for seed in (2, 3)]
    variants += [text.upper().replace(" ", "\t\n") for text in variants]
    docs = documents(no_broadcast, enumerate(variants * 500))
    groups_df = near_duplicate_groups(docs, SimilarityConfig(block_shingles=30_000))
    assert sorted(to_tuples(groups_df, "doc_id", "component_id")) == [
        (i, i % 2) for i in range(2000)
    ]
    assert sum(tile_row_counts) == 2


@pytest.mark.parametrize("size", [1, 3, 30, 3000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    num_pairs = 40
    range_starts = np.arange(num_pairs).repeat(2) * 10 * size + np.tile(
        [0, size], num_pairs
    )
    shingle_hashes = splitmix64((range_starts[:, None] + np.arange(3 * size)).ravel())
    doc_indices = np.arange(2 * num_pairs).repeat(3 * size)
    sketches = similarity_sketches(doc_indices, shingle_hashes, 2 * num_pairs, 128, 0)
    assert (sketches != np.iinfo(np.uint64).max).all()
    assert (sketches[0::2] == sketches[1::2]).mean() == pytest.approx(0.5, abs=0.03)


def test_tiles_are_bounded_and_cover_all_cross_side_pairs(spark):
    members_df = spark.range(600).selectExpr(
        "0 AS pivot", "id", "least(id, 30) AS side", "1 AS load"
    )
    ids_by_tile = {}
    for *tile_key, id_ in to_tuples(tiles_of(members_df, 20), *TILE_KEY, "id"):
        ids_by_tile.setdefault(tuple(tile_key), []).append(id_)
    covered_pairs = {
        pair for ids in ids_by_tile.values() for pair in combinations(sorted(ids), 2)
    }
    assert covered_pairs >= {(a, b) for a in range(30) for b in range(a + 1, 600)}
    assert max(map(len, ids_by_tile.values())) < 60 and len(ids_by_tile) < 70


def test_edge_contraction_is_order_independent_for_task_retries(spark):
    def contract_shuffled_chain(seed):
        chain = random.Random(seed).sample(
            [(node + 1, node, True) for node in range(50)], 50
        )
        edges_df = session.createDataFrame(
            chain, "node long, root long, moved boolean"
        ).coalesce(1)
        return sorted(to_tuples(contract_chunks(edges_df, 10, "root")))

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    assert contract_shuffled_chain(1) == contract_shuffled_chain(2)


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_chunk=40
    )
    component_ids = compute_component_ids(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(to_tuples(result_df)) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
