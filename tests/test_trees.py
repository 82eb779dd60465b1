"""Tests for the isolation tree computations against recursive reference implementations."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from watchpost.model.trees import LEAF, Forest, average_path_length, grow

POINT_ARRAYS = arrays(
    float,
    st.tuples(st.integers(1, 40), st.just(3)),
    elements=st.sampled_from([0.0, 1.0, math.nextafter(1.0, 2.0), -7.5, 1e300, -1e300]),
)


def build_test_trees(points, tree_ids, sample_size, seed):
    """Build trees on samples that contain the same points regardless of input order."""
    sorted_indices = np.lexsort(points.T)
    size = min(sample_size, len(points))
    sample_indices = (
        np.random.default_rng(tree_id).choice(sorted_indices, size, replace=False)
        for tree_id in tree_ids
    )
    return grow(
        np.array([points[np.sort(indices)] for indices in sample_indices]),
        tree_ids,
        seed,
    )


def index_nodes(nodes):
    return {(node["tree"], node["node"]): node for node in nodes.to_pylist()}


def expected_path_length(nodes, tree_id, point, known_features, node_id=1):
    node = nodes[tree_id, node_id]
    if node["feature"] == LEAF:
        return node["depth"] + float(average_path_length(np.array(node["node_size"])))
    if node["feature"] in known_features:
        child_id = 2 * node_id + (point[node["feature"]] > node["threshold"])
        return expected_path_length(nodes, tree_id, point, known_features, child_id)
    return (
        sum(
            expected_path_length(nodes, tree_id, point, known_features, child_id)
            * nodes[tree_id, child_id]["node_size"]
            for child_id in (2 * node_id, 2 * node_id + 1)
        )
        / node["node_size"]
    )


def test_average_path_length():
    c256 = 2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256
    assert average_path_length(np.array([1, 2, 256])) == pytest.approx([0, 1, c256])


@given(POINT_ARRAYS)
@settings(deadline=None, database=None)
def test_node_metadata_matches_points_routed_to_node(points):
    nodes = index_nodes(build_test_trees(points, [4], sample_size=64, seed=1))
    max_depth = math.ceil(math.log2(max(len(points), 2)))

    def check_subtree(node_id, node_points):
        node = nodes.pop((4, node_id))
        assert (node["node_size"], node["depth"]) == (
            len(node_points),
            node_id.bit_length() - 1,
        )
        assert (node["feature"] == LEAF) == (
            node["depth"] == max_depth or (node_points == node_points[0]).all()
        )
        if node["feature"] != LEAF:
            left_mask = node_points[:, node["feature"]] <= node["threshold"]
            check_subtree(2 * node_id, node_points[left_mask])
            check_subtree(2 * node_id + 1, node_points[~left_mask])

    check_subtree(1, points)
    assert not nodes


def test_tree_is_independent_of_input_order_and_other_trees():
    points = np.random.default_rng(0).normal(size=(500, 4))
    forest_nodes = index_nodes(build_test_trees(points, [0, 1, 2], 32, seed=5))
    single_tree_nodes = index_nodes(build_test_trees(points[::-1], [1], 32, seed=5))
    assert single_tree_nodes == {
        key: node for key, node in forest_nodes.items() if key[0] == 1
    }
    assert single_tree_nodes != index_nodes(build_test_trees(points, [1], 32, seed=6))


def test_splits_are_uniform_over_non_constant_features_and_their_ranges():
    points = np.array([[0.0, 5.0, 0.0, 0.0], [1.0, 5.0, 1.0, 1.0]])
    nodes = build_test_trees(points, range(3000), 2, seed=3).to_pylist()
    roots = [node for node in nodes if node["node"] == 1]
    split_counts = Counter(root["feature"] for root in roots)
    assert split_counts == pytest.approx({0: 1000, 2: 1000, 3: 1000}, rel=0.1)
    quartiles = np.quantile([root["threshold"] for root in roots], [0.25, 0.5, 0.75])
    assert quartiles == pytest.approx([0.25, 0.5, 0.75], abs=0.03)


@pytest.mark.parametrize(("sample_size", "feature_count"), [(2, 3), (20, 4), (256, 9)])
def test_path_lengths_and_shapley_values_match_reference(sample_size, feature_count):
    points = np.random.default_rng(2).lognormal(size=(300, feature_count)).round(1)
    points[:, 1] = 3.0
    node_table = build_test_trees(points, range(3), sample_size, seed=9)
    nodes = index_nodes(node_table)
    forest = Forest(node_table)
    point = points[17]
    features = range(feature_count)
    coalition_values = {
        frozenset(coalition): np.mean(
            [
                expected_path_length(nodes, tree_id, point, coalition)
                for tree_id in range(3)
            ]
        )
        for size in range(feature_count + 1)
        for coalition in itertools.combinations(features, size)
    }
    shapley_values = [
        sum(
            (coalition_values[coalition | {feature}] - coalition_values[coalition])
            / (feature_count * math.comb(feature_count - 1, len(coalition)))
            for coalition in coalition_values
            if feature not in coalition
        )
        for feature in features
    ]
    assert forest.base_path == pytest.approx(coalition_values[frozenset()])
    assert forest.mean_path(points)[17] == pytest.approx(
        coalition_values[frozenset(features)]
    )
    assert forest.contributions(points)[17] == pytest.approx(shapley_values, abs=1e-10)
    assert not forest.contributions(points)[:, 1].any()
