"""Vectorized NumPy routines for building, traversing and explaining isolation trees.

See Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). Nodes use binary heap indexing: the root
is 1, and node ``i`` has children ``2i`` and ``2i + 1``.

This module is pickled by value and shipped to executors, so it must not import anything else from
the package.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

LEAF = -1

# Shapley computation allocates one value per point, leaf and feature, so batch to limit memory.
_EXPLAIN_BATCH_SIZE = 1024


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow columns to a matrix with one row per point."""
    return np.column_stack([np.asarray(column) for column in columns])


def average_path_length(size: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``size`` points."""
    n = np.maximum(size, 2)
    estimate = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(size > 2, estimate, size == 2)


def grow(samples: np.ndarray, tree_ids: Sequence[int], seed: int) -> pa.Table:
    """Build one tree per ID in ``tree_ids``, each from its own matrix in ``samples``.

    All trees are built together, level by level. The result has one row per node and is
    independent of row order within a sample. ``feature`` is a column index, or ``LEAF``.
    """
    sample_size = samples.shape[1]
    max_depth = math.ceil(math.log2(max(sample_size, 2)))
    stride = 2 ** (max_depth + 1)
    points = np.concatenate(samples)
    draws = np.concatenate(
        [np.random.default_rng([seed, n]).random((stride, 2)) for n in tree_ids]
    )

    # Each point's current node, as an ID unique across trees: tree index * stride + node index.
    point_node = np.repeat(np.arange(len(tree_ids)) * stride + 1, sample_size)
    levels = []
    while len(point_node):
        depth = len(levels)
        node_ids, starts, sizes = np.unique(
            point_node, return_index=True, return_counts=True
        )
        feature, threshold = _choose_splits(points, starts, draws[node_ids])
        if depth == max_depth:
            feature[:] = LEAF
        nodes = {
            "tree": np.asarray(tree_ids)[node_ids // stride],
            "node": node_ids % stride,
            "depth": np.full(len(node_ids), depth),
            "node_size": sizes,
            "feature": feature,
        }
        nodes = {name: values.astype(np.int32) for name, values in nodes.items()}
        levels.append(
            pa.table({**nodes, "threshold": pa.array(threshold, mask=feature == LEAF)})
        )

        feature = np.repeat(feature, sizes)
        threshold = np.repeat(threshold, sizes)
        child = (
            point_node
            + point_node % stride
            + (points[np.arange(len(point_node)), feature] > threshold)
        )
        active_rows = np.flatnonzero(feature != LEAF)
        active_rows = active_rows[np.argsort(child[active_rows], kind="stable")]
        point_node = child[active_rows]
        points = points[active_rows]
    return pa.concat_tables(levels)


def _choose_splits(
    points: np.ndarray, starts: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pick a random non-constant feature and a threshold in its range for each node's points."""
    low = np.minimum.reduceat(points, starts)
    high = np.maximum.reduceat(points, starts)
    candidate_cumsum = (high > low).cumsum(axis=1)
    num_candidates = candidate_cumsum[:, -1]
    feature = (candidate_cumsum > (draws[:, 0] * num_candidates)[:, None]).argmax(
        axis=1
    )
    node_index = np.arange(len(starts))
    low = low[node_index, feature]
    high = high[node_index, feature]
    threshold = low * (1 - draws[:, 1]) + high * draws[:, 1]
    # Clip the threshold so that floating-point rounding cannot produce an empty child.
    return np.where(num_candidates > 0, feature, LEAF), np.clip(
        threshold, low, np.nextafter(high, low)
    )


class Forest:
    """An isolation forest built from ``grow`` output, stored as arrays indexed by tree and node."""

    def __init__(self, nodes: pa.Table) -> None:
        tree, node, depth, size, feature, threshold = (
            np.asarray(nodes[name])
            for name in ("tree", "node", "depth", "node_size", "feature", "threshold")
        )
        self.nodes = nodes
        self.tree_count = int(tree.max(initial=0)) + 1
        self.height = int(depth.max(initial=0))
        self.typical_path = float(average_path_length(size.max(initial=0)))

        shape = (self.tree_count, 2 ** (self.height + 1))
        is_leaf = feature == LEAF
        is_split = feature != LEAF
        self._size = np.zeros(shape, np.int32)
        self._size[tree, node] = size
        self._feature = np.zeros(shape, np.int16)
        self._feature[tree[is_split], node[is_split]] = feature[is_split]
        # Traversal always runs to the maximum depth; infinite thresholds go left from a leaf down.
        self._threshold = np.full(shape, np.inf)
        self._threshold[tree[is_split], node[is_split]] = threshold[is_split]
        self._path = np.zeros(shape)
        terminal_node = node[is_leaf] << (self.height - depth[is_leaf])
        self._path[tree[is_leaf], terminal_node] = depth[is_leaf] + average_path_length(
            size[is_leaf]
        )
        for steps in range(1, self.height + 1):
            needs_padding = is_leaf & (depth + steps <= self.height)
            self._size[tree[needs_padding], node[needs_padding] << steps] = size[
                needs_padding
            ]

    @property
    def base_path(self) -> float:
        """The mean path length of the training samples."""
        return float((self._path * self._size).sum() / max(self._size[:, 1].sum(), 1))

    def mean_path(self, points: np.ndarray) -> np.ndarray:
        """Return each point's path length, averaged over all trees."""
        values = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total = np.zeros(len(points))
        for feature, threshold, path in zip(
            self._feature.astype(np.intp), self._threshold, self._path, strict=True
        ):
            node = np.ones(len(points), np.intp)
            for _ in range(self.height):
                go_right = values.take(
                    row_offsets + feature.take(node)
                ) > threshold.take(node)
                node += node
                node += go_right
            total += path.take(node)
        return total / self.tree_count

    def relative_path(self, points: np.ndarray) -> np.ndarray:
        """Return mean path lengths divided by ``typical_path``, or 1 for a single-point sample."""
        if self.typical_path == 0:
            return np.ones(len(points))
        return self.mean_path(points) / self.typical_path

    def contributions(self, points: np.ndarray) -> np.ndarray:
        """Compute each feature's exact Shapley value for each point's mean path length.

        A split on a feature outside the coalition takes the size-weighted average of its children,
        as in Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for Tree
        Ensembles" (2018).
        """
        total = np.zeros(points.shape)
        for start in range(0, len(points) if self.height else 0, _EXPLAIN_BATCH_SIZE):
            batch = slice(start, start + _EXPLAIN_BATCH_SIZE)
            feature_values = np.ascontiguousarray(points[batch].T)
            for tree in range(self.tree_count):
                total[batch] += self._tree_contributions(tree, feature_values).T
        return total / self.tree_count

    def _leaf_boxes(self, tree: int, feature_count: int) -> tuple[np.ndarray, ...]:
        """Return each leaf's path length and its per-feature bounds and cover fraction.

        The cover fraction is the product of the child-to-parent size ratios over the splits on
        that feature along the path to the leaf.
        """
        node = 2**self.height + np.flatnonzero(self._size[tree, 2**self.height :])
        path = self._path[tree, node]
        leaf = np.arange(len(node))
        shape = (len(node), feature_count)
        low = np.full(shape, -np.inf)
        high = np.full(shape, np.inf)
        cover = np.ones(shape)
        for _ in range(self.height):
            parent, is_right = node // 2, node % 2 == 1
            index = (leaf, self._feature[tree, parent])
            threshold = self._threshold[tree, parent]
            low[index] = np.maximum(low[index], np.where(is_right, threshold, -np.inf))
            high[index] = np.minimum(high[index], np.where(is_right, np.inf, threshold))
            cover[index] *= self._size[tree, node] / self._size[tree, parent]
            node = parent
        return path, low, high, cover

    def _tree_contributions(self, tree: int, feature_values: np.ndarray) -> np.ndarray:
        """Compute Shapley values for one tree, indexed by feature and point.

        If each feature is in the coalition with probability ``t``, the probability of reaching a
        leaf is the product over features of ``(1 - t) * cover + t * inside``. A feature's Shapley
        value is the integral over ``t`` of the other factors times ``inside - cover``. The
        integrand is a polynomial of degree less than the tree height, so low-order Gauss-Legendre
        quadrature is exact.
        """
        path, low, high, cover = self._leaf_boxes(tree, len(feature_values))
        roots, weights = np.polynomial.legendre.leggauss((self.height + 1) // 2)
        t = (roots[:, None] + 1) / 2
        weights = weights[:, None] / 2

        # Axes: leaf, feature, point.
        inside = (
            (feature_values > low[..., None]) & (feature_values <= high[..., None])
        ).astype(float)
        # Axes: leaf, t, feature.
        outside_factor = (1 - t) * cover[:, None]
        inside_factor = outside_factor + t
        outside_coef = 1 / (1 - t)
        inside_coef = (1 - cover[:, None]) / inside_factor
        # Axes: leaf, t, point.
        leaf_terms = np.exp(np.log(inside_factor / outside_factor) @ inside)
        leaf_terms *= (
            outside_factor.prod(axis=2, keepdims=True) * weights * path[:, None, None]
        )

        inside_sum = np.einsum(
            "lfp,lfp->fp",
            (inside_coef + outside_coef).transpose(0, 2, 1) @ leaf_terms,
            inside,
        )
        is_split_feature = (cover < 1).any(axis=0)[:, None]
        return np.where(
            is_split_feature,
            inside_sum - (leaf_terms * outside_coef).sum(axis=(0, 1)),
            0.0,
        )
