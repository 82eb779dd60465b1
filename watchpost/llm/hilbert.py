"""Hilbert curve sort keys that place documents with similar tokens close together."""

import numpy as np

# Projections of unit vectors lie within a few standard deviations of zero.
_COORDINATE_BOUND = 4.0


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2 ** bits``.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the reflections and exchanges of
    each level, interleave the bits, and decode the result as a Gray code.
    """
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_bits_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_reflected, low_bits_mask, swap_mask)
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


class HilbertProjection:
    """Maps documents to Hilbert keys using feature hashing followed by a random projection."""

    def __init__(
        self, vocabulary: int, dimensions: int, seed: int, features: int = 512
    ) -> None:
        rng = np.random.default_rng(seed)
        self._feature_of = rng.integers(features, size=vocabulary, dtype=np.int32)
        self._projection = rng.choice([-1.0, 1.0], (features, dimensions))
        self._bits = min(63 // dimensions, 31)

    def keys(self, token_ids: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        """Return each document's key, given concatenated token ids and per-document counts."""
        num_features = len(self._projection)
        flat_indices = (
            np.repeat(np.arange(len(token_counts)) * num_features, token_counts)
            + self._feature_of[token_ids]
        )
        frequencies = np.bincount(
            flat_indices, minlength=len(token_counts) * num_features
        ).reshape(-1, num_features)
        # Square roots down-weight frequent tokens. Rounding to integers makes the sums exact, so
        # results do not depend on summation order or batching.
        vectors = np.rint(16 * np.sqrt(frequencies))
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(min=1)
        coordinates = (
            vectors @ self._projection / norms[:, None] + _COORDINATE_BOUND
        ) / (2 * _COORDINATE_BOUND)
        return hilbert_keys(coordinates.clip(0, 1) * (2**self._bits - 1), self._bits)
