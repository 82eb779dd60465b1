"""Task-local word shingling, similarity sketches and exact set intersections."""

import numpy as np
import pyarrow as pa

from watchpost.llm.words import (
    CombineFunction,
    Words,
    chain,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
    sliding_reduce,
)

_EMPTY_SLOT = np.iinfo(np.uint64).max
_RANK_BITS = 48
_MATMUL_BATCH_SIZE = 2048


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 32-bit values, giving each distinct pair a unique code."""
    return (
        pa.array(first << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.uint64)
    )


def _build_shingles(
    words: Words, values: np.ndarray, width: int, combine: CombineFunction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's row index and combined value. Short texts are padded to one shingle."""
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[concat_ranges(counts_to_offsets(padded_lengths), words.counts)] = values
    counts = np.maximum(padded_lengths - width + 1, 0)
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        sliding_reduce(padded, width, combine)[
            concat_ranges(counts_to_offsets(padded_lengths), counts)
        ],
    )


def _deduplicate_shingles(
    row_indices: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the shingles within each text. ``row_indices`` must be sorted."""
    for row_shingles in np.split(shingles, np.flatnonzero(np.diff(row_indices)) + 1):
        row_shingles.sort()
    is_first = np.ones(len(row_indices), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return row_indices[is_first], shingles[is_first]


def hashed_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of every distinct shingle in each text."""
    words = Words(texts, lower=True)
    return _deduplicate_shingles(*_build_shingles(words, words.hashes(), width, chain))


def exact_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hashed_shingle_sets``, but with collision-free dictionary codes instead of hashes."""
    words = Words(texts, lower=True)
    row_indices, shingles = _deduplicate_shingles(
        *_build_shingles(words, words.codes(), width, _factorize_pairs)
    )
    return row_indices, shingles.astype(np.int64)


def similarity_sketches(
    set_indices: np.ndarray,
    elements: np.ndarray,
    num_sets: int,
    sketch_size: int,
    seed: int,
) -> np.ndarray:
    """Return one sketch of ``sketch_size`` coordinates per set.

    Two sketches match at each coordinate with probability equal to the sets' Jaccard similarity.

    Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round hashes
    every element to a bin and a rank, and a bin keeps the lowest rank from the earliest round. A
    set is skipped once its bins are full, so a large set is hashed only once. From round
    ``sketch_size`` on, each round assigns all elements to the next bin to fill any empty ones.
    """
    sketches = np.full((num_sets, sketch_size), _EMPTY_SLOT)
    salts = splitmix64(
        chain(
            np.full(2 * sketch_size, seed), np.arange(2 * sketch_size, dtype=np.uint64)
        )
    )
    for round_index, salt in enumerate(salts):
        if not len(set_indices):
            break
        hashes = splitmix64(elements ^ salt)
        bins = (
            ((hashes & 0xFFFF) * sketch_size >> 16).view(np.int64)
            if round_index < sketch_size
            else round_index - sketch_size
        )
        ranks = hashes >> (64 - _RANK_BITS) | np.uint64(round_index << _RANK_BITS)
        np.minimum.at(sketches.reshape(-1), set_indices * sketch_size + bins, ranks)
        # Later rounds cannot change a full sketch, so checking at doubling intervals is enough.
        if round_index & (round_index + 1) == 0:
            is_incomplete = (sketches == _EMPTY_SLOT).any(axis=1)[set_indices]
            set_indices = set_indices[is_incomplete]
            elements = elements[is_incomplete]
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return an LSH bucket key per sketch and band, hashed from the band's index and coordinates."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(sketches), 1))
    for band_row in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = chain(keys, band_row)
    return keys.view(np.int64)


def is_shared_across_sides(shingles: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """For each (shingle code, side) pair, return whether the shingle also occurs on another side."""
    side_by_shingle = np.zeros(shingles.max(initial=0) + 1, sides.dtype)
    side_by_shingle[shingles] = sides
    is_shared = np.zeros(len(side_by_shingle), bool)
    is_shared[shingles[side_by_shingle[shingles] != sides]] = True
    return is_shared[shingles]


def pairwise_intersection_sizes(
    set_indices: np.ndarray, shingles: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute the intersection size of every pair of sets using incidence matrix products."""
    column_indices = np.unique(shingles, return_inverse=True)[1]
    num_columns = column_indices.max(initial=-1) + 1
    intersection_sizes = np.zeros((num_sets, num_sets), np.int32)
    for start in range(0, num_columns, _MATMUL_BATCH_SIZE):
        in_batch = (column_indices >= start) & (
            column_indices < start + _MATMUL_BATCH_SIZE
        )
        incidence = np.zeros(
            (num_sets, min(num_columns - start, _MATMUL_BATCH_SIZE)), np.float32
        )
        incidence[set_indices[in_batch], column_indices[in_batch] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return intersection_sizes
