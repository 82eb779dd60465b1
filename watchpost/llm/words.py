"""Flat-array representation of the words in a batch of texts, for task-local hashing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CombineFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Small enough for a slice's arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` in ``column``."""
    for batch in batches:
        if batch.num_rows:
            # Even an empty row needs some working memory.
            slice_ids = (
                np.cumsum(np.maximum(pc.binary_length(batch[column]).to_numpy(), 128))
                // target_bytes
            )
            boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(boundaries)
            )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective mixing function on 64-bit values."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return splitmix64(first) + second


def sliding_reduce(
    values: np.ndarray, width: int, combine: CombineFunction = chain
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) passes.

    The two subwindows passed to ``combine`` may overlap.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - counts_to_offsets(counts), counts) + np.arange(
        counts.sum()
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class Words:
    """The words of a batch of texts, indexed consecutively across all texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` is ``data[bounds[t]:bounds[t + 1] - 1]``
    and has ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> None:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Separate texts with spaces, and pad the end so an 8-byte read at any word is in bounds.
        joined = b" ".join([b"", *encoded, b" " * 8])
        self.data = joined.lower() if lower else joined
        self.octets = np.frombuffer(self.data, np.uint8)
        is_whitespace = (self.octets == 32) | (self.octets - np.uint8(9) < 5)
        transitions = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = transitions[0::2]
        self.ends = transitions[1::2]
        self.bounds = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        word_offsets = np.searchsorted(self.starts, self.bounds)
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def read_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(ends - starts, 8)]

        lengths = self.ends - self.starts
        hashes = chain(read_blocks(self.starts, self.ends), lengths.view(np.uint64))
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        block_indices = concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = read_blocks(
            self.starts[word_indices] + 8 * block_indices, self.ends[word_indices]
        )
        np.add.at(hashes, word_indices, splitmix64(chain(block_indices, tail_blocks)))
        return splitmix64(hashes)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, giving each distinct word a unique code starting from 1."""
        encoded = pa.array(self.data.split(), pa.large_binary()).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.uint64) + 1

    def between(self, first: int, count: int) -> bytes:
        """Return ``count`` words starting at word index ``first``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[first] : self.ends[first + count - 1]].split()
        )
