"""Task-local segmentation of documents, each treated as a walk through the De Bruijn graph.

Every ``k`` consecutive words form an edge from their first ``k - 1`` words to their last ``k - 1``.
An edge's *minimizer* is its word n-gram with the smallest hash, so equal edges have the same
minimizer wherever they occur. A *segment* (super-k-mer) is a maximal run of a walk's edges that
share one occurrence of a minimizer. The edges within a segment are all distinct.
"""

import numpy as np
import pyarrow as pa

from watchpost.llm.words import Words, chain, concat_ranges, splitmix64, sliding_reduce

_POSITION_MASK = np.uint64(0xFFFF_FFFF)


def _find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run, where a new run begins whenever any key changes."""
    is_run_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def _find_previous_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's previous occurrence, or -1 if there is none."""
    order = np.argsort(keys, kind="stable")
    repeats = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    previous = np.full(len(keys), -1)
    previous[order[repeats + 1]] = order[repeats]
    return previous


def split_into_segments(
    batch: pa.RecordBatch, k: int, minimizer_words: int
) -> pa.RecordBatch:
    """Return each segment's ``doc_id``, ``start``, ``edges``, ``minimizer`` and ``path`` hash.

    When a walk follows a cycle, such as one word repeated a thousand times, the repeated segments
    are collapsed into a single row whose ``lag`` is the distance in words to the previous
    occurrence of the same path. All other rows have a lag of 0.
    """
    words = Words(batch["text"])
    word_hashes = words.hashes()
    edges_per_doc = np.maximum(words.counts - k + 1, 0)
    edge_positions = concat_ranges(words.first, edges_per_doc)

    ngram_hashes = splitmix64(sliding_reduce(word_hashes, minimizer_words))
    sort_keys = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    minimizer_positions = (
        sliding_reduce(sort_keys, k - minimizer_words + 1, np.minimum) & _POSITION_MASK
    )[edge_positions]
    first_edges = _find_run_starts(minimizer_positions)
    edges_per_segment = np.diff(first_edges, append=len(edge_positions))
    edge_hashes = chain(
        sliding_reduce(word_hashes, k)[edge_positions],
        minimizer_positions - edge_positions.view(np.uint64),
    )
    path_hashes = np.add.reduceat(splitmix64(edge_hashes), first_edges)
    row_indices = np.repeat(np.arange(len(batch)), edges_per_doc)[first_edges]
    starts = edge_positions[first_edges] - words.first[row_indices]

    previous = _find_previous_occurrences(chain(row_indices, path_hashes))
    lags = np.where(previous < 0, 0, starts - starts[previous])
    run_starts = _find_run_starts(row_indices, np.where(lags > 0, -lags, starts))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices[run_starts]),
            "start": starts[run_starts].astype(np.int32),
            "edges": np.add.reduceat(edges_per_segment, run_starts).astype(np.int32),
            "minimizer": ngram_hashes[
                minimizer_positions[first_edges[run_starts]]
            ].view(np.int64),
            "path": path_hashes[run_starts].view(np.int64),
            "lag": lags[run_starts].astype(np.int32),
        }
    )


def list_edges(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Explode ``stretches`` into edges with ``doc_id``, ``start``, ``minimizer`` and ``path``."""
    words = Words(batch["text"])
    segments = batch["stretches"].flatten()
    starts, counts = (segments.field(name).to_numpy() for name in ("start", "edges"))
    segment_indices = np.repeat(np.arange(len(counts)), counts)
    starts = concat_ranges(starts, counts)
    row_indices = batch["stretches"].value_parent_indices().to_numpy()[segment_indices]
    # An edge can only be out of bounds when rows share a doc_id but have different texts.
    in_bounds = starts + k <= words.counts[row_indices]
    segment_indices = segment_indices[in_bounds]
    starts = starts[in_bounds]
    row_indices = row_indices[in_bounds]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts.astype(np.int32),
            "minimizer": segments.field("minimizer").take(segment_indices),
            "path": sliding_reduce(words.hashes(), k)[
                words.first[row_indices] + starts
            ].view(np.int64),
        }
    )
