"""Substring deduplication by compacting the corpus's De Bruijn graph.

The graph is partitioned by minimizer, following Chikhi, Limasset and Medvedev, "Compacting de Bruijn
graphs from sequencing data quickly and in low memory" (2016); see ``walks`` for terminology.

1. Drop minimizers that occur once, as they have no repeated edges. This prunes most of a corpus.
2. If all segments of a minimizer are equal, they form one non-branching path, which is joined to
   its first occurrence as a whole. The graph branches only where segments differ, and only there
   are individual edges joined to their first occurrences.
3. Merge paths that are consecutive in both their document and their source into spans.
4. Look up each span at its source position, and remove it only if the words there match.

Occurrences are only ever joined to the first one, so a passage may be repeated any number of times.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watchpost.functions.sql import named_columns
from watchpost.llm.documents import select_texts, join_annotations
from watchpost.llm.steps import store
from watchpost.llm.walks import split_into_segments, list_edges
from watchpost.llm.words import Words, slice_batches
from watchpost.operators.joins import attach

WINDOW_WORDS = 20
MINIMIZER_WORDS = 8

_REPEAT_COLUMNS = ("doc_id", "start", "edges", "source_id", "source_start")
_IS_FIRST_OCCURRENCE = "doc_id = source_id AND start = source_start"
_SPAN_FIELDS = {
    "start": pa.int32(),
    "length": pa.int32(),
    "source_id": pa.int64(),
    "source_start": pa.int32(),
}
_RESULT_SCHEMA = (
    "doc_id bigint, text binary, n_words bigint, n_removed bigint, "
    "spans array<struct<start: int, length: int, source_id: bigint, source_start: int>>"
)


def _with_first_occurrence(occurrences: DataFrame) -> DataFrame:
    """Add the position of the first occurrence of each (``minimizer``, ``path``) pair."""
    keyed = occurrences.selectExpr(
        "* EXCEPT (minimizer, path)", "struct(minimizer, path) AS key"
    )
    first_occurrences = keyed.groupBy("key").agg(
        *named_columns(first="min(struct(doc_id, start))", times="count(*)")
    )
    first_occurrences = first_occurrences.selectExpr(
        "key", "times", "first.doc_id AS source_id", "first.start AS source_start"
    )
    repeated_keys = store(first_occurrences.filter("times > 1"), "sources")
    return attach(keyed, repeated_keys, "key", "left", counted="times").selectExpr(
        "* EXCEPT (key, times, source_id, source_start)",
        "coalesce(source_id, doc_id) AS source_id",
        "coalesce(source_start, start) AS source_start",
    )


def _find_repeated_paths(texts: DataFrame, k: int, minimizer_words: int) -> DataFrame:
    """Return runs of ``edges`` consecutive edges, covering each edge that occurred earlier once."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split_into_segments(batch, k, minimizer_words)
            for batch in slice_batches(batches)
        )

    def explode_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (list_edges(batch, k) for batch in slice_batches(batches))

    schema = (
        "doc_id bigint, start int, edges int, minimizer bigint, path bigint, lag int"
    )
    all_segments = store(texts.mapInArrow(extract_segments, schema), "stretches")
    cycles = all_segments.filter("lag > 0").selectExpr(
        *_REPEAT_COLUMNS[:3], "doc_id", "start - lag"
    )
    segments = all_segments.filter("lag = 0").drop("lag")

    repeated_minimizers = (
        segments.groupBy("minimizer")
        .agg(*named_columns(times="count(*)"))
        .filter("times > 1")
    )
    candidates = attach(
        segments, store(repeated_minimizers, "minimizers"), "minimizer", counted="times"
    )
    candidates = store(candidates.drop("times"), "repeated")
    minimizer_stats = candidates.groupBy("minimizer").agg(
        *named_columns(stretches="count(*)", branches="min(path) != max(path)")
    )
    with_stats = attach(
        candidates, store(minimizer_stats, "shapes"), "minimizer", counted="stretches"
    )
    paths = store(
        _with_first_occurrence(with_stats.selectExpr("*", "minimizer AS junction")),
        "paths",
    )

    branching_segments = (
        paths.filter(f"branches AND {_IS_FIRST_OCCURRENCE}")
        .groupBy("doc_id")
        .agg(
            *named_columns(
                stretches="collect_set(struct(start, edges, junction AS minimizer))"
            )
        )
    )
    schema = "doc_id bigint, start int, minimizer bigint, path bigint"
    edges = store(
        join_annotations(texts, branching_segments).mapInArrow(explode_edges, schema),
        "edges",
    )
    edges = _with_first_occurrence(edges.selectExpr("*", "1 AS edges"))
    duplicates = (
        paths.select(*_REPEAT_COLUMNS)
        .union(edges.select(*_REPEAT_COLUMNS))
        .filter(f"NOT ({_IS_FIRST_OCCURRENCE})")
    )
    return duplicates.union(cycles)


def _merge_paths_into_spans(paths: DataFrame, k: int) -> DataFrame:
    """Merge contiguous paths into spans of ``length`` words."""
    window_spec = "PARTITION BY doc_id, source_id, shift ORDER BY start"
    return (
        paths.repartition("doc_id")
        .distinct()
        .selectExpr("*", "source_start - start AS shift")
        .selectExpr("*", f"start + edges - sum(edges) OVER ({window_spec}) AS gaps")
        .groupBy("doc_id", "source_id", "shift", "gaps")
        .agg(*named_columns(start="min(start)", length=f"int(sum(edges)) + {k - 1}"))
        .selectExpr(
            "doc_id", "start", "length", "source_id", "start + shift AS source_start"
        )
    )


def _span_digest(words: Words, row: int, start: int, length: int) -> bytes | None:
    """Return the SHA-256 of a span's words, or None if it extends past the end of the text."""
    if start + length > words.counts[row]:
        return None
    return hashlib.sha256(words.between(words.first[row] + start, length)).digest()


def _with_source_digests(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``digest`` of the words at each span's source position."""

    def hash_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, sources = Words(batch["text"]), batch["sources"].flatten()
            row_indices = batch["sources"].value_parent_indices().to_pylist()
            digests = [
                _span_digest(words, row, source["source_start"], source["length"])
                for row, source in zip(row_indices, sources.to_pylist())
            ]
            yield pa.record_batch(
                {"source": sources, "digest": pa.array(digests, pa.binary())}
            )

    keyed = spans.selectExpr(
        "doc_id", "start", "struct(length, source_id, source_start) AS source"
    )
    sources_by_doc = (
        keyed.select("source")
        .distinct()
        .groupBy(*named_columns(doc_id="source.source_id"))
        .agg(*named_columns(sources="collect_list(source)"))
    )
    schema = "source struct<length: int, source_id: bigint, source_start: int>, digest binary"
    digests = store(
        join_annotations(texts, sources_by_doc).mapInArrow(hash_sources, schema),
        "digests",
    )
    return attach(keyed, digests.filter("digest IS NOT NULL"), "source")


def _remove_spans(words: Words, row: int, spans: list[dict]) -> tuple[bytes, int]:
    """Return a row's text with the spans removed, and the number of words removed."""
    byte_start = words.bounds[row]
    byte_end = words.bounds[row + 1] - 1
    fragments, num_removed, previous_stop = [], 0, 0
    for span in spans:
        start = max(span["start"], previous_stop)
        stop = span["start"] + span["length"]
        if start < stop:
            fragments.append(
                words.data[byte_start : words.starts[words.first[row] + start]]
            )
            byte_start = (
                words.starts[words.first[row] + stop]
                if stop < words.counts[row]
                else byte_end
            )
            num_removed = num_removed + stop - start
            previous_stop = stop
    return b"".join([*fragments, words.data[byte_start:byte_end]]), num_removed


def _remove_verified_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        verified_spans = [
            [
                span
                for span in spans or ()
                if _span_digest(words, row, span["start"], span["length"])
                == span["digest"]
            ]
            for row, spans in enumerate(batch["spans"].to_pylist())
        ]
        texts, removed_counts = zip(
            *(
                _remove_spans(words, row, spans)
                for row, spans in enumerate(verified_spans)
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.binary()),
                "n_words": words.counts,
                "n_removed": np.array(removed_counts, np.int64),
                "spans": pa.array(verified_spans, pa.list_(pa.struct(_SPAN_FIELDS))),
            }
        )


def remove_repeated_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    minimizer_words: int = MINIMIZER_WORDS,
) -> DataFrame:
    """Remove passages that already occurred earlier in the corpus.

    Returns, per input row, ``doc_id``, the remaining ``text``, the original word count ``n_words``,
    ``n_removed`` and ``spans``.

    A word is removed if it is in a window of ``window_words`` consecutive words that also starts
    earlier, either in a document with a smaller id or in the same document. Words are compared
    without normalization, and windows are evaluated on the original input. A removed word's
    trailing whitespace is removed too; all other formatting is preserved. Each span gives its
    ``start`` and ``length`` in words and the ``source_id`` and ``source_start`` of an earlier
    occurrence; spans may overlap.

    Null text is treated as empty, and text shorter than a window is unchanged. Rows with a null id
    are dropped, duplicate rows each get the document's result, and empty input gives empty output.
    ``minimizer_words`` affects performance, but not which words are removed.
    """
    if min(window_words, minimizer_words) < 1:
        raise ValueError("windows and minimizers must have at least one word")
    texts = select_texts(docs)
    paths = _find_repeated_paths(
        texts, window_words, min(minimizer_words, window_words)
    )
    spans = store(_merge_paths_into_spans(paths, window_words), "spans")
    candidate_spans = (
        _with_source_digests(spans, texts)
        .groupBy("doc_id")
        .agg(
            *named_columns(
                spans="array_sort(collect_set(struct(start, source.*, digest)))"
            )
        )
    )
    deduplicated = join_annotations(texts, candidate_spans, "left").mapInArrow(
        _remove_verified_spans, _RESULT_SCHEMA
    )
    return deduplicated.withColumn("text", deduplicated["text"].cast("string"))
