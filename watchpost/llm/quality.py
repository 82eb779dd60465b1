"""Select documents that resemble a trusted target set using importance resampling (DSIR).

Based on Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance
Resampling" (2023). Two bag-of-n-grams models are fitted on hashed features, one to the target texts
and one to the full raw corpus. A document's importance weight is its likelihood ratio under the two
models. Adding Gumbel noise to the log weights and keeping the top ``k`` samples ``k`` documents
without replacement.

The features are unigrams and bigrams of both words and word *shapes*. Shapes capture all-caps text,
markup and repeated words in any language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

from watchpost.functions.sql import literal, named_columns
from watchpost.llm.documents import select_texts, exclude_documents
from watchpost.llm.steps import add_cumulative_position, store, store_with_metrics
from watchpost.llm.words import Words, chain, splitmix64, slice_batches

MAX_EXAMPLES = 100_000

# Maps bytes to shape classes: "a" for lowercase and non-ASCII, "A" for uppercase, "0" for digits.
_CHAR_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for the n-gram models and for sampling.

    Both models have ``2 ** bucket_bits`` buckets, each with a pseudocount of ``smoothing``. To
    avoid length bias, a document's log weight is normalized to a passage of ``passage_words``
    words, after adding ``neutral_words`` words that favour neither model.

    ``keep`` is the number of documents to sample. It defaults to the number whose log weight per
    word is at least ``min_log_ratio``, so a clean corpus is kept in full and a noisy one is
    filtered heavily.
    """

    keep: int | None = None
    min_log_ratio: float = -0.75
    bucket_bits: int = 16
    smoothing: float = 10.0
    passage_words: int = 128
    neutral_words: int = 8
    seed: int = 0


DEFAULT_RESAMPLING = ResamplingConfig()


def _hash_features(words: Words, bucket_bits: int) -> list[np.ndarray]:
    """Return one array per feature type, with the hash bucket of the n-gram ending at each word."""
    hashes = words.hashes()
    doc_starts = words.first[words.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[doc_starts] = 0
        return shifted

    first_char_shapes = _CHAR_SHAPE_TABLE[words.octets[words.starts]]
    last_char_shapes = _CHAR_SHAPE_TABLE[words.octets[words.ends - 1]]
    shapes = first_char_shapes << 9 | last_char_shapes << 1 | (hashes == lag(hashes))
    ngrams = (hashes, chain(lag(hashes), hashes), shapes, chain(lag(shapes), shapes))
    return [(splitmix64(ngram) >> 64 - bucket_bits).view(np.int64) for ngram in ngrams]


def count_features(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count feature occurrences per hash bucket, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for batch in slice_batches(batches):
            for buckets in _hash_features(Words(batch["text"]), bucket_bits):
                counts += np.bincount(buckets, minlength=len(counts))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "times": counts[counts > 0]}
        )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_partition, "bucket bigint, times bigint")
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(*named_columns(times="sum(times)"))
        .toArrow()
    )
    counts = np.zeros(1 << bucket_bits, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["times"].to_numpy()
    return counts


def compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    Counts are first scaled to the smaller total so that smoothing affects both models equally.
    """
    min_total = min(target_counts.sum(), raw_counts.sum())
    if not min_total:
        return np.zeros(len(raw_counts))
    target_counts, raw_counts = (
        counts * (min_total / counts.sum()) + smoothing
        for counts in (target_counts, raw_counts)
    )
    return np.log(target_counts / raw_counts)


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, config: ResamplingConfig
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``log_weight`` (null if it has no words)."""
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            word_scores = sum(
                broadcast_ratios.value[buckets]
                for buckets in _hash_features(words, config.bucket_bits)
            )
            doc_scores = np.bincount(
                np.repeat(np.arange(len(batch)), words.counts), word_scores, len(batch)
            )
            smoothed_lengths = np.maximum(words.counts + config.neutral_words, 1)
            log_weights = pa.array(
                doc_scores * config.passage_words / smoothed_lengths,
                mask=words.counts == 0,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "log_weight": log_weights,
                }
            )

    return select_texts(docs).mapInArrow(
        score_batches, "doc_id bigint, n_words bigint, log_weight double"
    )


def sample_target_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Return documents labelled with a ``quality`` of 1, for use as the target in ``resample``.

    If there are more than ``max_examples``, a seeded sample of that size is taken. The selected ids
    are broadcast.
    """
    positive_ids = labels.filter("int(quality) = 1").select("doc_id").distinct()
    sampled_ids = positive_ids.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )
    return select_texts(docs).join(broadcast(sampled_ids), "doc_id", "left_semi")


def resample(
    docs: DataFrame,
    target_docs: DataFrame,
    config: ResamplingConfig = DEFAULT_RESAMPLING,
) -> DataFrame:
    """Score documents against ``target_docs`` and sample them by importance weight.

    Returns ``doc_id``, ``n_words``, ``log_weight``, ``gumbel_key`` and a ``kept`` flag for each row.

    Text that is null or has no words gets a null weight and is never kept. If the target has no
    words, all weights are equal and by default all documents with words are kept. Ties on the key
    are broken by id. Rows with a null id are dropped. Duplicate rows all count towards the raw
    model but are sampled as one document, and empty input gives an empty result.
    """
    counts = (
        count_features(texts, config.bucket_bits) for texts in (target_docs, docs)
    )
    weights = compute_importance_weights(
        docs, compute_log_ratios(*counts, config.smoothing), config
    )
    random_bits = f"shiftrightunsigned(xxhash64({literal(config.seed)}, doc_id), 12)"
    with_keys = (
        weights.groupBy(*weights.columns)
        .agg(*named_columns(copies="count(*)"))
        .selectExpr(
            "*",
            f"log_weight - ln(-ln(({random_bits} + 0.5D) / pow(2, 52))) AS gumbel_key",
        )
        .selectExpr("*", "coalesce(-gumbel_key, double('inf')) AS turn")
    )
    min_log_weight = literal(config.min_log_ratio * config.passage_words)
    with_keys, metrics = store_with_metrics(
        with_keys, "weights", plausible=f"count_if(log_weight >= {min_log_weight})"
    )
    sample_size = metrics["plausible"] if config.keep is None else config.keep
    is_kept = f"position < {literal(sample_size)} AND log_weight IS NOT NULL"
    return (
        add_cumulative_position(with_keys, ["turn", "doc_id"], "1")
        .selectExpr("*", "explode(sequence(1, copies))")
        .select(*weights.columns, "gumbel_key", *named_columns(kept=is_kept))
    )


def drop_low_quality(
    docs: DataFrame,
    target_docs: DataFrame,
    config: ResamplingConfig = DEFAULT_RESAMPLING,
) -> DataFrame:
    """Return the documents kept by ``resample``, preserving all input columns."""
    return exclude_documents(
        docs, store(resample(docs, target_docs, config).filter("NOT kept"), "rejected")
    )
