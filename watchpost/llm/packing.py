"""Pack documents into training sequences, placing related documents next to each other.

Each document is tokenized once and assigned a Hilbert curve key. Only the keys and lengths are
range-sorted. The cumulative sum of the lengths gives each document's position in a single token
stream, which is then split into sequences. Every sequence except the last is full.
"""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from watchpost.functions.sql import named_columns
from watchpost.llm.documents import select_texts
from watchpost.llm.hilbert import HilbertProjection
from watchpost.llm.steps import hint_shuffle_hash, add_cumulative_position, store
from watchpost.llm.tokenizing import BatchTokenizer
from watchpost.llm.words import concat_ranges, slice_batches

SEQUENCE_TOKENS = 2048
CURVE_DIMENSIONS = 4

# Bytes of text per tokenization batch. The cost of encoding words is amortized across a batch.
_BATCH_BYTES = 40 << 20
_PIECES_SCHEMA = (
    "doc_id bigint, copy int, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    with open(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8"
    ) as file:
        return file.read()


def _tokenize(
    docs: DataFrame, tokenizer_json: str, eos_id: int, dimensions: int, seed: int
) -> DataFrame:
    """Return each row's ``curve_key``, ``doc_tokens`` and token ``ids`` (16-bit if they fit)."""
    # Broadcast the tokenizer so each worker loads it once for all its tasks. Every reload would
    # leak the tokenizer's word cache in the worker's memory.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_str(tokenizer_json)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, _BATCH_BYTES):
            encoder = encoder or BatchTokenizer(broadcast_tokenizer.value)
            projection = HilbertProjection(encoder.vocabulary, dimensions, seed)
            id_dtype = "<u2" if max(encoder.vocabulary - 1, eos_id) < 1 << 16 else "<u4"
            chunks = list(slice_batches([batch]))
            for chunk, (ids, counts) in zip(
                chunks, encoder.encode([chunk["text"] for chunk in chunks])
            ):
                ids_with_eos = np.insert(
                    ids.astype(id_dtype), np.cumsum(counts), eos_id
                )
                bounds = pairwise([0, *np.cumsum(counts + 1)])
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "curve_key": projection.keys(ids, counts),
                        "doc_tokens": counts.astype(np.int64) + 1,
                        "ids": pa.array(
                            [ids_with_eos[start:end].tobytes() for start, end in bounds]
                        ),
                    }
                )

    texts = select_texts(docs).selectExpr("doc_id", "make_valid_utf8(text) AS text")
    schema = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(tokenize_batches, schema)


def _split_at_sequence_boundaries(positioned_docs: DataFrame, size: int) -> DataFrame:
    """Split documents into pieces at the boundaries between sequences of ``size`` tokens."""

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column="ids"):
            positions = batch["position"].to_numpy()
            token_counts = batch["doc_tokens"].to_numpy()
            piece_counts = (
                (positions + token_counts - 1) // size - positions // size + 1
            )
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            sequence_ids = concat_ranges(positions // size, piece_counts)
            piece_starts = np.maximum(sequence_ids * size, positions[row_indices])
            lengths = (
                np.minimum(
                    (sequence_ids + 1) * size, (positions + token_counts)[row_indices]
                )
                - piece_starts
            )
            id_bytes = b"".join(batch["ids"].to_pylist())
            ids = np.frombuffer(
                id_bytes, f"<u{len(id_bytes) // token_counts.sum()}"
            ).astype("<u4")
            bounds = pairwise([0, *np.cumsum(lengths)])
            yield pa.record_batch(
                {
                    name: batch[name].take(row_indices)
                    for name in ("doc_id", "copy", "doc_tokens")
                }
                | {
                    "start": piece_starts - positions[row_indices],
                    "length": lengths,
                    "sequence_id": sequence_ids,
                    "offset": piece_starts % size,
                    "ids": pa.array(
                        [ids[start:end].tobytes() for start, end in bounds]
                    ),
                }
            )

    return positioned_docs.mapInArrow(split_documents, _PIECES_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    eos_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    dimensions: int = CURVE_DIMENSIONS,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece of a document in a sequence.

    Each document is encoded with ``tokenizer_json`` and terminated with ``eos_id``, which is
    counted in ``doc_tokens``. A piece holds ``length`` tokens beginning at ``start`` in the
    document, and is placed at ``offset`` in sequence ``sequence_id``. Its ``ids`` are little-endian
    unsigned 32-bit integers.

    Null or empty text yields only the EOS token. Rows with a null id are dropped, and empty input
    gives no pieces. Rows are not deduplicated, because a mix repeats documents intentionally. Rows
    that share an id are numbered in ``copy``, and each copy number is packed in a separate pass
    along the curve to keep copies of a document apart. Ties on the curve key are broken by id.
    """
    if sequence_tokens < 1 or eos_id < 0 or not 1 <= dimensions <= 16:
        raise ValueError(
            "need a positive length, an unsigned end id and 1 to 16 dimensions"
        )
    tokens = _tokenize(docs, tokenizer_json, eos_id, dimensions, seed)
    tokens = store(
        tokens.selectExpr("*", "monotonically_increasing_id() AS row_id"), "tokens"
    )
    copy_index = "row_number() OVER (PARTITION BY doc_id ORDER BY curve_key, doc_tokens, row_id) - 1"
    lengths = tokens.drop("ids").select("*", *named_columns(copy=copy_index))
    layout = add_cumulative_position(
        lengths, ["copy", "curve_key", "doc_id"], "doc_tokens"
    )
    layout = store(layout.select("row_id", "copy", "position"), "layout")
    return _split_at_sequence_boundaries(
        tokens.join(hint_shuffle_hash(layout), "row_id"), sequence_tokens
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``.

    Each row has the token ``ids``, the unpadded length ``n_tokens`` and ``documents``, which lists
    each piece's ``offset`` and ``doc_id`` for building attention masks. A sequence is padded to
    ``sequence_tokens`` unless its length is a power of two.
    """
    pad_length = f"if(bit_count(n_tokens) = 1, 0, {sequence_tokens} - n_tokens)"
    pad_bytes = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', int({pad_length})))"
    )
    sorted_pieces = "array_sort(collect_list(struct(offset, doc_id, ids)))"
    return (
        pieces.groupBy("sequence_id")
        .agg(*named_columns(pieces=sorted_pieces, n_tokens="sum(length)"))
        .select(
            "sequence_id",
            *named_columns(
                ids=f"aggregate(pieces.ids, X'', (ids, more) -> ids || more) || {pad_bytes}",
                n_tokens="n_tokens",
                documents="transform(pieces, piece -> struct(piece.offset, piece.doc_id))",
            ),
        )
    )
