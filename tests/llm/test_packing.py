import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows_with_id,
    requires_tokenizer,
    build_rows_with_edge_cases,
)
from tests.support import collect_records
from watchpost.llm import packing
from watchpost.llm.hilbert import hilbert_keys
from watchpost.llm.packing import assemble_sequences, pack_documents, read_tokenizer
from watchpost.llm.tokenizing import BatchTokenizer

pytestmark = requires_tokenizer

FRAGMENTS = [
    "it",
    "'s",
    "'",
    "The",
    "ΟΔΟΣ",
    "İ",
    "e",
    "́",
    "12",
    "~",
    ".",
    ",",
    "!",
    "#",
    "*",
]
FRAGMENTS += [
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "😀",
    "字",
    "<|endoftext|>",
    "\0",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_tokenizer_matches_reference_tokenizer(name):
    tokenizer_json = read_tokenizer(name)
    rng = random.Random(8)
    tokenizer = BatchTokenizer(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(500)]
    edge_cases = [text or "" for text in EDGE_CASE_TEXTS]
    for batches in (
        [random_texts, [""], edge_cases],
        [[text.replace("~", "") for text in random_texts]],
        [[""]],
    ):
        encoded = tokenizer.encode([pa.array(texts) for texts in batches])
        for texts, (ids, counts) in zip(batches, encoded, strict=True):
            expected = [
                reference_tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ]
            assert [
                token_ids.tolist()
                for token_ids in np.split(ids, np.cumsum(counts)[:-1])
            ] == expected


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_pieces_reconstruct_documents_and_fill_sequences(no_broadcast):
    tokenizer_json = read_tokenizer("word_bpe_49k.json")
    rng = random.Random(9)
    topics = [
        "cat dog bird fish cow",
        "red blue green pink gold",
        "one two three four five",
    ]
    texts = [" ".join(rng.choices(topics[i % 3].split(), k=200)) for i in range(60)]
    rows = build_rows_with_edge_cases([*texts, "a " * 63, "long, " * 9000])
    packed_df = pack_documents(
        documents(no_broadcast, rows), tokenizer_json, 1, sequence_tokens=64
    )
    pieces = sorted(
        collect_records(packed_df),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )

    reconstructed, position = {}, 0
    for piece in pieces:
        ids = reconstructed.setdefault(
            (piece["doc_id"], piece["copy"], piece["doc_tokens"]), []
        )
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 64)
        assert (
            piece["start"] == len(ids) and 0 < piece["length"] <= 64 - piece["offset"]
        )
        ids += np.frombuffer(piece["ids"], "<u4").tolist()
        position += piece["length"]
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        (
            doc_id,
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
        )
        for doc_id, text in sort_rows_with_id(rows)
    ]
    assert sorted((key[0], ids) for key, ids in reconstructed.items()) == expected
    assert all(key[2] == len(ids) for key, ids in reconstructed.items())

    topic_by_doc = {rows[i][0]: i % 3 for i in range(60)}
    topic_order = [
        topic_by_doc[doc_id]
        for doc_id, copy, _ in reconstructed
        if doc_id in topic_by_doc and not copy
    ]
    assert np.count_nonzero(np.diff(topic_order)) <= 10

    sequences = collect_records(
        assemble_sequences(packed_df, pad_id=7, sequence_tokens=64).sort("sequence_id")
    )
    padding = 0 if (position % 64).bit_count() <= 1 else -position % 64
    expected_bytes = b"".join(piece["ids"] for piece in pieces) + b"\7\0\0\0" * padding
    assert b"".join(sequence["ids"] for sequence in sequences) == expected_bytes


def test_alphabetic_words_are_encoded_once_regardless_of_case(monkeypatch):
    tokenizer = BatchTokenizer(read_tokenizer("word_bpe_49k.json"))
    calls = []
    original_encode = tokenizer._together

    def spy_encode(words, *args):
        calls.append(words)
        return original_encode(words, *args)

    monkeypatch.setattr(tokenizer, "_together", spy_encode)
    list(tokenizer.encode([pa.array(["The cat THE Cat it's the end"])]))
    assert calls == [["the", "cat", "end"], ["it's"]]


def test_worker_reuses_tokenizer_across_tasks(spark, monkeypatch):
    reuse_count = spark.sparkContext.accumulator(0)

    def spy_batch_tokenizer(tokenizer):
        reuse_count.add(int(hasattr(tokenizer, "was_used")))
        tokenizer.was_used = True
        return BatchTokenizer(tokenizer)

    monkeypatch.setattr(packing, "BatchTokenizer", spy_batch_tokenizer)
    docs = spark.range(60, numPartitions=60).selectExpr(
        "id AS doc_id", "'a few words' AS text"
    )
    pack_documents(docs, read_tokenizer("word_bpe_49k.json"), 1)
    assert reuse_count.value >= 30
