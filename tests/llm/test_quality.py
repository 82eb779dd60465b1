import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    sort_rows_with_id,
    prose,
    build_rows_with_edge_cases,
    split_words,
)
from tests.support import column_values, collect_records, to_tuples
from watchpost.llm.quality import ResamplingConfig, resample, sample_target_documents
from watchpost.llm.queries import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_predicts_held_out_labels(spark, sample_data, scale):
    docs, labels = (
        read_table(spark, sample_data / scale, name) for name in ("documents", "labels")
    )
    predictions_df = resample(
        docs, sample_target_documents(docs, labels.filter("doc_id % 2 = 0"))
    )
    held_out = to_tuples(
        predictions_df.join(labels.filter("doc_id % 2 = 1"), "doc_id"),
        "quality",
        "kept",
    )
    assert np.mean([kept for quality, kept in held_out if quality == 1]) >= 0.99
    assert np.mean([kept for quality, kept in held_out if quality == 0]) <= 0.05


def test_resample_selects_top_k_by_log_weight_plus_gumbel_noise(no_broadcast):
    rows = build_rows_with_edge_cases(
        [" ".join(prose(20, seed)) for seed in range(2000)] + ["long " * 200_000]
    )
    docs = documents(no_broadcast, rows)
    results = collect_records(
        resample(docs, docs.filter("doc_id < 900"), ResamplingConfig(keep=500))
    )
    expected_word_counts = [
        (doc_id, len(split_words(text))) for doc_id, text in sort_rows_with_id(rows)
    ]
    assert (
        sorted((row["doc_id"], row["n_words"]) for row in results)
        == expected_word_counts
    )
    assert all(
        row["log_weight"] is None and not row["kept"]
        for row in results
        if not row["n_words"]
    )
    candidates = {row["doc_id"]: row for row in results if row["n_words"]}.values()
    ranked = sorted(candidates, key=lambda row: -row["gumbel_key"])
    assert [row["kept"] for row in ranked] == [
        rank < 500 for rank in range(len(ranked))
    ]
    noise = [row["gumbel_key"] - row["log_weight"] for row in ranked]
    assert (np.mean(noise), np.std(noise)) == pytest.approx((0.577, 1.283), abs=0.1)


def test_empty_target_keeps_all_documents_with_words(spark):
    docs = documents(spark, [(1, "plain words"), (2, "!!! ###"), (3, " ")])
    assert sorted(to_tuples(resample(docs, docs.limit(0)), "doc_id", "kept")) == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_target_is_bounded_sample_of_high_quality_documents(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(30)])
    labels = spark.range(40).selectExpr(
        "id DIV 2 AS doc_id", "nullif(id DIV 2 % 3, 2) AS quality"
    )
    sampled_ids = column_values(
        sample_target_documents(docs, labels, max_examples=4), "doc_id"
    )
    assert len(set(sampled_ids)) == len(sampled_ids) == 4 and all(
        doc_id % 3 == 1 for doc_id in sampled_ids
    )
