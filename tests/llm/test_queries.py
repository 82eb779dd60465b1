"""End-to-end tests for the LLM queries and the corpus pipeline on directories of input tables."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import documents, requires_tokenizer, split_words
from tests.support import (
    assert_same_rows,
    column_values,
    run_cases_concurrently,
    to_tuples,
)
from watchpost.llm import queries
from watchpost.llm.queries import expected_sql
from watchpost.llm.steps import store

EXPECTED_SQL_BY_QUERY = {
    "minhash_near_dedup": expected_sql.NEAR_DUPLICATE_GROUPS,
    "substring_dedup": expected_sql.REPEATED_WINDOWS,
    "line_dedup": expected_sql.REPEATED_LINES,
    "exact_dedup": expected_sql.EXACT_DUPLICATE_GROUPS,
}
QUERIES_WITHOUT_SQL = [
    "html_extraction",
    "source_mixing",
    "embedding_near_dedup",
    "quality_classifier",
]
QUERIES_WITHOUT_SQL += [
    "secret_scan",
    pytest.param("sequence_packing", marks=requires_tokenizer),
]


def run_query(spark, name, data_dir):
    return getattr(queries, name)(spark, str(data_dir)).toArrow()


@pytest.fixture(scope="module")
def on_samples(request, spark, sample_dir):
    return run_cases_concurrently(
        request, lambda name: run_query(spark, name, sample_dir)
    )


@pytest.fixture(scope="module")
def on_nothing(request, spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-documents")
    for table in ("documents", "embeddings", "pages", "labels"):
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return run_cases_concurrently(
        request, lambda name: run_query(spark, name, data_dir)
    )


@pytest.mark.parametrize("name", EXPECTED_SQL_BY_QUERY)
def test_query_matches_reference_sql(request, on_samples, sample_dir, name):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(EXPECTED_SQL_BY_QUERY[name]).to_arrow_table()
    assert_same_rows(on_samples[request.node.nodeid].result(), expected)


@requires_tokenizer
def test_each_pipeline_stage_produces_expected_output(spark, sample_dir):
    quality_texts = sorted(
        set(column_values(queries.load_quality_target(spark, sample_dir), "text")),
        key=len,
    )
    clean_texts = [" ".join(split_words(text)) for text in quality_texts[20:60:2]]
    rows = [
        (doc_id, text, f"source {doc_id % 3}")
        for doc_id, text in enumerate(clean_texts)
    ]
    rows += [
        (100, "!! ".join(split_words(clean_texts[0].upper())), "source 0"),
        (101, f"{clean_texts[1]}\n{clean_texts[2][:200]}", None),
        (102, f"{clean_texts[3]} the", "source 1"),
        *[(103, None, None), (104, "", ""), (None, clean_texts[4], None), rows[5]],
    ]
    results, docs_df = [], documents(spark, rows)
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = store(stage(spark, docs_df, sample_dir), name)
        results.append(docs_df.toArrow())

    filtered, text_deduped, doc_deduped, mixed, packed = results
    assert sorted(column_values(filtered, "doc_id")) == sorted(
        [*range(20), 5, 101, 102]
    )
    expected_texts = dict(to_tuples(filtered, "doc_id", "text")) | {
        101: clean_texts[2][:200]
    }
    assert dict(to_tuples(text_deduped, "doc_id", "text")) == expected_texts
    assert set(column_values(doc_deduped, "doc_id")) == expected_texts.keys() - {102}
    assert set(to_tuples(mixed)) <= set(to_tuples(doc_deduped))
    corpora = (set(to_tuples(doc_deduped)), to_tuples(mixed))
    word_counts = [
        sum(len(split_words(row[1])) for row in corpus) for corpus in corpora
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.1)
    first_chunk_doc_ids = [
        doc_id for doc_id, start in to_tuples(packed, "doc_id", "start") if start == 0
    ]
    assert Counter(first_chunk_doc_ids) == Counter(column_values(mixed, "doc_id"))


@requires_tokenizer
def test_every_stage_handles_empty_input(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), sample_dir).isEmpty()
