import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    sort_rows_with_id,
    build_rows_with_edge_cases,
    split_words,
)
from tests.support import column_values, collect_records, to_tuples
from watchpost.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from watchpost.llm.mixing import (
    CorpusMix,
    MixConfig,
    weights_by_name,
    round_robin_weights,
)

RECIPE = MixConfig(round_robin_weights(5, 2, 1), budget=1.5, max_epochs=2, shards=3)


def make_rows_with_sources():
    rng = random.Random(7)
    rows = build_rows_with_edge_cases(
        ["w " * rng.randrange(1, 90) for _ in range(200)] + ["w " * 3000]
    )
    return [
        (id_, text, ["é", "a", "Z", None, "a", "", "a"][(id_ or 0) % 7])
        for id_, text in rows
    ]


@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 30)), max_size=6),
    st.integers(0, 90),
)
def test_sainte_lague_matches_sequential_allocation(parties, seats):
    votes = [vote for vote, _ in parties]
    caps = [cap for _, cap in parties]
    allocation = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            i for i, vote in enumerate(votes) if vote and allocation[i] < caps[i]
        ]:
            allocation[
                max(eligible, key=lambda i: Fraction(votes[i], 2 * allocation[i] + 1))
            ] += 1
    assert allocate_sainte_lague(votes, seats, caps) == allocation


def test_excess_above_cap_is_redistributed():
    weights = [Fraction(5), Fraction(2), Fraction(1), Fraction(0)]
    assert allocate_capped_shares(Fraction(80), weights, [20, 35, 100, 9]) == [
        20,
        35,
        25,
        0,
    ]
    assert allocate_capped_shares(Fraction(900), weights, [20, 0, 100, 9]) == [
        20,
        0,
        100,
        0,
    ]


def test_quotas_spans_and_documents_match_targets(no_broadcast):
    rows = make_rows_with_sources()
    docs = documents(no_broadcast, rows)
    mix = CorpusMix(docs, RECIPE)
    usage = {row["doc_id"]: row for row in collect_records(mix.usage())}
    doc_sizes = {
        id_: len(split_words(text)) for id_, text, _ in sort_rows_with_id(rows)
    }
    assert {id_: row["size"] for id_, row in usage.items()} == doc_sizes

    words_by_doc = Counter()
    words_by_shard = Counter()
    for doc_id, source, shard, start, length in to_tuples(mix.spans()):
        assert 0 <= start < start + length <= doc_sizes[doc_id]
        words_by_doc[doc_id] += length
        words_by_shard[source, shard] += length
    assert all(
        words_by_doc[id_] == row["taken"] <= 2 * row["size"]
        for id_, row in usage.items()
    )
    for source, shard, blocks, block_words in to_tuples(mix.quotas()):
        assert 0 <= blocks * block_words - words_by_shard[source, shard] < block_words

    mixed_df = mix.documents()
    copy_counts = Counter(column_values(mixed_df, "doc_id"))
    assert mixed_df.columns == docs.columns and max(copy_counts.values()) == 2
    rows_per_source = [
        [r for r in usage.values() if r["source"] == s]
        for s in ("", "Z", "a", "é", None)
    ]
    source_sizes = [
        sum(row["size"] for row in source_rows) for source_rows in rows_per_source
    ]
    targets = allocate_capped_shares(
        Fraction(3 * sum(source_sizes), 2),
        [5, 2, 1, 5, 2],
        [2 * n for n in source_sizes],
    )
    for source_rows, size, target in zip(rows_per_source, source_sizes, targets):
        assert {(row["source_size"], row["target"]) for row in source_rows} == {
            (size, float(target))
        }
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, rel=0.01
        )
        output_words = sum(
            copy_counts[row["doc_id"]] * row["size"] for row in source_rows
        )
        assert (
            abs(output_words - target)
            <= max(row["size"] for row in source_rows) + 0.01 * target
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, make_rows_with_sources())
    config = MixConfig(weights_by_name({"a": 1, None: 1}), budget=0.2)
    baseline = sorted(to_tuples(CorpusMix(docs, config).usage()))
    assert {row[-1] for row in baseline if row[4]} == {"a", None}
    assert sorted(to_tuples(CorpusMix(docs.repartition(5), config).usage())) == baseline
    assert (
        sorted(to_tuples(CorpusMix(docs, replace(config, seed=1)).usage())) != baseline
    )
