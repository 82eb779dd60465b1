import random

import pytest

from tests.llm.corpus import (
    documents,
    sort_rows_with_id,
    prose,
    build_rows_with_edge_cases,
    split_words,
)
from tests.support import collect_records
from watchpost.llm.substring_dedup import remove_repeated_spans


def brute_force_dedup(rows, window_size):
    seen, deduped_words = set(), {}
    for doc_id, text in dict(sort_rows_with_id(rows)).items():
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        deduped_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return deduped_words


def make_overlapping_texts():
    rng = random.Random(3)
    passage = prose(60, 1)
    long_doc = prose(20_000, 2)
    texts = [
        prose(30, 3) + passage + passage,
        long_doc,
        long_doc[5000:9000] + long_doc[:100],
    ]
    texts += [
        prose(9, n) + passage[rng.randrange(45) :] + prose(9, -n) for n in range(10, 40)
    ]
    texts += [
        passage[:19],
        passage[:20],
        [word.upper() for word in passage],
        ["la"] * 500,
    ]
    texts += [
        ["la"] * 20,
        ["la"] * 21 + ["di"] + ["la"] * 25,
        prose(7, 4) * 30,
        prose(33, 5) * 4,
    ]
    # A two-word vocabulary produces a graph with many branches and cycles.
    texts += [prose(1500, seed, vocabulary=2) for seed in range(3)]
    return [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]


@pytest.mark.parametrize("width, minimizer", [(20, 8), (3, 1)])
def test_span_removal_matches_brute_force(spark, no_broadcast, width, minimizer):
    rows = build_rows_with_edge_cases(make_overlapping_texts())
    docs_df = documents(no_broadcast if width == 20 else spark, rows)
    actual = collect_records(remove_repeated_spans(docs_df, width, minimizer))
    expected = brute_force_dedup(rows, width)
    words_by_id = {id_: split_words(text) for id_, text in rows}
    assert sorted(row["doc_id"] for row in actual) == [
        id_ for id_, _ in sort_rows_with_id(rows)
    ]
    for row in actual:
        words = words_by_id[row["doc_id"]]
        assert split_words(row["text"]) == expected[row["doc_id"]]
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(expected[row["doc_id"]]),
        )
        assert row["n_removed"] or row["text"] == (dict(rows)[row["doc_id"]] or "")
        for start, length, source_id, source_start in map(dict.values, row["spans"]):
            assert (source_id, source_start) < (row["doc_id"], start)
            assert (
                words[start:][:length] == words_by_id[source_id][source_start:][:length]
            )
