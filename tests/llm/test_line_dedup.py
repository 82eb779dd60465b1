import random

import pytest

from tests.llm.corpus import (
    documents,
    sort_rows_with_id,
    lower,
    build_rows_with_edge_cases,
)
from tests.support import get_physical_plan, to_tuples
from watchpost.llm.line_dedup import LineIndex, dedupe_lines


def brute_force_dedup(rows):
    first_doc_ids, results = {}, []
    for doc_id, text in sort_rows_with_id(rows):
        lines = (text or "").split("\n")
        keys = [lower(line).strip(" \t\n\x0b\x0c\r") for line in lines]
        drop_mask = [
            len(key) >= 10 and first_doc_ids.setdefault(key, doc_id) != doc_id
            for key in keys
        ]
        deduped_text = "\n".join(
            line for line, dropped in zip(lines, drop_mask) if not dropped
        )
        results.append(
            (
                doc_id,
                deduped_text,
                len(lines),
                [i for i, dropped in enumerate(drop_mask) if dropped],
            )
        )
    return results


def test_duplicate_lines_are_kept_only_in_first_document(no_broadcast):
    rng = random.Random(4)
    line_pool = [
        "",
        "123456789",
        "1234567890",
        " 1234567890\r",
        "😀" * 9,
        "😀" * 10,
        "1234567890\xa0",
    ]
    line_pool += [
        "All Rights Reserved",
        "\x0ball rights reserved\t",
        "ÄRGER IM BÜRO",
        "ärger im büro",
    ]
    line_pool += [f"line number {i}" for i in range(40)]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(1, 9))) for _ in range(60)
    ]
    rows = build_rows_with_edge_cases(
        [*texts, "\n".join(rng.choices(line_pool, k=50_000))]
    )
    assert sorted(
        to_tuples(dedupe_lines(documents(no_broadcast, rows)))
    ) == brute_force_dedup(rows)


def test_line_index_compacts_resumes_and_replays_idempotently(
    no_broadcast, tmp_path, monkeypatch
):
    plans, original_write = [], LineIndex._write

    def spy_write(index, df, path):
        plans.append(get_physical_plan(df))
        original_write(index, df, path)

    def process_batch(batch_id):
        text = f"a line for everybody\nborn in batch {batch_id}\nborn in batch {batch_id // 2}"
        index = LineIndex(no_broadcast, str(tmp_path), buckets=2, fanout=2)
        deduped_df = index.drop_seen_lines(
            batch_id, documents(no_broadcast, [(100 - batch_id, text)])
        )
        return deduped_df.first().text, [run.level for run in index.runs]

    monkeypatch.setattr(LineIndex, "_write", spy_write)
    first_batch_text = "a line for everybody\nborn in batch 0\nborn in batch 0"
    assert [process_batch(batch_id) for batch_id in range(5)] == [
        (first_batch_text, [0]),
        ("born in batch 1", [0, 0]),
        ("born in batch 2", [1, 0]),
        ("born in batch 3", [1, 0, 0]),
        ("born in batch 4", [2, 0]),
    ]
    assert "SortMergeJoin LeftAnti" in plans[-1] and "Bucketed: true" in plans[-1]
    assert "Exchange" not in plans[-1]
    assert process_batch(0) == (first_batch_text, [2, 0])
    with pytest.raises(ValueError):
        process_batch(6)
