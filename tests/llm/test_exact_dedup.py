from hashlib import sha256

from tests.llm.corpus import (
    documents,
    sort_rows_with_id,
    lower,
    build_rows_with_edge_cases,
)
from tests.support import column_values, get_physical_plan, to_tuples
from watchpost.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_heavy_hitters,
)

TEXTS = [["Hot", "hOT", f"rare {index // 9}"][index % 3] for index in range(150)]
ROWS = build_rows_with_edge_cases(
    [*TEXTS, "hot ", "É", "é", "İK", "İk", "long " * 200_000, "LONG " * 200_000]
)


def brute_force_dedup(rows):
    for doc_id, text in sort_rows_with_id(rows):
        group_ids = [
            other_id
            for other_id, other_text in sort_rows_with_id(rows)
            if lower(other_text) == lower(text)
        ]
        digest = sha256(lower(text).encode()).hexdigest()
        yield doc_id, max(group_ids), len(group_ids), doc_id == max(group_ids), digest


def test_groups_match_brute_force_for_frequent_and_rare_texts(no_broadcast):
    groups_df = exact_duplicate_groups(documents(no_broadcast, ROWS), counters=5)
    assert sorted(to_tuples(groups_df)) == list(brute_force_dedup(ROWS))
    plan = get_physical_plan(groups_df)
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_find_heavy_hitters_excludes_false_positives(spark):
    digests_df = spark.range(0, 900, 1, 7).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id DIV 4)) AS text_sha256"
    )
    assert to_tuples(find_heavy_hitters(digests_df, 900, counters=10)) == [
        ("hot", 897, 300)
    ]


def test_drop_exact_duplicates_preserves_columns(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs, counters=5)
    assert deduped_df.columns == docs.columns
    assert sorted(column_values(deduped_df, "doc_id")) == [
        row[0] for row in brute_force_dedup(ROWS) if row[3]
    ]
