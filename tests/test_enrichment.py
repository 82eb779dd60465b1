"""Tests for joining events to a scores table that exceeds the planner's broadcast threshold."""

from tests.support import assert_same_rows, create_df, get_physical_plan
from watchpost.operators import risk
from watchpost.sources.schemas import EMPLOYEE_SCORES, LONG, STRING, schema

SCORES_SCHEMA = schema(schema(employee_id=STRING, total_events=LONG), EMPLOYEE_SCORES)


def test_events_are_shuffled_only_when_scores_are_too_large_to_broadcast(
    all_large, monkeypatch
):
    employee_id_expr = "if(id % 50 > 0, 'E' || id % 50, NULL) AS employee_id"
    events_df = all_large.range(500).selectExpr("id AS log_id", employee_id_expr)
    score_rows = [
        {"employee_id": f"E{i}", "total_events": 10, "final_risk_score": i / 2}
        for i in range(40)
    ]
    scores_df = create_df(all_large, SCORES_SCHEMA, score_rows)
    broadcast_join_df = risk.enrich_events(events_df, scores_df)
    assert "hashpartitioning" not in get_physical_plan(broadcast_join_df)

    monkeypatch.setattr(risk, "broadcast_room", lambda spark: 1000)
    shuffle_join_df = risk.enrich_events(events_df, scores_df)
    assert "hashpartitioning" in get_physical_plan(shuffle_join_df)
    assert_same_rows(broadcast_join_df, shuffle_join_df)
