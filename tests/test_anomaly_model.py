import math
from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    column_values,
    database,
    create_df,
    collect_records,
    to_tuples,
)
from watchpost.model import forest as forest_module
from watchpost.model.anomaly import AnomalyFit, peer_anomaly_scores
from watchpost.model.features import (
    FEATURES,
    compute_feature_stats,
    standardize_features,
)
from watchpost.model.forest import fit_isolation_forest, group_isolation_scores
from watchpost.model.storage import load_model, save_forest, save_model
from watchpost.model.trees import grow
from watchpost.policy import ForestSettings
from watchpost.queries import models, scoring
from watchpost.sources.schemas import DOUBLE, STRING, schema

PROFILE_SCHEMA = schema(
    employee_id=STRING, role=STRING, **dict.fromkeys(FEATURES, DOUBLE)
)
SMALL_FOREST = ForestSettings(trees=30)


def make_profiles(count, role="clerk", seed=0):
    """Generate random profiles with one constant feature. The first three are outliers."""
    values = np.random.default_rng(seed).normal(10, 1, size=(count, len(FEATURES)))
    values[:3] *= 5
    values[:, 4] = 0.1
    return [
        {"employee_id": f"{role}-{i}", "role": role, **dict(zip(FEATURES, row))}
        for i, row in enumerate(values)
    ]


def expected_path_length(size):
    if size <= 2:
        return size - 1
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def assert_scaled_and_flagged(rows):
    raw = np.array([row["raw_score"] for row in rows])
    scaled = np.round(100 * (1 - (raw - raw.min()) / (raw.max() - raw.min() + 1e-9)), 2)
    assert [row["anomaly_score"] for row in rows] == pytest.approx(scaled)
    assert [row["is_anomaly"] for row in rows] == list(raw < np.percentile(raw, 8))


@pytest.fixture(scope="module")
def profiles(spark):
    return create_df(spark, PROFILE_SCHEMA, make_profiles(150))


@pytest.fixture(scope="module")
def fit(profiles):
    return AnomalyFit(profiles)


def test_outliers_rank_first_and_eight_percent_are_flagged(fit):
    rows = collect_records(fit.scores.orderBy("raw_score"))
    assert {row["employee_id"] for row in rows[:3]} == {"clerk-0", "clerk-1", "clerk-2"}
    assert sum(row["is_anomaly"] for row in rows) == 12
    assert_scaled_and_flagged(rows)


def test_scores_are_independent_of_row_order_and_partitioning(spark, profiles, fit):
    shuffled_df = create_df(
        spark, PROFILE_SCHEMA, make_profiles(150)[::-1]
    ).repartition(5)
    assert sorted(to_tuples(AnomalyFit(shuffled_df).scores)) == sorted(
        to_tuples(fit.scores)
    )
    assert compute_feature_stats(shuffled_df) == compute_feature_stats(profiles)


@pytest.mark.parametrize("count", [1, 5])
def test_identical_profiles_score_100_and_are_not_flagged(spark, count):
    identical_df = create_df(
        spark, PROFILE_SCHEMA, ({"employee_id": str(i)} for i in range(count))
    )
    scores = to_tuples(
        AnomalyFit(identical_df).scores, "raw_score", "anomaly_score", "is_anomaly"
    )
    assert scores == [(pytest.approx(-0.5), 100.0, False)] * count


def test_constant_feature_standardizes_to_zero(profiles):
    standardized = standardize_features(
        profiles, compute_feature_stats(profiles)
    ).toArrow()
    assert set(column_values(standardized, FEATURES[4])) == {0.0}
    values = column_values(standardized, FEATURES[0])
    assert (np.mean(values), np.std(values)) == pytest.approx((0, 1), abs=1e-12)


def test_trees_sample_uniformly_from_large_population(spark):
    population_df = spark.range(300_000).selectExpr(
        "string(id) AS employee_id", "id AS x"
    )
    nodes = collect_records(
        fit_isolation_forest(population_df, 300_000, features=["x"])
    )
    roots = {node["tree"]: node for node in nodes if node["node"] == 1}
    assert sorted(roots) == list(range(200))
    assert {root["node_size"] for root in roots.values()} == {256}
    # With uniform sampling, the fraction of rows in the left child is about threshold / 300,000.
    errors = [
        node["node_size"] / 256 - roots[node["tree"]]["threshold"] / 300_000
        for node in nodes
        if node["node"] == 2
    ]
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.035


def test_each_tree_samples_rows_with_its_smallest_hashes(spark):
    population_df = spark.range(100_000).selectExpr(
        "string(id) AS employee_id", "double(id) AS x"
    )
    hashes_df = population_df.selectExpr(
        *(f"xxhash64(42, {tree}, employee_id)" for tree in range(30))
    )
    samples = np.array(
        [np.argsort(hashes)[:256] for hashes in hashes_df.toArrow().columns], float
    )
    expected = grow(samples[:, :, None], range(30), seed=42)
    for profiles in (population_df, population_df.repartition(7)):
        nodes = fit_isolation_forest(
            profiles, 100_000, features=["x"], settings=SMALL_FOREST
        )
        assert sorted(to_tuples(nodes)) == sorted(to_tuples(expected))


def test_extreme_finite_features_are_not_clipped(spark):
    values = [-1.5e308, 0.0, 1e308, 1.5e308]
    extremes_df = create_df(
        spark, PROFILE_SCHEMA, ({FEATURES[0]: value} for value in values)
    )
    standardized = standardize_features(extremes_df, compute_feature_stats(extremes_df))
    scaled = np.array(values) / 1e308
    assert column_values(standardized, FEATURES[0]) == pytest.approx(
        (scaled - scaled.mean()) / scaled.std()
    )


def test_saved_model_preserves_precision_with_huge_download_size(spark, tmp_path):
    rows = make_profiles(150)
    rows[7]["total_download_mb"] = 1e18
    fit = AnomalyFit(create_df(spark, PROFILE_SCHEMA, rows), settings=SMALL_FOREST)
    save_model(fit, str(tmp_path))
    rescored_df = load_model(spark, str(tmp_path)).score(fit.profiles)
    assert sorted(to_tuples(rescored_df)) == sorted(to_tuples(fit.scores))


def test_saved_nodes_reproduce_scores_from_standardized_features(spark, awkward_dir):
    saved_nodes = collect_records(scoring.isolation_forest_model(spark, awkward_dir))
    nodes = {(node["tree"], node["node"]): node for node in saved_nodes}
    raw_scores = dict(
        to_tuples(
            scoring.anomaly_scores(spark, awkward_dir), "employee_id", "raw_score"
        )
    )

    def compute_path_length(tree, profile):
        node = nodes[tree, 1]
        while node["feature"] is not None:
            node = nodes[
                tree, 2 * node["node"] + (profile[node["feature"]] > node["threshold"])
            ]
        assert node["threshold"] is None
        return node["depth"] + expected_path_length(node["node_size"])

    for profile in collect_records(scoring.standardized_features(spark, awkward_dir)):
        mean_path = np.mean([compute_path_length(tree, profile) for tree in range(200)])
        expected = -(2 ** (-mean_path / expected_path_length(len(raw_scores))))
        assert raw_scores[profile["employee_id"]] == pytest.approx(expected)


def test_loaded_model_matches_fit_and_clips_out_of_range_scores(
    spark, profiles, fit, tmp_path
):
    save_model(fit, str(tmp_path))
    model = load_model(spark, str(tmp_path))
    assert_same_rows(model.score(profiles), fit.scores)
    extremes_df = create_df(
        spark,
        PROFILE_SCHEMA,
        [dict.fromkeys(FEATURES, 1e6), dict.fromkeys(FEATURES, 10.0)],
    )
    assert to_tuples(model.score(extremes_df), "anomaly_score", "is_anomaly") == [
        (100, True),
        (0, False),
    ]


def test_load_model_rejects_new_forest_with_stale_scale(spark, fit, tmp_path):
    save_model(fit, str(tmp_path))
    save_forest(fit, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="complete model"):
        load_model(spark, str(tmp_path))


def test_approximate_flags_use_cutoff_near_exact_percentile(fit):
    rows = collect_records(fit.approximate_flags())
    (cutoff,) = {row["cutoff"] for row in rows}
    assert all(row["is_anomaly"] == (row["raw_score"] < cutoff) for row in rows)
    assert sum(row["is_anomaly"] for row in rows) in (11, 12)


def test_feature_contributions_sum_to_path_length_deviation(fit):
    flagged = {
        row["employee_id"]: row
        for row in collect_records(fit.scores.filter("is_anomaly"))
    }
    explanations = defaultdict(list)
    for row in collect_records(fit.explanations()):
        explanations[row["employee_id"]].append(row)
    assert explanations.keys() == flagged.keys()
    for employee_id, rows in explanations.items():
        profile, mean_path = flagged[employee_id], rows[0]["mean_path"]
        assert {row["feature"]: row["feature_value"] for row in rows} == {
            name: profile[name] for name in FEATURES
        }
        assert -(2 ** (-mean_path / expected_path_length(150))) == pytest.approx(
            profile["raw_score"]
        )
        total = sum(row["contribution"] for row in rows)
        assert total == pytest.approx(mean_path - rows[0]["base_path"])


def test_each_role_is_scored_independently(spark):
    roles = {
        "clerk": make_profiles(60),
        "lead": make_profiles(26, "lead", 1),
        "": make_profiles(1, "", 2),
    }
    all_profiles = [row for rows in roles.values() for row in rows] + [
        {"employee_id": "no role"}
    ]
    scores = collect_records(
        peer_anomaly_scores(
            create_df(spark, PROFILE_SCHEMA, all_profiles), "role", SMALL_FOREST
        )
    )
    assert len(scores) == 87
    for role, members in roles.items():
        rows = [row for row in scores if row["role"] == role]
        expected_df = AnomalyFit(
            create_df(spark, PROFILE_SCHEMA, members), settings=SMALL_FOREST
        ).raw_scores
        assert {row["peer_count"] for row in rows} == {len(members)}
        assert {row["employee_id"]: row["raw_score"] for row in rows} == dict(
            to_tuples(expected_df, "employee_id", "raw_score")
        )
        assert_scaled_and_flagged(rows)


def test_splitting_large_role_across_tasks_preserves_scores(profiles):
    with_peer_count_df = profiles.selectExpr("*", "150L AS peer_count")
    unsplit_df = group_isolation_scores(
        with_peer_count_df, "role", settings=SMALL_FOREST
    )
    split_df = group_isolation_scores(
        with_peer_count_df, "role", settings=SMALL_FOREST, profiles_per_task=2
    )
    assert sorted(to_tuples(split_df)) == sorted(to_tuples(unsplit_df))


def test_role_scores_cover_employees_with_role_and_events(spark, awkward_dir):
    expected = database(awkward_dir).sql(
        """SELECT employee_id, role, count(*) OVER (PARTITION BY role) AS peer_count
        FROM employees SEMI JOIN access_logs USING (employee_id) WHERE role IS NOT NULL"""
    )
    scores_df = models.role_anomaly_scores(spark, awkward_dir)
    assert_same_rows(scores_df.select(*expected.columns), expected.to_arrow_table())


def query_monthly_counts(data_dir, events_relation):
    return (
        database(data_dir)
        .sql(
            f"""SELECT employee_id, strftime(timestamp, '%Y-%m') AS month, count(*) AS total_events
            FROM {events_relation} WHERE employee_id IS NOT NULL GROUP BY ALL"""
        )
        .to_arrow_table()
    )


def test_monthly_history_uses_global_scale_and_tracks_change_per_employee(
    spark, awkward_dir
):
    history_df = models.monthly_risk_history(spark, awkward_dir).orderBy(
        "employee_id", "month"
    )
    expected = query_monthly_counts(awkward_dir, "access_logs")
    assert_same_rows(history_df.select(*expected.column_names), expected)
    rows = collect_records(history_df)
    prev_scores = {}
    assert_scaled_and_flagged(rows)
    for row in rows:
        score = row["final_risk_score"]
        prev_score = prev_scores.get(row["employee_id"])
        weighted_score = 0.6 * row["avg_rule_score"] + 0.4 * row["anomaly_score"]
        assert score == pytest.approx(weighted_score, abs=0.00501)
        assert row["score_change"] == (
            None if prev_score is None else round(score - prev_score, 2)
        )
        prev_scores[row["employee_id"]] = score


def test_saved_model_scores_each_month_of_feed(spark, awkward_dir):
    scored = models.saved_model_scoring(spark, awkward_dir).toArrow()
    expected = query_monthly_counts(awkward_dir, "(SELECT DISTINCT * FROM access_feed)")
    assert_same_rows(scored.select(expected.column_names), expected)
    assert all(0 <= score <= 100 for score in column_values(scored, "anomaly_score"))


@pytest.mark.parametrize(
    "query",
    [
        scoring.isolation_forest_model,
        models.approx_anomaly_flags,
        models.saved_model_scoring,
        models.role_anomaly_scores,
        models.incident_classifier,
        models.anomaly_explanations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_save_model_builds_each_tree_once(spark, profiles, tmp_path, monkeypatch):
    trees_built = spark.sparkContext.accumulator(0)

    def grow_spy(samples, tree_ids, seed):
        trees_built.add(len(tree_ids))
        return grow(samples, tree_ids, seed)

    monkeypatch.setattr(forest_module, "grow", grow_spy)
    save_model(AnomalyFit(profiles, settings=SMALL_FOREST), str(tmp_path))
    assert trees_built.value == SMALL_FOREST.trees
