from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    column_values,
    create_df,
    published,
    collect_records,
    to_tuples,
)
from watchpost.model.features import FEATURES
from watchpost.model.incidents import train_incident_classifier
from watchpost.queries.inputs import Inputs
from watchpost.sources.publishing import get_current_output_paths
from watchpost.sources.schemas import DOUBLE, INCIDENT_CASES, STRING, schema

PROFILE_SCHEMA = schema(employee_id=STRING, **dict.fromkeys(FEATURES, DOUBLE))
BEFORE = date(2024, 11, 30)
TEST_FROM = date(2024, 12, 1)


def compute_auc(rows, score_col):
    positive_scores = np.array([row[score_col] for row in rows if row["label"]])[
        :, None
    ]
    negative_scores = np.array([row[score_col] for row in rows if not row["label"]])
    return np.mean(
        (positive_scores > negative_scores) + 0.5 * (positive_scores == negative_scores)
    )


def create_cases_df(spark, cases):
    columns = ("employee_id", "opened_on", "confirmed")
    return create_df(
        spark, INCIDENT_CASES, (dict(zip(columns, case)) for case in cases)
    )


def test_holdout_auc_is_near_or_above_rule_baseline(spark, sample_data, tmp_path):
    data = Inputs(spark, str(sample_data / "sf0.1"))
    profiles = spark.createDataFrame(data.profiles.toArrow())
    classifier = train_incident_classifier(profiles, data.cases, TEST_FROM)
    test_rows = collect_records(
        classifier.predictions.filter("subset = 'test'").join(profiles, "employee_id")
    )
    assert classifier.test_auc == pytest.approx(compute_auc(test_rows, "probability"))
    assert classifier.test_auc >= compute_auc(test_rows, "avg_rule_score") - 0.05

    classifier.save(str(tmp_path))
    model_path = get_current_output_paths(spark, str(tmp_path))["model"]
    rescored_df = PipelineModel.load(model_path).transform(profiles)
    assert dict(to_tuples(rescored_df.select("employee_id", "probability"))) == dict(
        to_tuples(classifier.predictions, "employee_id", "probability")
    )
    assert column_values(published(spark, tmp_path, "evaluation"), "test_auc") == [
        classifier.test_auc
    ]


def test_labels_and_subsets_come_from_closed_cases(spark):
    profiles = create_df(
        spark, PROFILE_SCHEMA, ({"employee_id": employee_id} for employee_id in "abcd")
    )
    cases = [("a", BEFORE, False), ("a", TEST_FROM, True), ("b", BEFORE, None)]
    cases += [("b", TEST_FROM, False), ("c", BEFORE, None), ("unknown", BEFORE, False)]
    classifier = train_incident_classifier(
        profiles, create_cases_df(spark, cases), TEST_FROM
    )
    # With a single class in the training set, every prediction equals the base rate.
    assert sorted(to_tuples(classifier.predictions)) == [
        ("a", True, "train", 1.0),
        ("b", False, "test", 1.0),
        ("c", None, "unlabelled", 1.0),
        ("d", None, "unlabelled", 1.0),
    ]
    assert classifier.test_auc is None


@pytest.mark.parametrize("events", [(1.0, np.inf), (5.0, 5.0)])
def test_trains_on_two_examples_without_leaking_holdout_labels(spark, events):
    rows = [
        {"employee_id": employee_id, "total_events": n}
        for employee_id, n in zip("abc", (*events, 3.0))
    ]

    def train_and_predict(holdout_label):
        case_rows = [
            ("a", BEFORE, False),
            ("b", BEFORE, True),
            ("c", TEST_FROM, holdout_label),
        ]
        profiles = create_df(spark, PROFILE_SCHEMA, rows)
        cases = create_cases_df(spark, case_rows)
        return train_incident_classifier(profiles, cases, TEST_FROM).predictions.sort(
            "employee_id"
        )

    first_df = train_and_predict(True)
    second_df = train_and_predict(False)
    cleared_prob, confirmed_prob, _ = column_values(first_df, "probability")
    assert 0 < cleared_prob <= confirmed_prob < 1
    assert column_values(first_df, "probability") == pytest.approx(
        column_values(second_df, "probability")
    )
