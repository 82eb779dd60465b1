"""Anomaly threshold evaluation and incident classification, using closed cases as labels."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from watchpost.functions.sql import case_when, literal, named_columns
from watchpost.model.anomaly import AnomalyFit
from watchpost.model.features import FEATURES, clean_feature_values
from watchpost.sources.publishing import publishing
from watchpost.sources.schemas import DOUBLE, LONG, schema
from watchpost.sources.scratch import materialize
from watchpost.sources.tables import create_local_df, write_table

logger = logging.getLogger(__name__)

_EVALUATION_SCHEMA = schema(train_employees=LONG, test_employees=LONG, test_auc=DOUBLE)


def build_incident_labels(cases: DataFrame) -> DataFrame:
    """Label each employee with a closed case by whether any of their cases was confirmed.

    ``first_opened`` is the earliest opening date among those closed cases.
    """
    return (
        cases.filter("confirmed IS NOT NULL")
        .groupBy("employee_id")
        .agg(*named_columns(label="bool_or(confirmed)", first_opened="min(opened_on)"))
    )


def evaluate_anomaly_thresholds(
    fit: AnomalyFit, cases: DataFrame, percentages: Sequence[int] = range(1, 21)
) -> DataFrame:
    """Compute precision and recall against confirmed incidents per contamination percentage."""
    cutoffs = fit.cutoffs([percent / 100 for percent in percentages])
    min_flagged_pct = case_when(
        {
            f"raw_score < {literal(cutoff)}": percent
            for percent, cutoff in sorted(zip(percentages, cutoffs, strict=True))
        }
    )
    bucket_counts = (
        fit.raw_scores.join(build_incident_labels(cases), "employee_id", "left")
        .groupBy("label", *named_columns(flagged_from=min_flagged_pct))
        .count()
    )
    # A zero-count placeholder ensures one row per percentage even when there are no profiles.
    placeholder_df = create_local_df(
        cases.sparkSession, [(None, None, 0)], bucket_counts.schema
    )
    contamination_expr = (
        f"explode(array({', '.join(map(literal, percentages))})) AS contamination_pct"
    )

    def count_employees(condition: str) -> str:
        return f"sum(if({condition}, count, 0))"

    return (
        bucket_counts.unionByName(placeholder_df)
        .selectExpr("*", contamination_expr)
        .groupBy("contamination_pct")
        .agg(
            *named_columns(
                positives=count_employees("label"),
                negatives=count_employees("NOT label"),
                flagged=count_employees("flagged_from <= contamination_pct"),
                true_positives=count_employees(
                    "flagged_from <= contamination_pct AND label"
                ),
                false_positives=count_employees(
                    "flagged_from <= contamination_pct AND NOT label"
                ),
            )
        )
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
            "try_divide(true_positives, positives) AS recall_rate",
        )
    )


@dataclass(frozen=True)
class IncidentClassifier:
    """A fitted classifier with each profile's predicted ``probability`` and test set metrics."""

    model: PipelineModel
    predictions: DataFrame
    train_employees: int
    test_employees: int
    test_auc: float | None

    def save(self, output_dir: str) -> None:
        """Publish ``model`` (loadable with ``PipelineModel.load``) and the ``evaluation`` table."""
        spark = self.predictions.sparkSession
        metrics = [(self.train_employees, self.test_employees, self.test_auc)]
        with publishing(spark, output_dir) as run_dir:
            self.model.save(f"{run_dir}/model")
            write_table(
                create_local_df(spark, metrics, _EVALUATION_SCHEMA),
                f"{run_dir}/evaluation",
            )


def _build_logistic_pipeline(regularization: float) -> Pipeline:
    """Build a logistic regression pipeline, applying ``asinh`` so outliers do not dominate."""
    asinh_exprs = {
        f"damped_{name}": f"asinh({expr})"
        for name, expr in clean_feature_values().items()
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in asinh_exprs.items())
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(asinh_exprs), outputCol="features"),
            GeneralizedLinearRegression(
                family="binomial",
                labelCol="outcome",
                predictionCol="probability",
                regParam=regularization,
            ),
        ]
    )


def _build_constant_model(probability: float) -> PipelineModel:
    statement = f"SELECT *, {literal(probability)} AS probability FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def train_incident_classifier(
    profiles: DataFrame,
    cases: DataFrame,
    test_start_date: date,
    regularization: float = 0.1,
) -> IncidentClassifier:
    """Train a classifier to predict confirmed incidents, and score every profile.

    Employees whose first closed case opened on or after ``test_start_date`` form the test set. If
    the training set does not contain both classes, every profile gets its positive rate.
    """
    subset_expr = case_when(
        {
            f"first_opened < {literal(test_start_date)}": "train",
            "label IS NOT NULL": "test",
        },
        "unlabelled",
    )
    examples = profiles.join(
        build_incident_labels(cases), "employee_id", "left"
    ).selectExpr(
        "employee_id",
        "label",
        f"{subset_expr} AS subset",
        "double(label) AS outcome",
        *FEATURES,
    )
    examples = materialize(examples, "examples")
    train_counts, test_counts = (
        examples.agg(
            *named_columns(
                **{
                    subset: f"struct(count_if(subset = '{subset}') AS size, "
                    f"count_if(subset = '{subset}' AND label) AS confirmed)"
                    for subset in ("train", "test")
                }
            )
        )
    ).first()

    if 0 < train_counts.confirmed < train_counts.size:
        model = _build_logistic_pipeline(regularization).fit(
            examples.filter("subset = 'train'")
        )
    else:
        model = _build_constant_model(
            train_counts.confirmed / max(train_counts.size, 1)
        )
    scored = model.transform(examples)

    auc = None
    if 0 < test_counts.confirmed < test_counts.size:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="outcome", numBins=0
        )
        auc = evaluator.evaluate(scored.filter("subset = 'test'"))
    logger.info(
        "area under the ROC curve on %d held-out employees: %s", test_counts.size, auc
    )
    predictions = scored.select("employee_id", "label", "subset", "probability")
    return IncidentClassifier(
        model, predictions, train_counts.size, test_counts.size, auc
    )
