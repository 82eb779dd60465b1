"""Additional isolation forest analyses and supervised learning from closed investigations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchpost.model import incidents
from watchpost.model.anomaly import AnomalyFit, peer_anomaly_scores
from watchpost.model.storage import load_model, save_model
from watchpost.operators.findings import join_roles
from watchpost.operators.prepare import collapse_repeats, derive_risk_factors
from watchpost.plans import scoring
from watchpost.queries.inputs import Inputs
from watchpost.sources.scratch import new_scratch_path

HOLDOUT_START_DATE = date(2024, 12, 1)


def approx_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the most anomalous 8% of accounts using an approximate score threshold."""
    return AnomalyFit(Inputs(spark, data_dir).profiles).approximate_flags()


def monthly_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly risk on a scale that is comparable across months."""
    return scoring.compute_monthly_risk_history(Inputs(spark, data_dir).logs)


def saved_model_scoring(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save the monthly model on the log, then reload it to score the feed by month."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "model")
    save_model(scoring.fit_monthly_model(data.logs), folder)
    new_logs = derive_risk_factors(collapse_repeats(data.feed), data.catalog)
    return scoring.score_new_months(new_logs, load_model(spark, folder))


def role_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's anomaly score using a separate isolation forest per role."""
    data = Inputs(spark, data_dir)
    return peer_anomaly_scores(join_roles(data.profiles, data.employees), "role")


def anomaly_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on confirmed incidents when flagging 1% to 20% of accounts."""
    data = Inputs(spark, data_dir)
    return incidents.evaluate_anomaly_thresholds(AnomalyFit(data.profiles), data.cases)


def incident_classifier(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    test_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train, evaluate and save the incident classifier, and return per-account probabilities."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "classifier")
    classifier = incidents.train_incident_classifier(
        data.profiles, data.cases, test_from
    )
    classifier.save(folder)
    return classifier.predictions


def anomaly_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions to each flagged account's anomaly score."""
    return AnomalyFit(Inputs(spark, data_dir).profiles).explanations()
