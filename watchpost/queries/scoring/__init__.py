"""Scoring pipeline stages: rule scores, profiles, anomaly scores and final employee risk."""

from pyspark.sql import DataFrame, SparkSession

from watchpost.model import features
from watchpost.model.anomaly import AnomalyFit
from watchpost.model.storage import save_forest
from watchpost.operators import profiles, risk, rules
from watchpost.queries.inputs import Inputs
from watchpost.sources.scratch import materialize, new_scratch_path


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log row with its rule score from 0 to 100."""
    return Inputs(spark, data_dir).events


def rule_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each account's rule points by risk factor."""
    return rules.compute_rule_score_breakdown(Inputs(spark, data_dir).logs)


def employee_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's behavioural profile of fifteen aggregates and three ratios."""
    return profiles.employee_profiles(Inputs(spark, data_dir).events)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's 13 model features as z-scores."""
    features_df = materialize(
        features.select_features(Inputs(spark, data_dir).profiles), "features"
    )
    return features.standardize_features(
        features_df, features.compute_feature_stats(features_df)
    )


def isolation_forest_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save the isolation forest and return its nodes with standardized split thresholds."""
    data = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "model")
    return save_forest(AnomalyFit(data.profiles), folder)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's raw and scaled anomaly scores, flagging the most anomalous 8%."""
    scores = AnomalyFit(Inputs(spark, data_dir).profiles).scores
    return scores.select("employee_id", "raw_score", "anomaly_score", "is_anomaly")


def employee_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster with each employee's profile, final risk score and risk level."""
    return Inputs(spark, data_dir).risk


def access_logs_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored log rows enriched with the employee's overall scores and risk level."""
    return Inputs(spark, data_dir).scoring.enriched


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts, risk and download volume by month."""
    return risk.monthly_trend(Inputs(spark, data_dir).events)


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts, risk and download volume by department."""
    return risk.department_summary(Inputs(spark, data_dir).events)


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored roster employees per risk level."""
    return risk.risk_level_counts(Inputs(spark, data_dir).risk)


def riskiest_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten scored roster employees by final risk score."""
    return risk.riskiest_employees(Inputs(spark, data_dir).risk)
