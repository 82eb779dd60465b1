"""The access log scoring pipeline, from which all risk tables are derived."""

from functools import cached_property

from pyspark.sql import DataFrame

from watchpost.model.anomaly import AnomalyFit, AnomalyModel
from watchpost.operators import profiles, risk
from watchpost.operators.rules import score_events
from watchpost.policy import DEFAULT_POLICY, RiskPolicy

_MONTHLY_SCORE_COLUMNS = (
    "employee_id",
    "month",
    "total_events",
    "avg_rule_score",
    "raw_score",
    "anomaly_score",
    "is_anomaly",
    "final_risk_score",
    "risk_level",
)


class Scoring:
    """Applies rule scoring, profiling, anomaly detection and composite scoring to an access log.

    ``events`` holds the rule-scored log rows and needs no model. The first access to any other
    table scans the log once and fits the model. All derived tables share that fit, so they are
    consistent with each other.
    """

    def __init__(self, logs: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> None:
        self.events = score_events(logs, policy)
        self._policy = policy

    @cached_property
    def scores(self) -> DataFrame:
        """The profile and scores of every account with events."""
        fit = AnomalyFit(
            profiles.build_model_profiles(self.events), settings=self._policy.forest
        )
        return risk.compute_composite_risk(fit.scores, self._policy)

    @cached_property
    def enriched(self) -> DataFrame:
        """The events enriched with employee-level scores."""
        return risk.enrich_events(self.events, self.scores)

    def risk_table(self, employees: DataFrame) -> DataFrame:
        """Return the roster joined with all profile and score columns."""
        full_profiles = profiles.with_unique_resources(self.scores, self.events)
        return risk.build_employee_risk_table(employees, full_profiles)


def fit_monthly_model(
    logs: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> AnomalyFit:
    """Fit one anomaly model on all monthly profiles, so scores are comparable across months."""
    monthly_profiles = profiles.build_monthly_profiles(score_events(logs, policy))
    return AnomalyFit(monthly_profiles, ("employee_id", "month"), policy.forest)


def compute_monthly_risk_history(
    logs: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each account's monthly risk and the change from its previous active month."""
    scores = risk.compute_composite_risk(fit_monthly_model(logs, policy).scores, policy)
    return risk.with_score_change(scores.selectExpr(*_MONTHLY_SCORE_COLUMNS))


def score_new_months(
    logs: DataFrame, model: AnomalyModel, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Score monthly risk with a model from ``fit_monthly_model``. Accounts are scored independently."""
    monthly_profiles = profiles.build_monthly_profiles(score_events(logs, policy))
    return risk.compute_composite_risk(
        model.score(monthly_profiles), policy
    ).selectExpr(*_MONTHLY_SCORE_COLUMNS)
