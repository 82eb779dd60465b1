"""Compute anomaly scores from 0 to 100 for profiles and flag the outliers."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from watchpost.functions.numeric import round_half_even
from watchpost.functions.sql import columns, literal, named_columns
from watchpost.model.features import EMPLOYEE_KEY
from watchpost.model.forest import (
    RAW_SCORE_BOUNDS,
    collect_forest,
    explain_scores,
    fit_isolation_forest,
    group_isolation_scores,
    isolation_scores,
)
from watchpost.model.trees import Forest
from watchpost.operators.joins import attach
from watchpost.operators.parallelism import repartition_small_scan
from watchpost.operators.percentiles import (
    compute_group_percentile,
    compute_percentiles,
)
from watchpost.policy import DEFAULT_FOREST, ForestSettings
from watchpost.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_if_large,
)

# Up to this many profiles, scoring in a single task is faster than shuffling.
_SMALL_PROFILE_COUNT = 10_000


class ScoreScale(NamedTuple):
    """The training set's raw score range, and the cutoff below which a profile is flagged.

    All three fields are None if the training set was empty.
    """

    lowest: float | None
    highest: float | None
    cutoff: float | None


def _anomaly_score(min_score: str, max_score: str) -> str:
    normalized = f"(raw_score - {min_score}) / ({max_score} - {min_score} + 1e-9)"
    return f"least(greatest({round_half_even(f'(1 - {normalized}) * 100')}, 0D), 100D)"


def normalize_anomaly_scores(scored_df: DataFrame, scale: ScoreScale) -> DataFrame:
    """Add ``anomaly_score``: 100 at or below the lowest raw score, 0 at or above the highest.

    The scale is relative: at least one training profile always scores 100, and all of them do if
    they are identical.
    """
    min_score, max_score = (
        f"double({literal(bound)})" for bound in (scale.lowest, scale.highest)
    )
    return scored_df.withColumns(
        columns(anomaly_score=_anomaly_score(min_score, max_score))
    )


def flag_anomalies(scored_df: DataFrame, cutoff: float | None) -> DataFrame:
    """Add ``is_anomaly``: whether the raw score is strictly below the cutoff."""
    return scored_df.withColumns(
        columns(is_anomaly=f"(raw_score < {literal(cutoff)}) IS TRUE")
    )


@dataclass(frozen=True)
class AnomalyModel:
    """A fitted forest and score scale for scoring unseen profiles."""

    forest: Forest
    scale: ScoreScale

    def score(self, profiles: DataFrame) -> DataFrame:
        """Add ``raw_score``, ``anomaly_score`` and ``is_anomaly``, scoring rows independently."""
        scored_df = normalize_anomaly_scores(
            isolation_scores(profiles, self.forest), self.scale
        )
        return flag_anomalies(scored_df, self.scale.cutoff)


class AnomalyFit:
    """Fits an isolation forest on profiles and scores them. Each step is evaluated lazily.

    The profiles are materialized up front, so the underlying events are read only once.
    """

    def __init__(
        self,
        profiles: DataFrame,
        key: Sequence[str] = EMPLOYEE_KEY,
        settings: ForestSettings = DEFAULT_FOREST,
    ) -> None:
        self.profiles, metrics = materialize_with_metrics(
            profiles, "profiles", count="count(*)"
        )
        self.profile_count = metrics["count"]
        self.key = key
        self.settings = settings

    @cached_property
    def nodes(self) -> DataFrame:
        """The tree nodes as a DataFrame, with split thresholds in the original feature units."""
        return fit_isolation_forest(
            self.profiles, self.profile_count, self.key, settings=self.settings
        )

    @cached_property
    def forest(self) -> Forest:
        return collect_forest(self.nodes)

    @cached_property
    def raw_scores(self) -> DataFrame:
        """The profiles with their ``raw_score``."""
        profiles = self.profiles
        if self.profile_count > _SMALL_PROFILE_COUNT:
            profiles = repartition_small_scan(profiles, *self.key)
        return materialize(isolation_scores(profiles, self.forest), "raw-scores")

    @cached_property
    def model(self) -> AnomalyModel:
        """The fitted model, with the score range and cutoff of the training profiles."""
        scale = ScoreScale(*self.cutoffs([0, 1, self.settings.contamination]))
        return AnomalyModel(self.forest, scale)

    @cached_property
    def scores(self) -> DataFrame:
        """The profiles with ``raw_score``, ``anomaly_score`` and ``is_anomaly``."""
        scale = self.model.scale
        return flag_anomalies(
            normalize_anomaly_scores(self.raw_scores, scale), scale.cutoff
        )

    def cutoffs(self, quantiles: Sequence[float]) -> list[float | None]:
        """Compute the exact raw score at each of the given quantiles."""
        return compute_percentiles(
            self.raw_scores,
            "raw_score",
            quantiles,
            RAW_SCORE_BOUNDS,
            self.profile_count,
        )

    def approximate_flags(self, rank_error: float = 0.0001) -> DataFrame:
        """Flag anomalies using an approximate ``cutoff``, computed in one pass at any data size."""
        accuracy = round(1 / rank_error)
        approx_cutoff = percentile_approx(
            "raw_score", float(self.settings.contamination), accuracy
        )
        cutoff = self.raw_scores.agg(approx_cutoff).first()[0]
        scored_df = self.raw_scores.select(
            *self.key, "raw_score", *named_columns(cutoff=f"double({literal(cutoff)})")
        )
        return flag_anomalies(scored_df, cutoff)

    def explanations(self) -> DataFrame:
        """Return each feature's contribution to the isolation of each flagged profile."""
        return explain_scores(self.scores.filter("is_anomaly"), self.forest, self.key)


def peer_anomaly_scores(
    profiles: DataFrame, group_col: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Compute anomaly scores with a separate forest, score range and cutoff per peer group.

    Profiles with a null group are dropped.
    """
    peer_profiles = materialize(
        profiles.filter(f"{group_col} IS NOT NULL"), "peer-profiles"
    )
    group_sizes = materialize_if_large(
        peer_profiles.groupBy(group_col).agg(*named_columns(peer_count="count(*)")),
        "peer-counts",
    )
    scored_df = group_isolation_scores(
        attach(peer_profiles, group_sizes, group_col), group_col, settings=settings
    )
    scored_df = materialize(scored_df, "peer-scores")
    group_scales = compute_group_percentile(
        scored_df, group_col, "raw_score", settings.contamination, RAW_SCORE_BOUNDS
    )
    return attach(
        scored_df, materialize(group_scales, "peer-scales"), group_col
    ).selectExpr(
        *scored_df.columns,
        f"{_anomaly_score('lowest', 'highest')} AS anomaly_score",
        "raw_score < percentile AS is_anomaly",
    )
