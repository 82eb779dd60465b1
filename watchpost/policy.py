"""Configurable parameters for event scoring, the anomaly model and employee risk levels."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

# Default points assigned to an event for each risk factor.
SENSITIVITY_POINTS = {
    "Highly Confidential": 30,
    "Confidential": 20,
    "Internal": 10,
    "Public": 2,
}
ACTION_POINTS = {
    "DELETE": 25,
    "SHARE": 20,
    "COPY": 18,
    "DOWNLOAD": 15,
    "PRINT": 12,
    "EDIT": 8,
    "VIEW": 3,
}
LOCATION_POINTS = {
    "Foreign_IP": 35,
    "Proxy": 28,
    "Unknown": 22,
    "Home": 8,
    "VPN": 5,
    "Office": 0,
}
FLAG_POINTS = {"is_after_hours": 20, "is_weekend": 15, "access_failed": 10}
# Points by size threshold in MB (exclusive). Only the highest threshold exceeded applies.
SIZE_POINTS = {100: 25, 50: 15, 10: 8}

# Minimum blended score for each risk level.
LEVEL_THRESHOLDS = {"Critical": 70, "High": 50, "Medium": 30}
LOWEST_LEVEL = "Low"

_POINTS_FIELD_BY_FACTOR = {
    "sensitivity_level": "sensitivity_points",
    "action": "action_points",
    "location": "location_points",
    "flag": "flag_points",
}


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters. ``contamination`` is the fraction of profiles to flag."""

    trees: int = 200
    sample_size: int = 256
    seed: int = 42
    contamination: float = 0.08

    def __post_init__(self) -> None:
        if self.trees < 1 or self.sample_size < 1 or self.seed < 0:
            raise ValueError(
                "trees and sample_size must be positive, and seed not negative"
            )
        # Cap the model size because the forest is copied to every executor.
        if self.trees * self.sample_size > 2_000_000:
            raise ValueError("trees * sample_size must not exceed 2,000,000")
        if not 0 <= self.contamination <= 1:
            raise ValueError("contamination must lie between 0 and 1")


@dataclass(frozen=True)
class RiskPolicy:
    """Settings for scoring events and blending rule and anomaly scores into employee risk."""

    sensitivity_points: Mapping[str, int] = field(
        default_factory=SENSITIVITY_POINTS.copy
    )
    action_points: Mapping[str, int] = field(default_factory=ACTION_POINTS.copy)
    location_points: Mapping[str, int] = field(default_factory=LOCATION_POINTS.copy)
    flag_points: Mapping[str, int] = field(default_factory=FLAG_POINTS.copy)
    size_points: Mapping[float, int] = field(default_factory=SIZE_POINTS.copy)
    score_cap: int = 100
    rule_weight: float = 0.6
    anomaly_weight: float = 0.4
    level_floors: Mapping[str, float] = field(default_factory=LEVEL_THRESHOLDS.copy)
    forest: ForestSettings = ForestSettings()

    def with_points(self, factor: str, value: str, points: int) -> Self:
        """Return a copy with the points for one factor value added or overridden."""
        if factor not in _POINTS_FIELD_BY_FACTOR:
            raise ValueError(
                f"unknown factor {factor!r}; choose from {list(_POINTS_FIELD_BY_FACTOR)}"
            )
        field_name = _POINTS_FIELD_BY_FACTOR[factor]
        return replace(
            self, **{field_name: {**getattr(self, field_name), value: points}}
        )


DEFAULT_POLICY = RiskPolicy()
DEFAULT_FOREST = DEFAULT_POLICY.forest
