"""Feature selection, cleaning and standardization for the models."""

import math
import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from watchpost.functions.numeric import nan_to_null
from watchpost.functions.sql import literal, named_columns

# The behavioural features of the anomaly model.
FEATURES = (
    "total_events",
    "after_hours_pct",
    "failed_pct",
    "total_download_mb",
    "max_single_download_mb",
    "highly_conf_accesses",
    "foreign_ip_events",
    "proxy_events",
    "delete_events",
    "share_events",
    "high_sens_pct",
    "avg_rule_score",
    "max_rule_score",
)

EMPLOYEE_KEY = ("employee_id",)


class FeatureStats(NamedTuple):
    """A feature's mean and population standard deviation."""

    mean: float
    stddev: float


def clean_feature_values(features: Sequence[str] = FEATURES) -> dict[str, str]:
    """Return SQL that casts each feature to double, fills null/NaN with 0 and clamps infinities."""
    max_double = literal(sys.float_info.max)
    filled = {
        name: f"coalesce({nan_to_null(f'double({name})')}, 0D)" for name in features
    }
    return {
        name: f"least(greatest({filled[name]}, -{max_double}), {max_double})"
        for name in features
    }


def z_score(value: str, mean: str, stddev: str) -> str:
    """Return SQL for a z-score. Operands are halved, which is exact and prevents overflow."""
    return f"try_divide({value} / 2 - {mean} / 2, {stddev} / 2)"


def select_features(
    profiles: DataFrame,
    passthrough_cols: Sequence[str] = EMPLOYEE_KEY,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Select the passthrough columns, followed by the cleaned features."""
    return profiles.select(
        *passthrough_cols, *named_columns(**clean_feature_values(features))
    )


def compute_feature_stats(
    profiles: DataFrame, features: Sequence[str] = FEATURES
) -> dict[str, FeatureStats]:
    """Compute each feature's mean and standard deviation, bit-identical for any partitioning.

    The first pass finds each feature's range. The second min-max scales the values to [0, 1], so
    their sums and sums of squares fit in decimals, whose addition is order-independent.
    """
    features_df = select_features(profiles, (), features)
    half_range_exprs = {
        x: f"array(min({x}) / 2, max({x}) / 2 - min({x}) / 2)" for x in features
    }
    half_ranges = features_df.agg(*named_columns(**half_range_exprs)).first()

    def build_power_sums_expr(name: str) -> str:
        half_min, half_range = map(literal, half_ranges[name])
        scaled = f"coalesce(try_divide({name} / 2 - {half_min}, {half_range}), 0D)"
        sums = [
            f"sum(try_cast(power({scaled}, {power}) AS DECIMAL(25, 24)))"
            for power in (1, 2)
        ]
        return f"struct(count(*), {', '.join(sums)})"

    sums = features_df.agg(
        *named_columns(**{name: build_power_sums_expr(name) for name in features})
    ).first()

    def compute_stats(name: str) -> FeatureStats:
        (half_min, half_range), (count, total, sum_of_squares) = (
            half_ranges[name],
            sums[name],
        )
        if total is None:
            return FeatureStats(0.0, 0.0)
        variance = sum_of_squares / count - (total / count) ** 2
        half_mean = half_min + half_range * float(total / count)
        half_stddev = half_range * math.sqrt(max(variance, 0))
        return FeatureStats(2 * half_mean, 2 * half_stddev)

    return {name: compute_stats(name) for name in features}


def standardize_features(
    profiles: DataFrame,
    feature_stats: Mapping[str, FeatureStats],
    passthrough_cols: Sequence[str] = EMPLOYEE_KEY,
) -> DataFrame:
    """Convert each feature to a z-score. Constant features become 0."""
    values = clean_feature_values(list(feature_stats))
    standardized = {
        name: z_score(values[name], literal(mean), literal(stddev)) if stddev else "0D"
        for name, (mean, stddev) in feature_stats.items()
    }
    return profiles.select(*passthrough_cols, *named_columns(**standardized))
