"""Save and load fitted anomaly models as plain tables.

A model is published as ``nodes`` (the trees), ``scaling`` (each feature's mean and standard
deviation) and ``scale`` (the raw score range and cutoff). Each node's ``threshold`` is standardized
for readability. Standardizing loses precision, so scoring uses ``raw_threshold`` instead.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from watchpost.functions.sql import columns, map_lookup
from watchpost.model.anomaly import AnomalyFit, AnomalyModel, ScoreScale
from watchpost.model.features import (
    FEATURES,
    FeatureStats,
    compute_feature_stats,
    z_score,
)
from watchpost.model.forest import NODES_SCHEMA, collect_forest
from watchpost.model.trees import LEAF
from watchpost.sources.publishing import get_current_output_paths, publishing
from watchpost.sources.schemas import DOUBLE, STRING, schema
from watchpost.sources.tables import create_local_df, write_table

_SCHEMAS = {
    "nodes": schema(NODES_SCHEMA, feature=STRING, raw_threshold=DOUBLE),
    "scaling": schema(feature=STRING, mean=DOUBLE, stddev=DOUBLE),
    "scale": schema(lowest=DOUBLE, highest=DOUBLE, cutoff=DOUBLE),
}


def _node_scaling_exprs(feature_stats: Mapping[str, FeatureStats]) -> tuple[str, str]:
    """Return SQL expressions for the mean and standard deviation of a node's split feature."""
    return (
        map_lookup(
            "feature", {name: feature_stats[name].mean for name in feature_stats}
        ),
        map_lookup(
            "feature", {name: feature_stats[name].stddev for name in feature_stats}
        ),
    )


def _write_forest(fit: AnomalyFit, run_dir: str) -> DataFrame:
    spark = fit.profiles.sparkSession
    feature_stats = compute_feature_stats(fit.profiles)
    rows = [(name, *feature_stats[name]) for name in feature_stats]
    write_table(
        create_local_df(spark, rows, _SCHEMAS["scaling"]).coalesce(1),
        f"{run_dir}/scaling",
    )

    mean, stddev = _node_scaling_exprs(feature_stats)
    nodes = spark.createDataFrame(fit.forest.nodes, NODES_SCHEMA)
    nodes = nodes.withColumns(
        columns(feature=map_lookup("feature", dict(enumerate(FEATURES))))
    )
    scaled_threshold = z_score("threshold", mean, stddev)
    nodes = nodes.withColumns(
        columns(threshold=scaled_threshold, raw_threshold="threshold")
    )
    return write_table(nodes, f"{run_dir}/nodes").drop("raw_threshold")


def save_forest(fit: AnomalyFit, model_dir: str) -> DataFrame:
    """Save the trees and feature scaling for inspection, and return the saved nodes table."""
    with publishing(fit.profiles.sparkSession, model_dir) as run_dir:
        return _write_forest(fit, run_dir)


def save_model(fit: AnomalyFit, model_dir: str) -> None:
    """Save every table that ``load_model`` requires, replacing any existing model."""
    spark = fit.profiles.sparkSession
    with publishing(spark, model_dir) as run_dir:
        _write_forest(fit, run_dir)
        write_table(
            create_local_df(spark, [fit.model.scale], _SCHEMAS["scale"]),
            f"{run_dir}/scale",
        )


def load_model(spark: SparkSession, model_dir: str) -> AnomalyModel:
    """Load a saved model onto the driver. Its size is bounded by its training settings."""
    paths = get_current_output_paths(spark, model_dir)
    run_dirs = {paths.get(name, "").removesuffix(name) for name in _SCHEMAS}
    if len(run_dirs) > 1 or "" in run_dirs:
        raise FileNotFoundError(
            f"the last save to {model_dir} was not a complete model"
        )
    nodes, scale = (
        spark.read.schema(_SCHEMAS[name]).parquet(paths[name])
        for name in ("nodes", "scale")
    )
    if not nodes.filter("feature IS NOT NULL AND raw_threshold IS NULL").isEmpty():
        raise ValueError(
            f"the model in {model_dir} lacks raw thresholds; fit and save it again"
        )
    feature_index = map_lookup(
        "feature", {name: index for index, name in enumerate(FEATURES)}, LEAF
    )
    raw_nodes = nodes.withColumns(
        columns(threshold="raw_threshold", feature=feature_index)
    )
    return AnomalyModel(
        collect_forest(raw_nodes.select(*NODES_SCHEMA.names)),
        ScoreScale(*scale.first()),
    )
