"""Distributed isolation forest training and scoring.

Split thresholds are sampled uniformly between a node's min and max, so rescaling a feature shifts
the thresholds with the values and leaves scores unchanged. Trees are therefore trained on unscaled
features, which avoids extra scaling passes; ``watchpost.model.storage`` standardizes them on save.

All randomness is derived from the seed and the row values. The same input produces the same
forest regardless of row order or partitioning, and task retries are deterministic.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from watchpost.functions.sql import columns, literal, named_columns
from watchpost.model import trees
from watchpost.model.features import EMPLOYEE_KEY, FEATURES, clean_feature_values
from watchpost.model.trees import Forest, to_matrix, grow
from watchpost.operators.parallelism import estimate_task_count
from watchpost.policy import DEFAULT_FOREST, ForestSettings
from watchpost.sources.schemas import DOUBLE, INT, select_fields, schema

# Pickle by value so executors need only NumPy and PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(trees)

NODES_SCHEMA = schema(
    tree=INT, node=INT, depth=INT, node_size=INT, feature=INT, threshold=DOUBLE
)
RAW_SCORE_BOUNDS = (-1.0, 0.0)

TREES_PER_TASK = 25
PROFILES_PER_TASK = 50_000

_RAW_SCORE = "-power(2, -relative_path)"


def _sampling_hash_threshold(sample_size: int, population: str) -> str:
    """Return a SQL upper bound on a tree's ``sample_size`` smallest sampling hashes.

    The probability that the bound is too low is below 1e-30.
    """
    expected_rows = sample_size + 12 * math.sqrt(sample_size) + 60
    fraction = f"{literal(expected_rows)} / greatest({population}, 1)"
    return (
        f"coalesce(try_cast(({fraction} - 0.5D) * power(2, 64) AS BIGINT), {2**63 - 1})"
    )


def _build_forests_in_blocks(
    profiles: DataFrame,
    key: Sequence[str],
    group_cols: Sequence[str],
    population: str,
    features: Sequence[str],
    settings: ForestSettings,
) -> DataFrame:
    """Train one forest per group and return the nodes.

    ``population`` is a SQL expression for the size of a row's group.

    Each profile gets one sampling hash per tree, ``xxhash64(seed, tree, key)``, stored in ``lots``.
    Each tree samples the profiles with its smallest hashes, and each task trains a block of trees.
    Profiles whose hashes exceed the threshold for every tree in the block are filtered out before
    the shuffle, so task size does not grow with the population. The task verifies that every tree
    still has its full sample.

    Small groups replicate every profile to every block, so grouped forests use many trees per
    block. A single forest uses one block per tree, which keeps the hashing loop small enough for
    the JVM to compile.
    """
    tree_count = settings.trees
    sample_size = settings.sample_size
    seed = settings.seed
    num_tasks = math.ceil(tree_count / TREES_PER_TASK)
    num_blocks = num_tasks if group_cols else tree_count
    hash_exprs = ", ".join(
        f"xxhash64({literal(seed)}, block + {offset}, {', '.join(key)})"
        for offset in range(0, tree_count, num_blocks)
    )

    def fit_block(block: pa.Table) -> pa.Table:
        tree_ids = range(block["block"][0].as_py(), tree_count, num_blocks)
        size = min(sample_size, block["population"][0].as_py())
        hashes = (
            block["lots"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block), -1)
            .T
        )
        hashes = hashes[: len(tree_ids)]
        if ((hashes <= block["highest_lot"][0].as_py()).sum(axis=1) < size).any():
            raise RuntimeError("there are fewer profiles than were counted")
        points = to_matrix(block.select(features).columns)
        nodes = grow(points[hashes.argsort(axis=1)[:, :size]], tree_ids, seed)
        for name in group_cols:
            nodes = nodes.append_column(name, pa.repeat(block[name][0], len(nodes)))
        return nodes

    sampling_exprs = {
        "lots": f"array({hash_exprs})",
        "population": population,
        "highest_lot": _sampling_hash_threshold(sample_size, population),
    }
    candidates = (
        profiles.selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS block")
        .select(
            *group_cols,
            "block",
            *named_columns(**sampling_exprs, **clean_feature_values(features)),
        )
        .filter("array_min(lots) <= highest_lot")
    )
    if group_cols:
        candidates = candidates.repartition(
            estimate_task_count(profiles), *group_cols, "block"
        )
    else:
        candidates = candidates.repartitionById(num_tasks, col("block") % num_tasks)
    node_schema = schema(NODES_SCHEMA, select_fields(profiles.schema, *group_cols))
    return candidates.groupBy(*group_cols, "block").applyInArrow(fit_block, node_schema)


def fit_isolation_forest(
    profiles: DataFrame,
    profile_count: int,
    key: Sequence[str] = EMPLOYEE_KEY,
    features: Sequence[str] = FEATURES,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit one forest on all ``profile_count`` profiles, unique by ``key``, and return its nodes."""
    return _build_forests_in_blocks(
        profiles, key, (), literal(profile_count), features, settings
    )


def collect_forest(nodes: DataFrame) -> Forest:
    """Collect a forest for broadcasting. It has fewer than ``2 * trees * sample_size`` nodes."""
    return Forest(nodes.toArrow())


def isolation_scores(
    profiles: DataFrame, forest: Forest, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a ``raw_score`` column, ranging from -1 (most anomalous) to 0, without a shuffle."""
    broadcast_nodes = profiles.sparkSession.sparkContext.broadcast(forest.nodes)

    @arrow_udf(DOUBLE)
    def relative_path(*feature_arrays: pa.Array) -> pa.Array:
        return pa.array(
            Forest(broadcast_nodes.value).relative_path(to_matrix(feature_arrays))
        )

    feature_cols = map(expr, clean_feature_values(features).values())
    with_paths = profiles.withColumn("relative_path", relative_path(*feature_cols))
    return with_paths.selectExpr(
        "* EXCEPT (relative_path)", f"{_RAW_SCORE} AS raw_score"
    )


def group_isolation_scores(
    profiles: DataFrame,
    group_col: str,
    key: Sequence[str] = EMPLOYEE_KEY,
    features: Sequence[str] = FEATURES,
    settings: ForestSettings = DEFAULT_FOREST,
    profiles_per_task: int = PROFILES_PER_TASK,
) -> DataFrame:
    """Compute each profile's ``raw_score`` using a forest fitted only on its group.

    ``peer_count`` must contain the size of the profile's group. The number of groups is unbounded,
    so forests are cogrouped with the profiles instead of broadcast. Large groups are scored in
    chunks, with the forest replicated to each chunk.
    """
    peer_cols = (group_col, "peer_count")
    output_cols = (*key, *peer_cols)
    num_chunks_expr = f"ceil(peer_count / {literal(profiles_per_task)})"
    num_tasks = estimate_task_count(profiles)

    def score_chunk(members: pa.Table, nodes: pa.Table) -> pa.Table:
        paths = Forest(nodes).relative_path(to_matrix(members.select(features).columns))
        return members.select(output_cols).append_column(
            "relative_path", pa.array(paths)
        )

    nodes = _build_forests_in_blocks(
        profiles, key, peer_cols, "peer_count", features, settings
    )
    replicated_nodes = nodes.withColumns(
        columns(chunk=f"explode(sequence(0, {num_chunks_expr} - 1))")
    )
    chunk_expr = f"pmod(xxhash64({', '.join(key)}), {num_chunks_expr})"
    members = profiles.select(
        *output_cols, *named_columns(**clean_feature_values(features), chunk=chunk_expr)
    )
    members, replicated_nodes = (
        df.repartition(num_tasks, group_col, "chunk").groupBy(group_col, "chunk")
        for df in (members, replicated_nodes)
    )
    return (
        members.cogroup(replicated_nodes)
        .applyInArrow(
            score_chunk,
            schema(select_fields(profiles.schema, *output_cols), relative_path=DOUBLE),
        )
        .selectExpr(*output_cols, f"{_RAW_SCORE} AS raw_score")
    )


def explain_scores(
    profiles: DataFrame,
    forest: Forest,
    key: Sequence[str] = EMPLOYEE_KEY,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return one row per profile and feature, with its contribution to the mean path length.

    ``contribution`` is an exact Shapley value; negative values are more anomalous. A profile's
    contributions sum to ``mean_path - base_path``.
    """
    broadcast_nodes = profiles.sparkSession.sparkContext.broadcast(forest.nodes)

    @arrow_udf("struct<mean_path: double, contributions: array<double>>")
    def explain(*feature_arrays: pa.Array) -> pa.Array:
        local_forest = Forest(broadcast_nodes.value)
        points = to_matrix(feature_arrays)
        paths = local_forest.mean_path(points)
        contributions = local_forest.contributions(points)
        field_arrays = [
            pa.array(paths),
            pa.array(list(contributions), pa.list_(pa.float64())),
        ]
        return pa.StructArray.from_arrays(field_arrays, ["mean_path", "contributions"])

    feature_structs = ", ".join(
        f"struct({literal(name)} AS feature, {name} AS feature_value, "
        f"explained.contributions[{index}] AS contribution)"
        for index, name in enumerate(features)
    )
    return (
        profiles.select(*key, *named_columns(**clean_feature_values(features)))
        .repartition(estimate_task_count(profiles), *key)
        .withColumn("explained", explain(*features))
        .selectExpr(
            *key,
            f"inline(array({feature_structs}))",
            f"{literal(forest.base_path)} AS base_path",
            "explained.mean_path",
        )
    )
