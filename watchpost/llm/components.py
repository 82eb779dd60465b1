"""Connected components of the near-duplicate graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watchpost.functions.sql import named_columns
from watchpost.llm.steps import store_with_metrics
from watchpost.operators.joins import attach

LINKS_PER_CHUNK = 1_000_000

_FOREST_SCHEMA = "node bigint, root bigint, moved boolean"


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return nodes, nodes[parent]


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def contract_chunks(forest_df: DataFrame, links_per_chunk: int, by: str) -> DataFrame:
    """Replace each chunk of edges with one edge from each node to its component's smallest node.

    Each partition is first sorted on the endpoint column ``by`` to make chunking deterministic.
    Edges arrive in arbitrary order, and a retried task must produce the same chunks: mixing partial
    output from two different contractions can disconnect a component.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, links_per_chunk):
            nodes, roots = find_local_roots(
                chunk["node"].to_numpy(), chunk["root"].to_numpy()
            )
            moved = np.full(len(nodes), chunk["moved"].to_numpy().any())
            star_edges = pa.record_batch({"node": nodes, "root": roots, "moved": moved})
            yield star_edges.filter(nodes != roots)

    return forest_df.sortWithinPartitions(by, *forest_df.drop(by).columns).mapInArrow(
        contract_partition, _FOREST_SCHEMA
    )


def connected_components(
    edges_df: DataFrame, links_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` connected to a smaller one, with the smallest as its ``component_id``.

    ``edges_df`` has the integer columns ``a`` and ``b``. Each iteration runs two steps, based on
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). First, tasks contract
    their local edges into stars, before and after a shuffle by node, so the edges of a high-degree
    node never all land in one task. Then each edge is repointed to its root's own root (pointer
    jumping), using a join that salts the large stars.
    """
    edges_df = edges_df.selectExpr("a AS node", "b AS root", "TRUE AS moved")
    while True:
        by_node_df = contract_chunks(edges_df, links_per_chunk, "root").repartition(
            "node"
        )
        forest_df, metrics = store_with_metrics(
            contract_chunks(by_node_df, links_per_chunk, "node"),
            "forest",
            moved="bool_or(moved)",
        )
        if not metrics["moved"]:
            return forest_df.groupBy("node").agg(
                *named_columns(component_id="min(root)")
            )
        parents_df = forest_df.groupBy("node").agg(
            *named_columns(above="min(root)", other="max(root)")
        )
        joined_df = attach(
            forest_df, parents_df.selectExpr("node AS root", "above"), "root", "left"
        )
        edges_df = joined_df.selectExpr(
            "node", "coalesce(above, root) AS root", "above IS NOT NULL AS moved"
        ).union(
            parents_df.filter("other != above").selectExpr("other", "above", "TRUE")
        )
