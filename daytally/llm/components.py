"""Find the connected components of arbitrarily large graphs by iterative contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, greatest, least

from daytally.frames import materialize_to_storage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component `label` of each `node` in the edge list (`a`, `b`).

    Each iteration labels every node with the minimum ID among itself and its neighbours, then merges
    nodes with the same label. IDs should be hashes: their order is independent of the graph, so even
    a long chain shrinks geometrically. Neighbours are aggregated to a minimum rather than collected,
    so nodes can have any degree. Each iteration is materialized to truncate the lineage.
    """
    label_history = []
    while not (
        edges := materialize_to_storage(_deduplicate_edges(edges), "links")
    ).isEmpty():
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "a")
        labels = materialize_to_storage(
            endpoints.groupBy("node").agg(F.min("a").alias("label")), "labels"
        )
        label_history.append(labels)
        edges = _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
    labels = label_history.pop() if label_history else edges.toDF("node", "label")
    for prev_labels in reversed(label_history):
        labels = _relabel_nodes(prev_labels, "label", labels)
    return labels


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge new edges into `roots` by task-local union-find; return each node's minimum-ID root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter("a != b").distinct()


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(node_col, "new_name"), node_col, "left")
    return joined.withColumn(node_col, coalesce("new_name", node_col)).select(
        *df.columns
    )
