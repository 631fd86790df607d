"""Connected components of a graph with 64-bit node ids, given as edges (``high``, ``low``) with high > low."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.operators.joins import join_group_stats
from tasador.storage import checkpoint


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to a spanning forest that links each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    (src, dst), root = np.split(endpoints, 2), np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def _add_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    return join_group_stats(
        edges,
        edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least")),
        [node_col],
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS loose"))
        .filter("loose")
        .isEmpty()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each node to the minimum node of its component, omitting the minimum node itself.

    Alternates large-star and small-star steps until convergence (Kiveris et al. 2014). The steps never increase the
    edge count, converge in a logarithmic number of iterations in practice, and never collect a component in one task.
    """
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        large_star = _add_min_neighbour(edges, "low").select(
            "high", F.coalesce("least", "low").alias("low")
        )
        node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        small_star = _add_min_neighbour(large_star, "high").select(
            node.alias("high"), F.col("least").alias("low")
        )
        edges = checkpoint(small_star.distinct())
    return edges
