"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from yearloom.operators.joins import salted_join
from yearloom.sources.scratch import store


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``raw_edges`` has two node columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star. Neither increases the edge count, and the number of
    steps is logarithmic in component size. Each step is materialized, and high-degree nodes are
    salted to handle skew.
    """
    edges = _store_canonical_edges(raw_edges)
    while not _is_star_forest(edges):
        edges = _store_canonical_edges(
            _small_star(_store_canonical_edges(_large_star(edges)))
        )
    return edges.toDF("node", "root")


def _store_canonical_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest(*edges.columns).alias("high"), least(*edges.columns).alias(
        "low"
    )
    return store(edges.select(*endpoints).filter("high > low").distinct(), "links")


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add the minimum of each endpoint's smaller neighbours as ``least``; null if it has none."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint_col)).agg(
        F.min("low").alias("least")
    )
    return salted_join(edges, min_neighbours, [endpoint_col], "high, low", "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    high_expr = "IF(low = least, high, low) AS high"
    return _with_min_neighbour(edges, "high").selectExpr(high_expr, "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    node_checks = endpoints.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS is_fault")
    )
    return node_checks.filter("is_fault").count() == 0


def reduce_to_star_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[non_roots], nodes[root[non_roots]]
