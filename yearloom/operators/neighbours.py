"""Approximate nearest neighbour search with a random projection forest, at bounded cost per point.

1. Identical points are deduplicated into one *site*: a distinct vector with only as many keys as a
   search can need.
2. Each tree splits the sites at the medians of random projections, level by level, until every
   leaf is within the size limit. Sites are never dropped from an oversized leaf.
3. Each site is compared by exact distance with the others in its leaf of each tree.

A point is thus compared with at most ``trees * sites_per_leaf`` others, regardless of dataset size.
The defaults give over 90% recall in ten dimensions; more dimensions need more trees. Distances stay
squared until the final step.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    expr,
    get,
    lit,
    percentile_approx,
    transform,
    xxhash64,
    zip_with,
)

from yearloom.functions.columns import literal_array
from yearloom.operators.joins import broadcast_if_small, salted_join
from yearloom.operators.partitioning import get_shuffle_partitions
from yearloom.operators.ranking import top_k_rows_per_group
from yearloom.session import ship_module_to_executors
from yearloom.sources.scratch import materialize

ship_module_to_executors(__name__)

TREES = 16
POINTS_PER_LEAF = 1_024

# Each level splits a cell along up to this many directions at once to reduce passes over the data.
_SPLITS_PER_LEVEL = 3
_POINTS_PER_BATCH = 64


def nearest_neighbours(
    df: DataFrame,
    key: str,
    vector: str,
    dimensions: int,
    k: int,
    trees: int = TREES,
    sites_per_leaf: int = POINTS_PER_LEAF,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each string key. Vectors must be finite.

    Returns the key, ``peer``, ``rank`` and exact Euclidean ``distance``; ties are broken by the
    smaller peer. Every key gets ``k`` neighbours if there are at least that many other keys.
    """
    points = materialize(df.selectExpr(f"{key} AS key", f"{vector} AS vector"))
    n_neighbours = k + 1  # the search results include the point itself
    unique_points = materialize(
        top_k_rows_per_group(points, ["vector"], ["key"], n_neighbours)
        .groupBy("vector")
        .agg(collect_list("key").alias("keys"))
    )
    n_leaves = math.ceil(unique_points.count() / sites_per_leaf)
    # If all points fit in one leaf, every tree would be identical.
    trees = trees if n_leaves > 1 else 1
    fallback_df = (
        points.orderBy("key")
        .limit(n_neighbours)
        .select("vector", array("key").alias("keys"))
    )
    fallback_points = fallback_df.toArrow()

    def search_leaf(leaf: pa.Table) -> pa.Table:
        return _search_leaf(leaf, fallback_points, n_neighbours)

    # The search is expensive for its input size, so Spark must not coalesce these partitions.
    n_partitions = min(
        get_shuffle_partitions(df.sparkSession), max(1, trees * n_leaves)
    )
    schema = "vector array<double>, found array<struct<distance: double, peer: string>>"
    neighbours_df = (
        assign_to_leaves(unique_points, dimensions, trees, sites_per_leaf)
        .repartition(n_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(search_leaf, schema)
        .groupBy("vector")
        .agg(expr("sort_array(array_distinct(flatten(collect_list(found)))) AS found"))
        .withColumn("found", F.slice("found", 1, n_neighbours))
    )
    peers_expr = f"posexplode(slice(filter(found, other -> other.peer <> key), 1, {k})) AS (i, other)"
    return (
        salted_join(points, neighbours_df, ["vector"], "key")
        .selectExpr(f"key AS {key}", peers_expr)
        .selectExpr(
            key, "other.peer", "i + 1 AS rank", "sqrt(other.distance) AS distance"
        )
    )


def assign_to_leaves(
    unique_points: DataFrame, dimensions: int, trees: int, limit: int
) -> DataFrame:
    """Assign each distinct ``vector`` to one leaf ``cell`` per tree, at most ``limit`` per cell."""
    assigned_df = unique_points.selectExpr(
        "*", f"explode(sequence(0, {trees - 1})) AS tree"
    )
    assigned_df = assigned_df.withColumn("cell", xxhash64("tree"))
    for level in count():
        projected_df = assigned_df.withColumn(
            "heights", _random_projections(dimensions, trees, level)
        )
        oversized_cells = materialize(_oversized_cell_medians(projected_df, limit))
        if oversized_cells.isEmpty():
            return assigned_df.drop("tree")
        # Break ties at the median with a hash so that they cannot keep a cell oversized.
        sides_expr = f"""transform(medians, (median, i) -> heights[i] > median
            OR (heights[i] = median AND xxhash64(vector, tree, {level}, i) > 0))"""
        split_df = projected_df.join(
            broadcast_if_small(oversized_cells), "cell", "left"
        ).withColumn(
            "cell", expr(f"IF(medians IS NULL, cell, xxhash64(cell, {sides_expr}))")
        )
        assigned_df = materialize(split_df.select(*assigned_df.columns))


def _random_projections(dimensions: int, trees: int, level: int) -> Column:
    """Project each vector onto its tree's split directions for this level.

    Each tree cycles through the axes of a random rotation to avoid elongated cells.
    """
    axes = (level * _SPLITS_PER_LEVEL + np.arange(_SPLITS_PER_LEVEL)) % dimensions
    random_matrices = np.random.default_rng(0).normal(
        size=(trees, dimensions, dimensions)
    )
    directions = literal_array(
        np.linalg.qr(random_matrices)[0][:, axes].tolist(), "array<array<double>>"
    )

    def project(direction: Column) -> Column:
        products = zip_with("vector", direction, lambda x, y: x * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return transform(get(directions, "tree"), project)


def _oversized_cell_medians(projected_df: DataFrame, limit: int) -> DataFrame:
    """Compute projection ``medians`` for each cell larger than ``limit``, one per split needed."""
    medians = (
        percentile_approx(col("heights")[i], 0.5, 200) for i in range(_SPLITS_PER_LEVEL)
    )
    return (
        projected_df.groupBy("cell")
        .agg(F.count("*").alias("size"), array(*medians).alias("medians"))
        .filter(f"size > {limit}")
        .selectExpr(
            "cell", f"slice(medians, 1, int(ceil(log2(size / {limit})))) AS medians"
        )
    )


def _search_leaf(
    leaf: pa.Table, fallback_points: pa.Table, n_neighbours: int
) -> pa.Table:
    """Find the ``n_neighbours`` nearest keys for each vector in a leaf by brute force.

    ``fallback_points`` are also searched so that small leaves have enough candidates.
    """
    vectors_by_key = {
        key: vector
        for table in (leaf, fallback_points)
        for vector, keys in zip(table["vector"].to_numpy(), table["keys"].to_pylist())
        for key in keys
    }
    peers = sorted(vectors_by_key)
    peer_matrix = np.stack([vectors_by_key[peer] for peer in peers], axis=1)
    queries = np.stack(leaf["vector"].to_numpy())
    indices = np.empty((len(leaf), min(n_neighbours, len(peers))), int)
    distances = np.empty(indices.shape)
    for start in range(0, len(leaf), _POINTS_PER_BATCH):
        batch = slice(start, start + _POINTS_PER_BATCH)
        dist_matrix = sum(
            np.square(x[:, None] - y) for x, y in zip(queries[batch].T, peer_matrix)
        )
        for rank in range(indices.shape[1]):
            nearest = np.arange(len(dist_matrix)), dist_matrix.argmin(axis=1)
            indices[batch, rank], distances[batch, rank], dist_matrix[nearest] = (
                nearest[1],
                dist_matrix[nearest],
                np.inf,
            )
    neighbours = pa.StructArray.from_arrays(
        [distances.ravel(), pa.array(peers).take(indices.ravel())], ["distance", "peer"]
    )
    offsets = np.arange(len(leaf) + 1, dtype=np.int32) * indices.shape[1]
    return pa.table(
        {
            "vector": leaf["vector"],
            "found": pa.ListArray.from_arrays(offsets, neighbours),
        }
    )
