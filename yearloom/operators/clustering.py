"""Repeatable k-means over all points.

MLlib's k-means depends on how rows are partitioned and makes a single start, which often ends in
a poor local optimum. Here many starts are seeded by k-means++ with hashes for random numbers, and
every pass over the points advances all of them at once. Only centres and their sums are collected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, expr, min_by, struct, xxhash64

from yearloom.functions.columns import literal_array
from yearloom.session import ship_with_tasks
from yearloom.sources.scratch import materialize

ship_with_tasks(__name__)

STARTS = 16

# A start is settled once no more than this share of the points would still change cluster.
SETTLED_SHARE = 0.005


class _Split(NamedTuple):
    """The points divided by their nearest centre. ``means`` omits centres that have no point."""

    centres: np.ndarray
    means: np.ndarray
    cost: float
    moved_share: float


def k_means(
    rows: DataFrame, key: Sequence[str], vector: str, dimensions: int, k: int
) -> DataFrame:
    """The key of each row, its ``cluster`` and its ``distance`` to the mean of that cluster.

    Vectors must be finite. Clusters are numbered from 1 by their smallest key, and there are fewer
    than ``k`` only if there are fewer distinct vectors. Equal vectors are handled as one weighted
    *site*.
    """
    points = materialize(rows.selectExpr(*key, f"{vector} AS vector"))
    sites = materialize(
        points.groupBy("vector").agg(
            F.count("*").alias("weight"), F.min(struct(*key)).alias("first_key")
        )
    )
    if sites.isEmpty():
        return points.selectExpr(*key, "0 AS cluster", "0D AS distance")
    weighted = sites.select("vector", "weight", xxhash64("first_key").alias("lot"))
    # Nine digits hide the noise of distributed sums, so that reruns choose the same start.
    best = min(
        _settled_splits(weighted, dimensions, k), key=lambda s: float(f"{s.cost:.9g}")
    )

    nearest = expr(_nearest("centres"))
    owners = _with_centres(sites, centres=best.centres).groupBy(
        nearest.alias("nearest")
    )
    ordered = sorted(owners.agg(F.min("first_key")).collect(), key=lambda row: row[1])
    numbering = [cluster.nearest for cluster in ordered]
    return (
        _with_centres(points, centres=best.centres, means=best.means[numbering])
        .withColumn("cluster", array_position(literal_array(numbering, "int"), nearest))
        .selectExpr(
            *key,
            "int(cluster) AS cluster",
            f"sqrt({_squared_distance('means[cluster - 1]')}) AS distance",
        )
    )


def _with_centres(rows: DataFrame, **lists: np.ndarray) -> DataFrame:
    return rows.withColumns(
        {
            name: literal_array(vectors.tolist(), "array<double>")
            for name, vectors in lists.items()
        }
    )


def _squared_distance(centre: str) -> str:
    squares = f"zip_with(vector, {centre}, (a, b) -> (a - b) * (a - b))"
    return f"aggregate({squares}, 0D, (total, square) -> total + square)"


def _nearest(centres: str) -> str:
    option = f"struct({_squared_distance('centre')} AS distance, i AS index)"
    return f"array_min(transform({centres}, (centre, i) -> {option})).index"


def _settled_splits(sites: DataFrame, dimensions: int, k: int) -> Iterator[_Split]:
    """Lloyd's iterations for every start, until it settles. A centre left empty is drawn anew."""
    draws = count()
    unseeded = dict.fromkeys(range(STARTS), np.empty((0, dimensions)))
    centres, earlier = _filled_up(sites, unseeded, k, draws), {}
    k = len(centres[0])
    while centres:
        splits = _split(
            sites, centres, {start: own.centres for start, own in earlier.items()}
        )
        for start in sorted(earlier):
            if splits[start].moved_share <= SETTLED_SHARE:
                yield earlier[start]
                del splits[start]
        earlier = {start: own for start, own in splits.items() if len(own.means) == k}
        centres = _filled_up(
            sites, {start: own.means for start, own in splits.items()}, k, draws
        )


def _filled_up(
    sites: DataFrame, centres: Mapping[int, np.ndarray], k: int, draws: Iterator[int]
) -> dict[int, np.ndarray]:
    """Give each start ``k`` centres, or one on every site if the sites are fewer."""
    centres = dict(centres)
    while lacking := {start: own for start, own in centres.items() if len(own) < k}:
        drawn = _draw(sites, lacking, next(draws))
        if not drawn:
            break
        centres |= {
            start: np.vstack([centres[start], site]) for start, site in drawn.items()
        }
    return centres


def _draw(
    sites: DataFrame, centres: Mapping[int, np.ndarray], draw: int
) -> dict[int, list]:
    """For each start, a site drawn with odds of its weight times its squared distance to a centre.

    Every site waits an exponential time at that rate, and the first to finish is drawn.
    """

    def first_of_each_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch)
            weights = batch["weight"].to_numpy()
            for start, own in centres.items():
                rates = weights * (
                    _distances(vectors, own).min(axis=1) if len(own) else 1
                )
                if len(running := np.flatnonzero(rates)):
                    lots = batch["lot"].to_numpy()[running]
                    waits = (
                        -np.log(_uniform(lots, draw * STARTS + start)) / rates[running]
                    )
                    site = vectors[running[waits.argmin()]]
                    yield pa.record_batch(
                        {"start": [start], "wait": [waits.min()], "site": [site]}
                    )

    firsts = sites.mapInArrow(
        first_of_each_batch, "start long, wait double, site array<double>"
    )
    return dict(firsts.groupBy("start").agg(min_by("site", "wait")).collect())


def _split(
    sites: DataFrame,
    centres: Mapping[int, np.ndarray],
    earlier: Mapping[int, np.ndarray],
) -> dict[int, _Split]:
    """One pass: each start's split, and the share of points that its ``earlier`` one differs in."""
    width = 3 + next(iter(centres.values())).shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {start: np.zeros((len(own), width)) for start, own in centres.items()}
        for batch in batches:
            vectors = _vectors(batch)
            weights = batch["weight"].to_numpy()
            for start, own in centres.items():
                distances = _distances(vectors, own)
                nearest = distances.argmin(axis=1)
                moved = nearest != _distances(vectors, earlier.get(start, own)).argmin(
                    axis=1
                )
                for place, term in enumerate(
                    [1, moved, distances.min(axis=1), *vectors.T]
                ):
                    sums[start][:, place] += np.bincount(
                        nearest, weights * term, len(own)
                    )
        for start, own in sums.items():
            keys = {"start": np.full(len(own), start), "nearest": np.arange(len(own))}
            yield pa.record_batch({**keys, "sums": own.tolist()})

    partial = sites.mapInArrow(add_up, "start long, nearest long, sums array<double>")
    total = expr(
        f"array({', '.join(f'sum(sums[{place}])' for place in range(width))}) AS sums"
    )
    totals = sorted(partial.groupBy("start", "nearest").agg(total).collect())
    splits = {}
    for start, own in centres.items():
        sums = np.array([row.sums for row in totals if row.start == start])
        filled = sums[:, 0] > 0
        weight, moved, cost = sums[filled, :3].T
        means = sums[filled, 3:] / weight[:, None]
        around_means = cost.sum() - weight @ np.square(means - own[filled]).sum(axis=1)
        splits[start] = _Split(own, means, around_means, moved.sum() / weight.sum())
    return splits


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, added up in the order of :func:`_squared_distance` so that ties agree."""
    return sum(
        np.square(own[:, None] - other) for own, other in zip(vectors.T, centres.T)
    )


def _uniform(lots: np.ndarray, draw: int) -> np.ndarray:
    """A number between 0 and 1 for each site that depends only on its lot and on the draw."""
    mixed = lots.view(np.uint64)
    for factor in np.random.default_rng(draw).integers(
        1 << 64, size=2, dtype=np.uint64
    ):
        mixed = (mixed ^ mixed >> np.uint64(32)) * (factor | np.uint64(1))
    return ((mixed >> np.uint64(12)) + 0.5) / 2**52
