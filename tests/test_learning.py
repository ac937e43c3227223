"""Tests for nearest neighbours, k-means and regression against brute-force NumPy references."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from tests.support import best_clustering_cost, rows, temporary_settings
from yearloom.operators import clustering
from yearloom.operators.clustering import k_means
from yearloom.operators.neighbours import nearest_neighbours, assign_to_leaves
from yearloom.operators.regression import (
    fit_least_squares,
    fit_logistic_regression,
    period_effects,
    ridge_weights,
)
from yearloom.sources.constraints import validate_rows


def make_points_df(table, points):
    records = [
        (f"p{index:04d}", [float(x) for x in point])
        for index, point in enumerate(points)
    ]
    return table("id string, point array<double>", records)


def brute_force_neighbours(points, k):
    distances = np.sqrt(np.square(points[:, None] - points[None]).sum(axis=2))
    for index, row in enumerate(distances):
        neighbours = [peer for peer in np.argsort(row, kind="stable") if peer != index]
        for rank, peer in enumerate(neighbours[:k], start=1):
            yield f"p{index:04d}", rank, f"p{peer:04d}", pytest.approx(row[peer])


def make_edge_case_points():
    """Return Gaussian points mixed with duplicates (a third), tied grid points and outliers."""
    rng = np.random.default_rng(3)
    gaussian = rng.normal(size=(400, 3))
    grid = rng.integers(0, 4, size=(190, 3))
    outliers = [[1e6, 0, 0], [1e6, 1, 0], [-1e9, 5, 5]]
    return rng.permutation(
        np.vstack([gaussian, np.full((300, 3), 0.25), grid, outliers])
    )


@pytest.mark.parametrize(
    "points",
    [make_edge_case_points(), np.array([[0.0], [1.0], [1.0]]), np.array([[0.0]])],
    ids=["awkward", "fewer than asked for", "alone"],
)
def test_neighbours_within_one_leaf_are_exact(table, points):
    df = make_points_df(table, points)
    result = nearest_neighbours(df, "id", "point", points.shape[1], k=5)
    assert rows(result, "id", "rank", "peer", "distance") == list(
        brute_force_neighbours(points, 5)
    )


@pytest.mark.parametrize(
    "points, leaf",
    [
        (np.random.default_rng(1).normal(size=(16_000, 10)), 1_024),
        (np.random.default_rng(2).integers(0, 2, size=(3_000, 10)), 128),
        (make_edge_case_points(), 40),
        (np.array([[1e18, step] for step in range(60)]), 30),
    ],
    ids=["ten independent axes", "heavy ties", "awkward", "equal projections"],
)
def test_approximate_neighbours_reach_90_percent_recall(table, points, leaf):
    df = make_points_df(table, points)
    result = nearest_neighbours(
        df, "id", "point", points.shape[1], 5, sites_per_leaf=leaf
    )
    ids, ranks, peers, distances = zip(*rows(result, "id", "rank", "peer", "distance"))
    ids, peers = (np.array([int(name[1:]) for name in names]) for names in (ids, peers))
    assert ranks == (1, 2, 3, 4, 5) * len(points)
    assert (ids != peers).all() and len(set(zip(ids, peers))) == len(ids)
    np.testing.assert_allclose(
        distances, np.linalg.norm(points[ids] - points[peers], axis=1)
    )
    sample = np.random.default_rng(0).integers(len(ids), size=1_500)
    kth_dist = [
        np.partition(np.linalg.norm(points - points[i], axis=1), 5)[5]
        for i in ids[sample]
    ]
    assert (
        np.mean(np.array(distances)[sample] <= np.array(kth_dist) * (1 + 1e-12)) >= 0.9
    )


def test_minimum_leaf_size_still_returns_k_neighbours_per_point(table):
    df = make_points_df(table, np.arange(12.0)[:, None])
    assert (
        nearest_neighbours(df, "id", "point", 1, 5, trees=1, sites_per_leaf=2).count()
        == 60
    )


@pytest.mark.parametrize("size", [2_000, 16_000])
def test_leaf_size_is_bounded_regardless_of_input_size(table, size):
    points = np.random.default_rng(4).normal(size=(size, 10))
    vectors_df = make_points_df(table, points).toDF("id", "vector")
    leaves = (
        assign_to_leaves(vectors_df, 10, trees=2, limit=100).groupBy("cell").count()
    )
    sizes = np.array(rows(leaves, "count"))
    assert sizes.sum() == 2 * size and sizes.max() <= 100


def test_k_means_recovers_imbalanced_clusters(table):
    rng = np.random.default_rng(5)
    sizes = [1_500, 900, 500, 90, 2]
    centroids = [[0, 0], [20, 0], [0, 20], [20, 20], [900, 900]]
    points = np.vstack([rng.normal(c, size=(n, 2)) for c, n in zip(centroids, sizes)])
    result = rows(k_means(make_points_df(table, points), ["id"], "point", 2, k=5))
    assert [cluster for _, cluster, _ in result] == np.repeat(
        [1, 2, 3, 4, 5], sizes
    ).tolist()


def test_k_means_converges_on_uniform_data_regardless_of_partitioning(
    many_tasks, table
):
    points = np.random.default_rng(6).uniform(size=(1_000, 3))
    df = make_points_df(table, points)
    _, clusters, distances = zip(*rows(k_means(df, ["id"], "point", 3, 5)))
    labels = np.array(clusters) - 1
    centroids = np.array([points[labels == index].mean(axis=0) for index in range(5)])
    centroid_distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.99
    assert np.square(distances).sum() <= 1.05 * best_clustering_cost(points, 5)
    with temporary_settings(df.sparkSession, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_result = k_means(df.repartition(5), ["id"], "point", 3, 5)
    assert tuple(cluster for _, cluster, _ in rows(repartitioned_result)) == clusters


def test_k_means_caps_cluster_count_at_distinct_point_count(table):
    result = k_means(
        make_points_df(table, [[3], [1], [3], [1]]), ["id"], "point", 1, k=5
    )
    assert [row[1:] for row in rows(result)] == [(1, 0.0), (2, 0.0), (1, 0.0), (2, 0.0)]


def test_k_means_reseeds_empty_clusters(table, monkeypatch):
    original_draw = clustering._draw
    distant_seeds = [[0.0], [500.0], [900.0]]

    def draw_distant_seeds(points_df, centroids, draw_index):
        if draw_index < len(distant_seeds):
            return dict.fromkeys(centroids, distant_seeds[draw_index])
        return original_draw(points_df, centroids, draw_index)

    monkeypatch.setattr(clustering, "_draw", draw_distant_seeds)
    result = k_means(
        make_points_df(table, [[0], [1], [10], [11], [30]]), ["id"], "point", 1, k=3
    )
    assert [cluster for _, cluster, _ in rows(result)] == [1, 1, 2, 2, 3]


def fit(table, records):
    return fit_least_squares(
        table("a double, b double, y double", records), ["a", "b"], "y"
    )


def test_least_squares_matches_numpy_and_skips_incomplete_rows(table):
    rng = np.random.default_rng(7)
    features = rng.normal([1e6, 0], [1e4, 1e-3], size=(200, 2))
    target = 5 + features @ [0.5, -2e6] + rng.normal(0, 1e3, size=200)
    result = fit(
        table, [*np.column_stack([features, target]).tolist(), (None, 1.0, 1e9)]
    )
    weights, (residual,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(200), features]), target
    )
    assert result.n_rows == 200
    assert result.weights == pytest.approx(weights)
    assert result.r2 == pytest.approx(1 - residual / (200 * target.var()))


@pytest.mark.parametrize(
    "second", [lambda a: 0.1, lambda a: 3 * a + 0.1], ids=["flat", "linear"]
)
def test_least_squares_returns_no_weights_for_collinear_features(table, second):
    records = [(a / 7, second(a / 7), float(a * a)) for a in range(30)]
    assert fit(table, records) == (30, None, None)


def test_constant_target_has_weights_but_no_r2(table):
    result = fit(table, [(float(a), float(a * a), 0.1) for a in range(9)])
    assert (result.weights, result.r2) == (pytest.approx([0.1, 0, 0]), None)


@pytest.mark.parametrize(
    "copies, weights", [(0, [1, 5]), (2, [2, 5]), (198, [2.98, 5])]
)
def test_ridge_shrinkage_towards_prior_decreases_with_sample_size(
    table, copies, weights
):
    df = table(
        "a double, b double, y double", [(1.0, 0.0, 3.0), (1.0, 1.0, None)] * copies
    )
    assert ridge_weights(df, ["a", "b"], "y", [1, 5], strength=2) == pytest.approx(
        weights
    )


def test_period_effects_match_dummy_variable_regression(table):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(40, 6))
    observed = rng.uniform(size=(40, 6)) < 0.6
    entities, periods = np.nonzero(observed)
    design = np.hstack([np.eye(6)[periods, 1:], np.eye(40)[entities]])
    expected = np.linalg.lstsq(design, values[observed])[0][:5]
    df = table(
        "v array<double>", [(row,) for row in np.where(observed, values, None).tolist()]
    )
    effects, counts = zip(*period_effects(df, "v", 6))
    assert effects == pytest.approx([0, *expected])
    assert list(counts) == observed.sum(axis=0).tolist()


def test_period_effects_are_none_when_disconnected_from_base_period(table):
    connected = [
        [None, 1.0, 3.0, None, None, None],
        [None, None, 10.0, 11.0, None, None],
    ]
    histories = [*connected, [None, None, None, None, 5.0, 6.0], [None] * 6]
    effects = period_effects(
        table("v array<double>", [(row,) for row in histories]), "v", 6
    )
    assert [effect for effect, _ in effects] == pytest.approx(
        [None, 0, 2, 3, None, None]
    )


def test_logistic_model_scores_after_session_has_observed_metrics(spark):
    input_df = spark.range(20).selectExpr(
        "array(double(id)) AS x", "double(id >= 10) AS label"
    )
    train_df = validate_rows(input_df).rows.withColumn("features", array_to_vector("x"))
    scored_df = fit_logistic_regression(train_df, regParam=0.01).transform(train_df)
    assert rows(scored_df, "prediction") == rows(train_df, "label")
