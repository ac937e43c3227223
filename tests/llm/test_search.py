"""Test the threshold algorithm for top-k search against brute-force scoring."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.support import rows
from yearloom.llm import threshold_search
from yearloom.llm.threshold_search import SortedLists, top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    "largest, width", [(1, 3), (40, 2), (40, 16), (10**6, 4), (10**9, 3)]
)
def test_top_k_handles_shards_blocks_ties_and_large_values(table, largest, width):
    rng = np.random.default_rng(width)
    matrix = rng.integers(-largest, largest + 1, (600, width))
    vectors = list(zip(rng.permutation(600).tolist(), matrix.tolist()))
    result = top_inner_products(
        table(VECTORS_SCHEMA, vectors[:150]), table(VECTORS_SCHEMA, vectors), 7, 200, 60
    )
    assert rows(result) == sorted(brute_force_top_k(vectors[:150], vectors, 7))


def test_search_stops_early_when_upper_bound_cannot_beat_kth_score():
    vectors = np.random.default_rng(0).integers(-1_000, 1_000, (20_000, 2))
    index = SortedLists(np.arange(len(vectors)), vectors)
    query = np.array([[5, -3]])
    _, scores = index.search(np.array([-1]), query, 10)
    assert scores[0].tolist() == sorted(vectors @ query[0], reverse=True)[:10]
    assert index.n_scored < len(vectors) / 8


@pytest.mark.parametrize(
    "largest, most_scored", [(1_000, 0.1), (1, 1.5)], ids=["spread", "tied"]
)
def test_batched_sparse_queries_terminate_independently(largest, most_scored):
    rng = np.random.default_rng(0)
    vectors = np.zeros((20_000, 64), int)
    active_dims = rng.integers(0, 64, (len(vectors), 3))
    np.put_along_axis(
        vectors, active_dims, rng.integers(-largest, largest + 1, active_dims.shape), 1
    )
    index = SortedLists(np.arange(len(vectors)), vectors)
    products = vectors[:128] @ vectors.T
    neighbors, _ = index.search(np.full(128, -1), vectors[:128], 20)
    assert np.array_equal(
        neighbors, np.argsort(-products, axis=1, kind="stable")[:, :20]
    )
    assert index.n_scored < most_scored * products.size


def test_prunes_shard_that_cannot_beat_current_kth_score():
    vectors = np.random.default_rng(0).integers(-10, 11, (5_000, 8))
    index = SortedLists(np.arange(len(vectors)), vectors)
    neighbors, _ = index.search(
        np.array([-1]), np.ones((1, 8), int), 10, least=np.array([100])
    )
    assert (neighbors == -1).all() and index.n_scored <= 8


@pytest.mark.parametrize("largest", [0, 128])
def test_later_rounds_prune_candidates_by_current_kth_score(
    table, monkeypatch, largest
):
    round_dfs = []
    search = threshold_search._search_wave
    monkeypatch.setattr(
        threshold_search,
        "_search_wave",
        lambda *args: round_dfs.append(search(*args)) or round_dfs[-1],
    )
    matrix = np.random.default_rng(1).integers(-largest, largest + 1, (3_200, 4))
    vectors = list(enumerate(matrix.tolist()))
    result = top_inner_products(
        table(VECTORS_SCHEMA, vectors[:40]), table(VECTORS_SCHEMA, vectors), 5, 50
    )
    assert rows(result) == sorted(brute_force_top_k(vectors[:40], vectors, 5))
    unpruned_count = 40 * 5 * 64
    assert (
        len(round_dfs) == 3 and sum(df.count() for df in round_dfs) < unpruned_count / 2
    )


def test_handles_edge_case_vectors(table):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [-1, -1, 5]),
        (4, [2, 2]),
        (5, [1, 2]),
    ]
    invalid_rows = [(None, [9, 9]), (6, None), (7, [9, None])]
    df = table(VECTORS_SCHEMA, valid_rows + valid_rows[:1] + invalid_rows).selectExpr(
        "*", "0 score", "0 cell"
    )
    expected = sorted(brute_force_top_k(valid_rows, valid_rows + valid_rows[:1], 20))
    assert rows(top_inner_products(df, df, 20, shard_rows=1)) == expected


def test_raises_when_scores_could_overflow(table):
    df = table(VECTORS_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        top_inner_products(df, df, 1).collect()
