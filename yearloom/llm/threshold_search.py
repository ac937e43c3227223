"""Exact top-k search by integer inner product, using Fagin's threshold algorithm.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. A task
sorts its shard by every dimension and answers one block from those lists. Shards are searched in
increasingly large waves, each using the kth result of the previous waves as its threshold. The
results to merge per query thus scale with the number of waves, rather than ``k`` per shard.

The algorithm terminates early when a few dimensions dominate the score. On dense vectors without
such structure its upper bound stays loose, and it ends up scoring nearly every candidate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    transform,
    when,
)

from yearloom.llm.arrays import pad_segments, unpack_lists
from yearloom.operators.partitioning import repartition_groups_round_robin
from yearloom.operators.ranking import top_k_rows_per_group
from yearloom.sources.scratch import store
from yearloom.sources.tables import empty_table

SHARD_ROWS = 32_768
BLOCK_ROWS = 16_384
# Factor by which the total number of searched shards grows with each wave.
WAVE_GROWTH = 8

# Number of queries that scan the lists as one batch, so that scoring is a matrix multiplication.
_QUERIES_IN_STEP = 128
# Approximate cost of a standalone inner product relative to one within a matrix multiplication.
_LONE_PRODUCT_COST = 4
_PRODUCTS_AT_ONCE = 1 << 14
# Sentinel below every valid score that can still be decremented or negated without overflow.
_LOWEST = -(3 << 61)
_NARROW_TYPES = {
    "tinyint": 1 << 7,
    "smallint": 1 << 15,
    "int": 1 << 31,
    "long": 1 << 63,
}

# ``variant`` distinguishes queries that share an id.
_QUERY_KEY = ["query_id", "variant"]
_FOUND = "query_id long, variant long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Rows with
    a null id, vector or component are dropped, and shorter vectors are zero-padded. Candidates
    with the query's own id are excluded, and ties go to the smaller id. Duplicate candidates are
    ranked separately, while queries are deduplicated. Raises an error if scores could overflow
    64 bits.
    """
    queries, n_queries = _downcast_vectors(
        store(_valid_vectors(queries).distinct(), "search-queries")
    )
    queries = queries.selectExpr(
        "vec_id AS query_id", "xxhash64(vector) AS variant", "vector"
    )
    candidates, n_candidates = _downcast_vectors(_valid_vectors(candidates))
    n_shards = max(1, math.ceil(n_candidates / shard_rows))
    sharded = candidates.selectExpr(
        "*", f"pmod(xxhash64(vec_id, vector), {n_shards}) AS shard"
    )
    top_k = empty_table(queries.sparkSession, f"{_FOUND}, rank int")
    for wave in _shard_batches(n_shards):
        if wave.start:
            top_k = store(top_k, "best-so-far")
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            *_QUERY_KEY, "score AS kth_score", "vec_id AS kth_id"
        )
        wave_queries = queries.join(thresholds, _QUERY_KEY, "left")
        wave_results = _search_wave(
            wave_queries, n_queries, sharded, wave, k, block_rows
        )
        merged = wave_results.union(top_k.drop("rank"))
        top_k = top_k_rows_per_group(
            merged, _QUERY_KEY, [desc("score"), "vec_id"], k, "rank"
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _shard_batches(n_shards: int) -> Iterator[range]:
    wave = range(1)
    while wave:
        yield wave
        wave = range(wave.stop, min(n_shards, WAVE_GROWTH * wave.stop))


def _search_wave(
    queries: DataFrame,
    n_queries: int,
    sharded: DataFrame,
    wave: range,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Return, per query and shard in the wave, the top ``k`` results that beat the current kth."""
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    min_blocks = min(
        math.ceil(parallelism / len(wave)), math.ceil(n_queries / _QUERIES_IN_STEP)
    )
    n_blocks = max(1, math.ceil(n_queries / block_rows), min_blocks)

    def group_by_cell(df: DataFrame):
        cell = ((col("shard") - wave.start) * n_blocks + col("block")).cast("int")
        cells = df.withColumn("cell", cell).drop("shard", "block")
        return repartition_groups_round_robin(
            cells, "cell", len(wave) * n_blocks
        ).groupBy("cell")

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    blocks = queries.selectExpr(
        "*",
        f"pmod(xxhash64(query_id, variant), {n_blocks}) AS block",
        f"explode(sequence({wave[0]}, {wave[-1]})) AS shard",
    )
    shards = sharded.filter(col("shard").between(wave[0], wave[-1])).selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
    )
    return (
        group_by_cell(blocks)
        .cogroup(group_by_cell(shards))
        .applyInArrow(search_cell, _FOUND)
    )


def _downcast_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Downcast vectors losslessly, since they are replicated often. Also return the row count."""
    magnitude_expr = "greatest(max(array_max(vector)), ~min(array_min(vector)), 0)"
    n_rows, max_magnitude = df.selectExpr("count(*)", magnitude_expr).first()
    element_type = next(
        name for name, limit in _NARROW_TYPES.items() if max_magnitude < limit
    )
    return df.withColumn("vector", col("vector").cast(f"array<{element_type}>")), n_rows


def _valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).toDF("vec_id", "vector")


class SortedLists:
    """A shard's vectors, with a sorted index per dimension. ``ids`` must be in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(np.ascontiguousarray(vectors.T), axis=1).astype(
            np.int32
        )
        self.n_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, least=_LOWEST):
        """Return each query's top ``k`` rows and scores in rank order, padded with row -1.

        Lists are scanned in descending order where a query's weight is positive and in ascending
        order where it is negative. The depth doubles each step, and every vector seen is fully
        scored. The list entries at the current depth give an upper bound on the score of any unseen
        vector, so a query terminates once its kth score exceeds that bound. Equality is not enough,
        as an unseen vector could tie and have a smaller id. ``least`` is a query's minimum score,
        so the query also terminates once the bound falls below it.

        Dense queries scan the same lists, so each is scored against every vector any of them has
        seen. Sparse queries are scored only against their own candidates while that is cheaper.
        """
        n_rows, n_dims = self.vectors.shape
        rows = np.full((len(queries), k), -1)
        scores = np.full((len(queries), k), np.reshape(least, (-1, 1)) - 1)
        active, unseen, depth = np.arange(len(queries)), np.ones(n_rows, bool), 0
        is_sparse = _LONE_PRODUCT_COST * np.count_nonzero(queries) <= queries.size
        scored = np.zeros((len(queries), n_rows), bool) if is_sparse else None
        while len(active) and unseen.any():
            weights = queries[active]
            scan = slice(depth, depth := min(n_rows, 2 * depth + 1))
            n_accesses = np.count_nonzero(weights) * (scan.stop - scan.start)
            if (
                is_sparse
                and depth < n_rows
                and _LONE_PRODUCT_COST * n_accesses < len(active) * n_rows
            ):
                query, row, score = self._own_products(weights, scan)
            else:
                query, row, score = self._all_products(
                    weights, scan, unseen, scores[active, -1:]
                )
            eligible = self.ids[row] != query_ids[active[query]]
            if is_sparse:
                eligible &= ~scored[active[query], row]
                scored[active[query], row] = True
            rows[active], scores[active] = _merge_top_k(
                rows[active],
                scores[active],
                query[eligible],
                row[eligible],
                score[eligible],
            )
            highest, lowest = (
                self.vectors[self.lists[:, position], np.arange(n_dims)]
                for position in (n_rows - depth, depth - 1)
            )
            upper_bound = (
                np.maximum(weights, 0) @ highest + np.minimum(weights, 0) @ lowest
            )
            active = active[scores[active, -1] <= upper_bound.astype(np.int64)]
        return rows, scores

    def _own_products(self, weights: np.ndarray, scan: slice):
        """Return (query, row, score) arrays for the rows in this slice of each query's lists."""
        n_rows = len(self.ids)
        positions = np.arange(scan.start, scan.stop)
        query, dim = (indices[:, None] for indices in np.nonzero(weights))
        positions = np.where(weights[query, dim] > 0, n_rows - 1 - positions, positions)
        query, row = np.divmod(
            np.unique(query * n_rows + self.lists[dim, positions]), n_rows
        )
        score = np.empty(len(row), np.int64)
        for start in range(0, len(row), _PRODUCTS_AT_ONCE):
            batch = slice(start, start + _PRODUCTS_AT_ONCE)
            score[batch] = np.einsum(
                "ij,ij->i", weights[query[batch]], self.vectors[row[batch]]
            )
        self.n_scored += len(row)
        return query, row, score

    def _all_products(
        self,
        weights: np.ndarray,
        scan: slice,
        unseen: np.ndarray,
        thresholds: np.ndarray,
    ):
        """Score all queries against all newly seen rows, keeping pairs that reach ``thresholds``."""
        seen = np.full(len(unseen), scan.stop == len(unseen))
        seen[self.lists[:, ::-1][(weights > 0).any(axis=0), scan]] = True
        seen[self.lists[(weights < 0).any(axis=0), scan]] = True
        new_rows = np.flatnonzero(seen & unseen)
        unseen[new_rows] = False
        products = weights @ self.vectors[new_rows].T
        self.n_scored += products.size
        query, position = np.nonzero(products >= thresholds.astype(products.dtype))
        return query, new_rows[position], products[query, position].astype(np.int64)


def _merge_top_k(top_rows, top_scores, query, row, score):
    """Merge newly scored (query, row) pairs into each query's top-k rows and scores."""
    n_queries, k = top_rows.shape
    kth_score = top_scores[query, -1]
    beats_kth = (score > kth_score) | (
        (score == kth_score) & (row < top_rows[query, -1])
    )
    query = np.concatenate([np.repeat(np.arange(n_queries), k), query[beats_kth]])
    row = np.concatenate([top_rows.ravel(), row[beats_kth]])
    score = np.concatenate([top_scores.ravel(), score[beats_kth]])
    order = np.lexsort((row, -score, query))
    top_k = order[
        np.searchsorted(query[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return row[top_k], score[top_k]


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` in one shard, keeping only those that beat its current kth."""
    shard = shard.sort_by("vec_id")
    queries, vectors = _to_padded_matrices(block["vector"], shard["vector"])
    query_ids, variants, kth_scores, kth_ids = (
        block[name].fill_null(_LOWEST).to_numpy()
        for name in (*_QUERY_KEY, "kth_score", "kth_id")
    )
    dtype = _lossless_dtype(queries, vectors)
    index = SortedLists(shard["vec_id"].to_numpy(), vectors.astype(dtype))
    rows, scores = np.empty((2, len(queries), k), np.int64)
    for start in range(0, len(queries), _QUERIES_IN_STEP):
        batch = slice(start, start + _QUERIES_IN_STEP)
        weights = queries[batch].astype(dtype)
        rows[batch], scores[batch] = index.search(
            query_ids[batch], weights, k, kth_scores[batch]
        )
    query, rank = np.nonzero(rows >= 0)
    ids = index.ids[rows[query, rank]]
    score = scores[query, rank]
    columns = [query_ids[query], variants[query], ids, score]
    beats_kth = (score > kth_scores[query]) | (ids < kth_ids[query])
    return pa.table(columns, names=[*_QUERY_KEY, "vec_id", "score"]).filter(beats_kth)


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    ragged = [unpack_lists(vectors.combine_chunks()) for vectors in columns]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in ragged)
    return [pad_segments(values, offsets, width) for values, offsets in ragged]


def _lossless_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that exactly represents every partial sum of every inner product."""
    max_abs = [
        np.abs(matrix, dtype=float).max(axis=0, initial=1)
        for matrix in (queries, vectors)
    ]
    for dtype, bits in ((np.float32, 24), (np.float64, 52), (np.int64, 62)):
        if max_abs[0] @ max_abs[1] < 2.0**bits:
            return dtype
    raise OverflowError("the inner products of these vectors may not fit in 64 bits")
