"""Test SimHash clustering and connected components against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_DOCUMENTS,
    generate_table_rows,
    random_text,
    words,
)
from tests.support import sort_nulls_last, rows
from yearloom.llm import queries
from yearloom.llm.components import connected_components
from yearloom.llm.simhash import (
    candidate_buckets,
    drop_near_duplicates,
    fingerprint_edges,
)


def reference_simhash(text):
    doc_words = words((text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(doc_words[i : i + 3])
        for i in range(max(len(doc_words) - 2, bool(doc_words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def pairs_within_distance(values, distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_simhash_clusters_match_reference(spark, generated_dir, odd_corpus_dir):
    generated_documents = [
        (row["doc_id"], row["text"]) for row in generate_table_rows()
    ]
    for data_dir, documents in (
        (generated_dir, generated_documents),
        (odd_corpus_dir, EDGE_CASE_DOCUMENTS),
    ):
        fingerprints = [
            (doc_id, reference_simhash(text)) for doc_id, text, *_ in documents
        ]
        distinct_fingerprints = {fp for _, fp in fingerprints}
        roots = find_component_roots(
            distinct_fingerprints, pairs_within_distance(distinct_fingerprints, 3)
        )
        min_id_by_root = {
            roots[fp]: doc_id for doc_id, fp in reversed(sort_nulls_last(fingerprints))
        }
        expected = [
            (doc_id, f"{fp:016x}", min_id_by_root[roots[fp]])
            for doc_id, fp in fingerprints
        ]
        assert rows(queries.simhash_classes(spark, data_dir)) == sort_nulls_last(
            expected
        )


@pytest.mark.parametrize(
    "distance, list_length", [(0, 4), (1, 4), (3, 1024), (3, 3), (4, 16)]
)
def test_edges_produce_same_components_as_brute_force(
    table, many_tasks, distance, list_length
):
    rng = random.Random(distance)
    unsigned = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(500):
        bits = rng.sample(range(rng.choice([32, 64])), rng.randint(1, distance + 2))
        unsigned.append(rng.choice(unsigned) ^ sum(1 << bit for bit in bits))
    values = {value - (value >> 63 << 64) for value in unsigned}
    fingerprints_df = table("fingerprint long", [(value,) for value in values])
    edges = rows(fingerprint_edges(fingerprints_df, distance, list_length))
    assert find_component_roots(values, edges) == find_component_roots(
        values, pairs_within_distance(values, distance)
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(table):
    values = range(512)
    edges = rows(
        fingerprint_edges(table("fingerprint long", [(v,) for v in values]), 3)
    )
    assert set(find_component_roots(values, edges).values()) == {0}
    assert len(edges) <= 8 * len(values)


def test_skewed_segment_avoids_comparing_all_bucket_pairs(table):
    values = random.Random(0).sample(range(2**32), 32_768)
    n_buckets = len(values) // 16
    fingerprints_df = table("fingerprint long", [(value,) for value in values])
    assert (
        candidate_buckets(fingerprints_df, 3, list_length=16).count()
        < 0.3 * n_buckets**2 / 2
    )


def test_hot_key_needs_few_comparisons_per_fingerprint(spark):
    fingerprints_df = spark.range(100_000).selectExpr(
        "shiftleft(xxhash64(id), 32) + 7 AS fingerprint"
    )
    buckets_df = candidate_buckets(fingerprints_df.distinct(), 3, list_length=1_024)
    assert (
        buckets_df.selectExpr("sum(size(left) * size(right))").first()[0] < 40 * 100_000
    )


def test_connected_components_of_path_and_star_graphs(table):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7000, 7000),
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = rows(connected_components(table("one long, other long", edges * 2)))
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(corpus):
    text = random_text("first", 3_000)
    other_text = random_text("second", 50)
    documents = [
        (7, text),
        (3, text.upper() + " one more"),
        (None, text),
        (5, other_text, "de"),
        (5, other_text, "de"),
        (5, random_text("third", 50)),
        (9, None),
        (8, " \n"),
        (None, random_text("fourth", 50)),
    ]
    actual = rows(drop_near_duplicates(corpus(documents)), "doc_id", "text")
    assert actual == sort_nulls_last(documents[i][:2] for i in (1, 3, 5, 7, 8))
