"""Test source mixing: target sizes, exponentially tilted sampling rates and integer copy counts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_table_rows,
    random_text,
    words,
)
from tests.support import sort_nulls_last, rows
from yearloom.llm import mixing, queries


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        scale = (budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            name for name, weight in weights.items() if weight * scale > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: weight * scale for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def test_production_mix_matches_reference_targets(spark, generated_dir):
    documents = {row["doc_id"]: row for row in generate_table_rows()}
    sizes, sampled_sizes = Counter(), Counter()
    for row in documents.values():
        sizes[row["source"]] += len(words(row["text"]))
    targets = reference_targets(sizes)
    actual = queries.source_mix(spark, generated_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(documents)
    for row in actual:
        source = documents[row.doc_id]["source"]
        size = len(words(documents[row.doc_id]["text"]))
        assert (row["size"], row.source_size) == (size, sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken in (0, size, 2 * size)
        sampled_sizes[source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.02)


def test_assigns_weights_in_code_point_order_and_redistributes_excess(table):
    sizes = {None: 40, "": 0, "Z": 5, "a": 100, "￮": 10, "🙂": 300}
    sources = table("source string, source_size long", list(sizes.items()))
    targets = mixing.allocate_capped_targets(
        mixing.assign_round_robin_weights(sources, (3, 1, 2)), 1.5, 2
    )
    assert dict(rows(targets, "source", "target")) == pytest.approx(
        reference_targets(sizes)
    )


@pytest.mark.parametrize("broadcast_rows", [100, -1])
def test_copy_counts_match_exponentially_tilted_rates(
    corpus, table, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    epochs = {
        "thinned": 0.3,
        "repeated": 1.7,
        None: 1.0,
        "beyond reach": 9.0,
        "unlisted": 0.0,
    }
    documents = [
        (i, random_text(i, int(rng.lognormvariate(3, 1))), None, list(epochs)[i % 5])
        for i in range(3_000)
    ]
    measured_df = mixing.measure_documents(corpus(documents))
    sizes = dict(rows(mixing.source_sizes(measured_df)))
    targets = [
        (name, n_epochs * sizes[name]) for name, n_epochs in epochs.items() if n_epochs
    ]
    mix = mixing.fit_mix(
        measured_df, table("source string, target double", targets), max_copies=3
    )
    by_source = defaultdict(list)
    for row in mix.decide(measured_df).collect():
        by_source[row.source].append((row["size"], row.rate, row.copies))
    for name, n_epochs in epochs.items():
        size, rate, copies = np.array(by_source[name]).T
        assert size @ rate == pytest.approx(min(n_epochs, 3) * sizes[name], rel=2e-4)
        assert size @ copies == pytest.approx(min(n_epochs, 3) * sizes[name], abs=3)
        assert (np.floor(rate) <= copies).all() and (copies <= np.ceil(rate)).all()
        if name in ("thinned", "repeated"):
            is_uncapped = (size > 0) & (rate < 3)
            assert np.ptp(np.log(rate[is_uncapped]) / size[is_uncapped]) < 1e-9
            is_short = size < np.median(size)
            assert copies[is_short].mean() == pytest.approx(
                rate[is_short].mean(), abs=0.08
            )


def test_mixing_edge_case_rows_is_independent_of_partitioning(corpus):
    docs = corpus(EDGE_CASE_DOCUMENTS)
    measured_df = mixing.measure_documents(docs.repartition(7))
    decisions = queries.production_mix(measured_df).decide(measured_df).collect()
    assert len(decisions) == len(EDGE_CASE_DOCUMENTS)
    mixed_df = queries.production_mix(mixing.measure_documents(docs.coalesce(1))).apply(
        docs
    )
    assert mixed_df.columns == docs.columns
    assert sort_nulls_last(
        (row.doc_id, len(words(row.text))) for row in mixed_df.collect()
    ) == sort_nulls_last(
        (row.doc_id, row["size"]) for row in decisions for _ in range(row.copies)
    )
