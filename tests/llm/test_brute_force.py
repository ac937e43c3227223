"""Check models, filters and reports against reference implementations without Spark or SQL."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.llm.support import DOCUMENTS_SCHEMA, generate_table_rows, random_text, words
from tests.llm.test_lines import reference_line_dedup, reference_quality_metrics
from tests.llm.test_mixing import reference_targets
from tests.llm.test_search import brute_force_top_k
from tests.llm.test_substring_dedup import expected_rows
from tests.support import rows, write_data_dir
from yearloom.llm import mixing, queries
from yearloom.llm.arrays import lengths_to_offsets
from yearloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    select_mixtures,
)
from yearloom.llm.quality_model import STATISTICS, fit_quality_model
from yearloom.llm.quality_rules import apply_quality_rules, assess_quality


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_deduplication_reports_match_reference(spark, generated_dir):
    documents = [(row["doc_id"], row["text"]) for row in generate_table_rows()]
    assert rows(queries.deduplicated_lines(spark, generated_dir)) == sorted(
        (doc_id, *counts, sha256(text))
        for doc_id, text, *counts in reference_line_dedup(documents, 40, 5)
    )
    assert rows(queries.deduplicated_passages(spark, generated_dir)) == sorted(
        (*stats, sha256(" ".join(retained_words)))
        for *stats, retained_words in expected_rows(documents, 35)
    )


def test_nearest_embeddings_match_brute_force(spark, generated_dir):
    vectors = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]])
        for row in generate_table_rows("embeddings")
    ]
    expected = brute_force_top_k(
        [row for row in vectors if row[0] % 20 == 0], vectors, 20
    )
    assert rows(queries.nearest_embeddings(spark, generated_dir)) == sorted(expected)


def test_quality_model_matches_dense_ridge_and_isotonic_regression(table):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, len(STATISTICS))) * np.arange(1, len(STATISTICS) + 1)
    labels = (points[:, 0] + rng.normal(size=300) > 0).astype(int)
    examples = table(
        "n int, statistics array<double>, label int",
        list(zip(range(300), points.tolist(), labels.tolist())),
    ).withColumns({name: lit("own") for name in ("fold", "score", "line", "sums")})
    model = fit_quality_model(
        examples.repartition(5), n_frequencies=16, penalties=[0.1]
    )
    folds = np.array(rows(examples, "n", pmod(xxhash64("statistics"), lit(5))))[:, 1]

    standardized = np.clip((points - points.mean(axis=0)) / points.std(axis=0), -4, 4)
    angles = standardized @ model.features.frequencies
    features = np.column_stack([np.cos(angles) / 4, np.sin(angles) / 4, np.ones(300)])

    def fit_predict_ridge(train_mask):
        design = np.vstack([features[train_mask], math.sqrt(0.1) * np.eye(33)])
        targets = np.append(labels[train_mask] - labels.mean(), np.zeros(33))
        return features @ np.linalg.lstsq(design, targets)[0] + labels.mean()

    out_of_fold_scores = np.choose(
        folds, [fit_predict_ridge(folds != fold) for fold in range(5)]
    ).round(3)
    levels = np.unique(out_of_fold_scores)
    cum_positives, cum_counts = (
        np.append(0, (out_of_fold_scores <= levels[:, None]) @ weights)
        for weights in (labels, np.ones(300))
    )
    isotonic = [
        max(
            (
                (cum_positives[i + 1 :] - cum_positives[a])
                / (cum_counts[i + 1 :] - cum_counts[a])
            ).min()
            for a in range(i + 1)
        )
        for i in range(len(levels))
    ]
    actual = rows(
        examples, "n", model.ridge_score("statistics"), model.score("statistics")
    )
    _, ridge_scores, scores = np.array(actual).T
    np.testing.assert_allclose(ridge_scores, fit_predict_ridge(folds >= 0), atol=1e-9)
    assert set(np.round(isotonic, 9)) == set(model.curve_probabilities.round(9))
    knot_probabilities = np.interp(model.curve_scores, levels, isotonic)
    assert scores == pytest.approx(
        np.interp(ridge_scores, model.curve_scores, knot_probabilities)
    )


def test_quality_filter_matches_per_host_line_count_reference(corpus):
    rng = random.Random(0)
    templates = [random_text(f"template {n}", 12) for n in range(25)]

    def make_page(page_id):
        boilerplate = rng.choices(
            templates, [1 / n for n in range(1, 26)], k=rng.randint(0, 9)
        )
        variants = [
            f" {rng.choice([line, line.upper()])}  {page_id}"
            for line in Counter(boilerplate)
        ]
        return "\n".join([random_text(page_id, rng.randint(0, 60)), "", *variants])

    documents = [
        (n, make_page(n), None, rng.choice(["a", "a", "b", None])) for n in range(240)
    ]
    documents += [(1_000 + n, *documents[n % 2][1:]) for n in range(30)]

    def normalize_line(line):
        return re.sub("[0-9]+", "0", " ".join(words(line)).lower())

    pages_by_host = defaultdict(set)
    pages_by_line = defaultdict(set)
    for _, text, _, host in documents:
        pages_by_host[host].add(text)
        for line in filter(words, text.split("\n")):
            pages_by_line[host, normalize_line(line)].add(text)
    expected = {}
    for doc_id, text, _, host in documents:
        max_pages = max(10, 0.01 * len(pages_by_host[host]))
        cleaned = "\n".join(
            line
            for line in text.split("\n")
            if len(pages_by_line[host, normalize_line(line)]) <= max_pages
        )
        is_depleted = cleaned != text and len(words(cleaned)) < max(
            20, len(words(text)) / 4
        )
        if not (reference_quality_metrics(text)[-1] or is_depleted):
            expected[doc_id] = cleaned
    assert 100 < len(expected) < len(documents) - 20
    assert (
        dict(rows(apply_quality_rules(corpus(documents)), "doc_id", "text")) == expected
    )
    keep_flags = rows(assess_quality(corpus(documents)), "doc_id", "kept")
    assert keep_flags == [(doc_id, doc_id in expected) for doc_id, *_ in documents]


def test_language_model_matches_reference_ngram_counts(corpus):
    documents = [
        (row["doc_id"], row["text"], row["lang"]) for row in generate_table_rows()[:60]
    ]
    counts = defaultdict(lambda: np.zeros(1_024))
    for _, text, lang in documents:
        normalized = "".join(
            f"{word} " for word in re.findall("[a-z\x80-\U0010ffff]+", text.lower())
        )
        padded = f"   {normalized}".encode()
        for stop in range(4, len(padded) + 1):
            for ngram in padded[stop - 2 : stop], padded[stop - 4 : stop]:
                counts[lang][
                    int.from_bytes(ngram, "big") * 0x9E3779B1 % 2**32 >> 22
                ] += 1
    frequencies = np.array(
        [counts[lang] / counts[lang].sum() for lang in sorted(counts)]
    )
    background = np.vstack([frequencies, np.full(1_024, 1 / 1_024)]).mean(axis=0)
    model = fit_language_model(corpus(documents), bucket_bits=10)
    assert list(model.languages) == sorted(counts)
    assert model.log_probabilities == pytest.approx(
        np.log(0.9 * frequencies + 0.1 * background)
    )


def test_language_selection_matches_exhaustive_subset_search():
    rng = np.random.default_rng(0)
    likelihoods_by_doc = []
    for _ in range(40):
        language_ids = rng.choice(4, rng.integers(1, 60), p=rng.dirichlet([0.4] * 4))
        likelihoods_by_doc.append(
            np.maximum(
                np.eye(4)[language_ids],
                rng.uniform(0.001, 0.02, (len(language_ids), 4)),
            )
        )

    def penalized_log_likelihood(likelihoods):
        weights = np.ones(likelihoods.shape[1])
        for _ in range(60):
            weights = (likelihoods * weights / (likelihoods @ weights)[:, None]).mean(
                axis=0
            )
        return np.log(likelihoods @ weights).sum() - 3 * len(weights) * math.log(
            1 + len(likelihoods)
        )

    subsets = [
        list(subset) for size in range(1, 5) for subset in combinations(range(4), size)
    ]
    mixtures = select_mixtures(
        np.vstack(likelihoods_by_doc),
        lengths_to_offsets(list(map(len, likelihoods_by_doc))),
        penalty=3,
    )
    assert set(np.count_nonzero(mixtures, axis=1)) >= {1, 2, 3}
    for doc_likelihoods, weights in zip(likelihoods_by_doc, mixtures):
        best_score = max(
            penalized_log_likelihood(doc_likelihoods[:, subset]) for subset in subsets
        )
        assert penalized_log_likelihood(
            doc_likelihoods[:, weights > 0]
        ) == pytest.approx(best_score)


def test_language_ties_are_broken_alphabetically(corpus):
    docs = corpus([(1, "the same words", "zz"), (2, "the same words", "aa")])
    predictions = identify_languages(docs, fit_language_model(docs))
    assert rows(predictions, "lang_pred") == [("aa",), ("aa",)]


def test_document_with_conflicting_quality_labels_trains_both_classes(spark, tmp_path):
    tables = {
        "documents": (DOCUMENTS_SCHEMA, [(0, random_text(0, 50))]),
        "labels": ("doc_id long, quality int", [(0, 0), (0, 1), (0, 1)]),
    }
    (actual,) = queries.quality_scores(
        spark, write_data_dir(tmp_path, tables)
    ).collect()
    assert not actual.held_out and actual.score == pytest.approx(0.5)


def test_mix_matches_bisection_and_priority_rounding_reference(spark, generated_dir):
    measured = mixing.measure_documents(queries.read(spark, generated_dir))
    by_source, sizes = defaultdict(list), Counter()
    for row in queries.production_mix(measured).decide(measured).collect():
        by_source[row.source].append((row["size"], row.draw, row.rate, row.copies))
        sizes[row.source] += row["size"]
    for source, target in reference_targets(sizes).items():
        size, draw, rate, copies = np.array(by_source[source]).T
        low, high = -1.0, 1.0
        for _ in range(100):
            tilt = (low + high) / 2
            expected_rate = np.exp(np.minimum(tilt * size, math.log(2)))
            low, high = (tilt, high) if expected_rate @ size < target else (low, tilt)
        assert np.abs(rate - expected_rate) @ size <= mixing.TOLERANCE * target + 0.1

        expected_copies, fraction = np.divmod(rate, 1)
        ranked = sorted(
            np.flatnonzero(fraction),
            key=lambda i: draw[i] / (1 - draw[i]) * (1 / fraction[i] - 1),
        )
        n_within_budget = np.sum(
            np.cumsum(size[ranked]) <= target - expected_copies @ size
        )
        selected, remaining = ranked[:n_within_budget], ranked[n_within_budget:]
        candidates = [selected, *([*selected, added] for added in remaining[1:])]
        candidates += [
            [i for i in ranked[: n_within_budget + 1] if i != removed]
            for removed in selected
            if remaining
        ]
        candidates += [ranked[: n_within_budget + 1]]
        rounded_up = min(
            candidates,
            key=lambda indices: abs(
                expected_copies @ size + size[indices].sum() - target
            ),
        )
        expected_copies[rounded_up] += 1
        assert abs(copies @ size - target) == pytest.approx(
            abs(expected_copies @ size - target)
        )
        assert np.sum(copies != expected_copies) <= 3
