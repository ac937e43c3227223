"""Test the quality classifier and language identification on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_table_rows, random_text
from tests.support import rows, write_data_dir
from yearloom.llm import queries
from yearloom.llm.language_id import (
    fit_language_model,
    fit_mixtures,
    identify_languages,
)
from yearloom.llm.quality_model import (
    STATISTICS,
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
)


def fold_index(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def language_model(spark, generated_dir):
    return fit_language_model(
        queries.read(spark, generated_dir).filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def mislabelled_dir(spark, tmp_path_factory):
    """Write the generated corpus with all held-out labels corrupted to detect label leakage."""
    documents = [
        {
            **row,
            "source": None,
            "lang": row["lang"] if fold_index(row["doc_id"], 5) else "xx",
        }
        for row in generate_table_rows()
    ]
    labels = [
        (row["doc_id"], row["quality"] ^ (fold_index(row["doc_id"], 3) == 1))
        for row in generate_table_rows("labels")
    ]
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string",
            documents[::-1],
        ),
        "labels": ("doc_id long, quality int", labels),
    }
    return write_data_dir(tmp_path_factory.mktemp("mislabelled"), tables)


def test_predicts_held_out_quality_without_label_leakage(
    spark, generated_dir, mislabelled_dir
):
    scored = rows(queries.quality_scores(spark, generated_dir))
    by_ridge = sorted((row[-1], row[2]) for row in scored)
    assert np.all(np.diff([score for _, score in by_ridge]) >= -1e-12)
    assert len({ridge for ridge, _ in by_ridge}) > 0.8 * len(scored)
    actual = [row[:-1] for row in scored]
    assert [row[:2] for row in actual] == [
        (i, fold_index(i, 3) == 1) for i in range(len(actual))
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )
    labels = {row["doc_id"]: row["quality"] for row in generate_table_rows("labels")}
    y_true, scores = np.array(
        [(labels[i], s) for i, held_out, s, _ in actual if held_out and i in labels]
    ).T
    assert (scores[y_true == 1] >= 0.5).mean() >= 0.97
    assert (scores[y_true == 0] < 0.5).mean() >= 0.9
    assert np.mean((scores - y_true) ** 2) < 0.02
    mislabelled_rows = rows(queries.quality_scores(spark, mislabelled_dir))
    assert [row[2] for row in mislabelled_rows] == pytest.approx(
        [row[2] for row in actual], abs=1e-6
    )


def test_document_statistics_for_short_and_null_text(table):
    df = table("text string", [("a b a b A1! #\nc.",), (None,)])
    null_stats, text_stats = (
        dict(zip(STATISTICS, row[0])) for row in rows(df.select(statistics()))
    )
    assert set(null_stats.values()) == {0}
    single_byte_stats = (
        "capitals",
        "digits",
        "prose_marks",
        "exclamations",
        "symbols",
        "line_ends",
    )
    assert text_stats == pytest.approx(
        {
            "words": np.log(8),
            "word_length": np.log1p(10 / 7),
            **dict.fromkeys(single_byte_stats, 1 / 16),
            "repeated_runs_of_1": 2 / 7,
            "repeated_runs_of_2": 1 / 7,
            "repeated_runs_of_5": 0,
        }
    )


def statistics():
    return document_statistics(col("text")).alias("statistics")


def test_learns_nonlinear_decision_boundary_independent_of_partitioning(table):
    sizes = np.geomspace(3, 1_500, 150).astype(int).tolist()
    texts = [
        (random_text(i, size), int(30 < size < 300)) for i, size in enumerate(sizes)
    ]
    examples = table("text string, label int", texts).select(statistics(), "label")
    models = [
        fit_quality_model(examples.repartition(n_partitions)) for n_partitions in (1, 5)
    ]
    np.testing.assert_allclose(models[0].weights, models[1].weights, atol=1e-6)
    scored = rows(examples.select(models[0].score("statistics"), "label"))
    assert np.mean([(score >= 0.5) == label for score, label in scored]) > 0.9


@pytest.mark.parametrize("label, score", [(None, 0.5), (0, 0.0), (1, 1.0)])
def test_quality_score_is_constant_with_fewer_than_two_classes(table, label, score):
    texts = table("text string, label int", [("some words", label), (None, label)])
    examples = texts.select(statistics(), "label")
    assert (
        rows(examples.select(fit_quality_model(examples).score("statistics")))
        == [(score,)] * 2
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), np.ones(3), rng.normal(size=(3, 5_000)))
    mapped = features.of(pa.array(points.tolist()))[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(mapped @ mapped.T, kernel, atol=0.05)


def test_isotonic_regression_pools_violators_by_weight():
    curve = fit_isotonic_curve(
        np.arange(4.0), np.array([0, 0.8, 0.4, 1]), np.array([1, 1, 3, 2])
    )
    np.testing.assert_allclose(curve, [[0, 1.75, 3], [0, 0.5, 1]])


def test_predicts_held_out_languages_without_label_leakage(
    spark, generated_dir, mislabelled_dir
):
    actual = rows(queries.language_predictions(spark, generated_dir))
    labels = {row["doc_id"]: row["lang"] for row in generate_table_rows()}
    assert [row[:2] for row in actual] == [
        (i, fold_index(i, 5) == 0) for i in sorted(labels)
    ]
    assert all(0 <= row[3] <= 1 for row in actual)
    assert (
        np.mean([lang == labels[i] for i, held_out, lang, *_ in actual if held_out])
        >= 0.98
    )
    assert rows(queries.language_predictions(spark, mislabelled_dir)) == actual


def test_estimates_language_proportions_in_multilingual_documents(
    corpus, language_model
):
    eval_ids = {
        row["doc_id"]
        for row in generate_table_rows("labels")
        if row["quality"] and row["doc_id"] % 2
    }
    texts = {
        lang: " ".join(
            r["text"]
            for r in generate_table_rows()
            if r["doc_id"] in eval_ids and r["lang"] == lang
        )
        for lang in ("de", "en", "fr")
    }
    documents = [
        (0, texts["de"][:3_000]),
        (1, f"{texts['en'][:1_000]} {texts['fr'][:3_000]}"),
        (2, f"{texts['de'][:2_500]} {texts['en'][:1_500]} {texts['fr'][:1_000]}"),
        (3, f"{texts['de'][:3_000]} {texts['fr'][:30]}"),
    ]
    actual = rows(
        identify_languages(corpus(documents), language_model), "doc_id", "languages"
    )
    expected = [
        {"de": 1},
        {"fr": 0.75, "en": 0.25},
        {"de": 0.5, "en": 0.3, "fr": 0.2},
        {"de": 1},
    ]
    for (_, languages), proportions in zip(actual, expected):
        assert [lang for lang, _ in languages] == list(proportions)
        assert dict(languages) == pytest.approx(proportions, abs=0.06)


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(1).random((200, 2))
    weights, log_likelihood = fit_mixtures(
        likelihoods, np.array([0, 200]), np.ones((1, 2), bool)
    )
    grid = np.linspace(0, 1, 1_001)
    grid_log_likelihoods = np.log(likelihoods @ np.array([grid, 1 - grid])).sum(axis=0)
    assert weights[0, 0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=0.002
    )
    assert log_likelihood[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.001)


def test_language_is_undetermined_only_for_text_without_letters(corpus, language_model):
    for row in identify_languages(
        corpus(EDGE_CASE_DOCUMENTS), language_model
    ).collect():
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in language_model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])


def test_language_is_undetermined_without_usable_training_data(corpus):
    docs = corpus([(1, "some words", None), (2, "12 34", "en")])
    assert (
        rows(identify_languages(docs, fit_language_model(docs)), "lang_pred")
        == [("und",)] * 2
    )


def test_rejects_oversized_language_model(corpus):
    with pytest.raises(ValueError, match="over 2 languages"):
        fit_language_model(
            corpus([(i, "text", str(i)) for i in range(3)]), bucket_bits=23
        )
