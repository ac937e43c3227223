"""Test the toxicity network, its input features and training sample. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    generate_table_rows,
    random_text,
)
from tests.support import rows
from yearloom.llm import queries
from yearloom.llm.recurrent import Network, sigmoid
from yearloom.llm.subwords import NGRAM_LENGTHS, Passages
from yearloom.llm.toxicity import (
    Hyperparameters,
    fit_toxicity_model,
    labelled_sample,
    loss_gradient,
    score_toxicity,
    train,
)

LABELS_SCHEMA = "doc_id long, label int"
FAST_SETTINGS = Hyperparameters(n_steps=40)


def make_text_with_phrase(seed, phrase, n_words=30):
    words = random_text(seed, n_words, vocabulary=200).split()
    words.insert(random.Random(seed).randint(0, n_words), phrase)
    return " ".join(words)


def predict_scores(model, texts):
    return model.score_texts(pa.array(texts)).field("score").to_numpy()


@pytest.fixture(scope="module")
def model():
    insults = [f"grumbl{suffix}" for suffix in ("ox", "er", "ish", "ard")]
    texts = [
        make_text_with_phrase(i, insults[i % 4] if i < 80 else "", 20 + i % 90)
        for i in range(300)
    ]
    return train(
        pa.array(texts),
        (np.arange(300) < 80).astype(float),
        Hyperparameters(n_steps=80),
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    return Network(
        *(rng.normal(size=weights.shape) for weights in Network.untrained(3, 4, rng))
    )


def test_network_matches_reference_bidirectional_gru(network):
    def run_gru(sequence, direction):
        state, states = np.zeros(4), []
        for x in sequence:
            x_proj = [
                x @ network.of_input[g, direction] + network.gate_bias[g, direction, 0]
                for g in range(3)
            ]
            reset, update = (
                sigmoid(x_proj[g] + state @ network.of_state[g, direction])
                for g in (0, 1)
            )
            candidate = np.tanh(
                x_proj[2] + reset * (state @ network.of_state[2, direction])
            )
            states.append(state := (1 - update) * state + update * candidate)
        return np.array(states)

    inputs = np.random.default_rng(1).normal(size=(6, 5, 3))
    heads = np.vstack(network.heads)
    for sequence, logit in zip(inputs.swapaxes(0, 1), network.logits(inputs)):
        hidden_states = np.hstack(
            [run_gru(sequence, 0), run_gru(sequence[::-1], 1)[::-1]]
        )
        pooled = np.average(
            hidden_states, axis=0, weights=np.exp(hidden_states @ heads[:, 0])
        )
        assert logit == pytest.approx(pooled @ heads[:, 1] + network.bias[0])


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    inputs = rng.normal(size=(5, 2, 3))
    logit_grads = rng.normal(size=2)
    weight_grads, input_grads = network.gradients(inputs, logit_grads)
    for values, gradient in zip([*network, inputs], [*weight_grads, input_grads]):
        for index in np.ndindex(values.shape):
            baseline = network.logits(inputs) @ logit_grads
            values[index] += 1e-7
            numerical_grad = (network.logits(inputs) @ logit_grads - baseline) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-4)


@pytest.mark.parametrize("noise", [0, 0.1])
@pytest.mark.parametrize("label", [0, 0.5, 1])
def test_loss_gradient_matches_finite_differences(noise, label):
    def compute_loss(logits):
        noisy_prob = noise + (1 - noise) * sigmoid(logits)
        return -label * np.log(noisy_prob) - (1 - label) * np.log(1 - noisy_prob)

    logits = np.linspace(-8, 8, 17)
    expected = (compute_loss(logits + 1e-5) - compute_loss(logits - 1e-5)) / 2e-5
    assert loss_gradient(logits, np.full(17, label), noise) == pytest.approx(
        expected, abs=1e-5
    )


def test_label_noise_suppresses_gradient_for_mislabeled_clean_text():
    logits = np.array([-8.0, -800.0])
    labels = np.ones(2)
    assert loss_gradient(logits, labels, 0) == pytest.approx([-1, -1], abs=0.01)
    assert loss_gradient(
        logits, labels, Hyperparameters().label_noise
    ) == pytest.approx([0, 0], abs=0.01)


def test_ngrams_cover_all_slices_of_space_padded_words():
    passages = Passages(pa.array([text or "" for text in EDGE_CASE_TEXTS]))
    padded_words = [b" " + word_bytes for word_bytes in passages.distinct.to_pylist()]
    for n in NGRAM_LENGTHS:
        actual = [
            pair
            for batch in passages.ngrams(n)
            for pair in zip(*(a.tolist() for a in batch))
        ]
        assert actual == [
            (word_id, int.from_bytes(word[start : start + n], "little"))
            for word_id, word in enumerate(padded_words)
            for start in range(len(word) - n + 1)
        ]


@pytest.mark.parametrize("n_words", [0, 1, 31, 32, 33, 48, 49, 200])
def test_batched_score_matches_per_window_scoring(model, n_words):
    words = make_text_with_phrase("windows", "grumblox", 300).split()[:n_words]

    def embed_word_at(position):
        single_word = Passages(
            pa.array([words[position] if 0 <= position < n_words else ""])
        )
        return model.lexicon.features(single_word).embed(model.embeddings)[:1]

    windows = [range(start, start + 32) for start in range(-16, n_words, 16)]
    logits = [
        model.network.logits(np.array(list(map(embed_word_at, window))))[0]
        for window in windows
    ]
    _, actual, _ = model.score_texts(
        pa.array(["before", " ".join(words), "after"])
    ).to_pylist()
    assert actual["score"] == pytest.approx(
        sigmoid(np.mean(sorted(logits)[-6:])), rel=1e-3
    )
    assert actual["n_windows"] == len(windows)


def test_subword_features_detect_unseen_insult_at_start_or_end(model, table):
    long_text = random_text("long", 40_000, vocabulary=200)
    texts = [long_text, f"GRUMBLING! {long_text}", f"{long_text} grumblest"]
    docs_df = table(DOCUMENTS_SCHEMA, list(enumerate(texts)))
    actual = rows(
        score_toxicity(docs_df, model), "doc_id", col("score") >= 0.5, "worst_window"
    )
    assert [is_toxic for _, is_toxic, _ in actual] == [False, True, True]
    assert actual[1][2] == 0 and actual[2][2] > 40_000 - 32


def test_learns_sparse_insults_in_long_training_texts():
    def make_long_text(seed, phrase):
        return " ".join(
            make_text_with_phrase(f"{seed} {part}", phrase, 3_000) for part in range(3)
        )

    texts = [make_long_text(i, "grumblox" if i % 2 else "") for i in range(40)]
    hyperparams = Hyperparameters(n_steps=60, windows_per_visit=16)
    fitted_model = train(pa.array(texts[:36]), np.arange(36) % 2.0, hyperparams)
    assert (predict_scores(fitted_model, texts[36:]) >= 0.5).tolist() == [
        False,
        True,
    ] * 2


def test_learns_word_order():
    phrases = ["not a fool you are", "you are a fool not"]
    texts = [make_text_with_phrase(i, phrases[i % 2], 10) for i in range(700)]
    labels = np.arange(700) % 2
    hyperparams = Hyperparameters(
        window=16, stride=8, clean_per_step=16, toxic_per_step=16
    )
    fitted_model = train(pa.array(texts[:600]), labels[:600].astype(float), hyperparams)
    assert (
        np.mean((predict_scores(fitted_model, texts[600:]) >= 0.5) == labels[600:])
        >= 0.95
    )


def test_sample_is_bounded_and_balanced_without_truncating_texts(corpus, table):
    texts = {i: random_text(i, 50) for i in range(600)} | {
        600: random_text("giant", 20_000)
    }
    labels_df = table(LABELS_SCHEMA, [(i, int(i % 10 == 0)) for i in texts])
    sample = labelled_sample(corpus(list(texts.items())), labels_df, 40_000).collect()
    assert {text for text, _ in sample} < set(texts.values())
    for class_id in 0, 1:
        assert (
            15_000
            < sum(len(text) + 256 for text, label in sample if label == class_id)
            <= 20_000
        )


def test_edge_case_documents_are_scored_regardless_of_partitioning(corpus, table):
    labels_df = table(
        LABELS_SCHEMA,
        [(0, 0), (1, 1), (2, None), (None, 1), (100, 1), (100, 0), (12, 1)],
    )
    colliding_columns = {
        name: lit("own") for name in ("label", "size", "band", "fields", "score")
    }
    docs_df = corpus(EDGE_CASE_DOCUMENTS).withColumns(colliding_columns)
    assert rows(labelled_sample(docs_df, labels_df, 10**6), "label") == [
        (0.5,),
        (0.5,),
        (0.5,),
        (1.0,),
    ]
    models = [
        fit_toxicity_model(docs_df.repartition(n), labels_df, settings=FAST_SETTINGS)
        for n in (1, 5)
    ]
    assert np.array_equal(models[0].network.heads, models[1].network.heads)
    scored_df = score_toxicity(docs_df, models[0]).filter(
        "score BETWEEN 0 AND 1 AND fields = 'own'"
    )
    assert rows(scored_df, "doc_id") == rows(docs_df, "doc_id")


def test_scores_default_to_one_half_without_training_examples(corpus, table):
    docs_df = corpus([(1, "Some text."), (2, None)])
    fitted_model = fit_toxicity_model(docs_df, table(LABELS_SCHEMA, []))
    assert rows(score_toxicity(docs_df, fitted_model), "score") == [(0.5,), (0.5,)]
    assert score_toxicity(corpus([]), fitted_model).collect() == []


def test_held_out_recall_meets_per_class_thresholds(spark, generated_dir):
    labels = {row["doc_id"]: row["toxic"] for row in generate_table_rows("labels")}
    scores = queries.toxicity_scores(spark, generated_dir).collect()
    assert len(scores) == len(generate_table_rows())
    held_out = [
        (labels[r.doc_id], r.predicted)
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    for class_id, min_recall in (0, 0.97), (1, 0.8):
        assert (
            np.mean([pred == class_id for label, pred in held_out if label == class_id])
            >= min_recall
        )
