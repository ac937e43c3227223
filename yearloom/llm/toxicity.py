"""Score documents for toxicity with a recurrent network over sliding windows.

Every window is scored and a document's score is pooled from its top few, so insults are not
diluted in long texts. Labels are document-level only: each training step finds the highest-scoring
windows in a batch of documents and trains on those. The network is fitted on a sample of bounded
size, and scoring is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    floor,
    log2,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from yearloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    concat_ranges,
    make_struct_array,
)
from yearloom.llm.corpus import make_text_udf, sanitize_text, with_struct_fields
from yearloom.llm.recurrent import Adam, Network, sigmoid
from yearloom.llm.subwords import Lexicon, Passages
from yearloom.sources.scratch import store

SAMPLE_BYTES = 12 * 2**20

# Per-row overhead counted against the sample budget, which also bounds the number of rows.
_ROW_BYTES = 256
_BANDS_PER_HALVING = 16
_WINDOWS_PER_BATCH = 512
# Multiplier on the network's learning rate, since embeddings are numerous and each is rarely seen.
_EMBEDDING_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class Hyperparameters:
    """Network architecture and training settings.

    Windows are measured in words. A document's logit is the mean of its top ``n_worst`` window
    logits. To bound its run time, a training step scores at most ``windows_per_visit`` windows per
    document. For longer documents, half are those with the most evidence and half are resampled
    from the rest.

    ``label_noise`` is the probability that a clean text is labelled toxic. Modelling it keeps the
    network from fitting spurious features of such texts, such as a repeated word.
    """

    window: int = 32
    stride: int = 16
    n_worst: int = 6
    lexicon_size: int = 1_000
    embedding_size: int = 8
    state_size: int = 16
    n_steps: int = 200
    clean_per_step: int = 24
    toxic_per_step: int = 8
    windows_per_visit: int = 256
    learning_rate: float = 0.02
    label_noise: float = 0.1
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be from 1 to the window's length, to miss no word"
            )
        if not 0 <= self.label_noise < 1:
            raise ValueError("the label noise must be at least 0 and below 1")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: a lexicon, its embedding table, and the recurrent network."""

    settings: Hyperparameters
    lexicon: Lexicon
    embeddings: np.ndarray
    network: Network

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Compute the output columns of :func:`score_toxicity` for a batch of texts."""
        passages = Passages(texts)
        width = self.settings.window
        inputs = self.lexicon.features(passages).embed(self.embeddings)
        starts, offsets = passages.window_starts(width, self.settings.stride)
        text_ids = segment_ids(offsets)
        logits = np.empty(len(starts))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            codes = passages.windows(text_ids[batch], starts[batch], width)
            logits[batch] = self.network.logits(inputs.take(codes, axis=0))
        top_windows, counts, doc_logits = _worst_windows(
            logits, offsets, self.settings.n_worst
        )
        return make_struct_array(
            score=sigmoid(doc_logits),
            worst_window=np.maximum(
                starts[top_windows[lengths_to_offsets(counts)[:-1]]], 0
            ),
            n_windows=np.diff(offsets),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, the starting word index of ``worst_window``, and ``n_windows``.

    Words are zero-indexed and split on whitespace and punctuation. Ties go to the earliest window.
    A null or empty text is scored as one empty window. The score is a probability under the class
    balance in the model's settings, not that of the corpus.
    """
    schema = "score double, worst_window long, n_windows long"
    return with_struct_fields(
        docs, make_text_udf(lambda: model.score_texts, schema)(col("text"))
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    settings: Hyperparameters = Hyperparameters(),
) -> ToxicityModel:
    """Fit a model to the documents that have a ``label`` from 0 to 1, joined on ``doc_id``.

    Training uses a :func:`labelled_sample` of at most ``sample_bytes``. Null ids and labels are
    dropped, and multiple labels for the same id or text are averaged. With no training examples,
    every score is 0.5. The result is deterministic regardless of input partitioning.
    """
    examples = labelled_sample(docs, labels, sample_bytes).toArrow().sort_by("text")
    return train(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), settings
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct, untruncated ``text`` with its ``label``, using half the budget per class.

    Documents are hashed by id into bands of geometrically decreasing size, so a corpus of any size
    has at most about a thousand bands. Band sizes are computed first and only bands that fit are
    selected, which guarantees the size limit. Only the sampled texts are shuffled.
    """
    valid_labels = labels.select("doc_id", col("label").cast("double")).dropna()
    uniform = (shiftrightunsigned(xxhash64("doc_id"), 11) + 0.5) / 2.0**53
    band = 2 * floor(-_BANDS_PER_HALVING * log2(uniform)) + (col("label") >= 0.5).cast(
        "int"
    )
    text = sanitize_text(col("text"))
    sizes = docs.select(
        "doc_id", (octet_length(text).cast("long") + _ROW_BYTES).alias("size")
    )
    banded = sizes.join(
        valid_labels.groupBy("doc_id").agg(avg("label").alias("label")), "doc_id"
    )
    banded = store(banded.withColumn("band", band), "labelled-sizes")

    remaining_bytes = [sample_bytes // 2] * 2
    selected_bands = []
    for band_id, size in sorted(
        banded.groupBy("band").sum("size").collect(), reverse=True
    ):
        if size <= remaining_bytes[band_id % 2]:
            remaining_bytes[band_id % 2] -= size
            selected_bands.append(band_id)
    sampled_labels = (
        banded.filter(col("band").isin(selected_bands))
        .select("doc_id", "label")
        .distinct()
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy(text.alias("text")).agg(avg("label").alias("label"))


def train(
    texts: pa.Array, labels: np.ndarray, settings: Hyperparameters = Hyperparameters()
) -> ToxicityModel:
    """Fit a model by backpropagation through time, initializing embeddings from their evidence."""
    rng = np.random.default_rng(settings.seed)
    passages = Passages(texts)
    lexicon = Lexicon.learn(passages, labels, settings.lexicon_size)
    embeddings = np.zeros((len(lexicon.evidence), settings.embedding_size), np.float32)
    embeddings[:, 0] = lexicon.evidence
    network = Network.untrained(2 * settings.embedding_size, settings.state_size, rng)
    quotas = (labels < 0.5, settings.clean_per_step), (
        labels >= 0.5,
        settings.toxic_per_step,
    )
    classes = [(np.flatnonzero(mask), quota) for mask, quota in quotas if mask.any()]

    features = lexicon.features(passages)
    starts, offsets = passages.window_starts(settings.window, settings.stride)
    evidence = features.embed(lexicon.evidence[:, None]).sum(axis=1)
    window_evidence = passages.window_sums(
        evidence, segment_ids(offsets), starts, settings.window
    )
    starts = starts[np.lexsort((-window_evidence, segment_ids(offsets)))]
    network_optimizer = Adam(network)
    embedding_optimizer = Adam([embeddings])
    for step in range(settings.n_steps if classes else 0):
        batch = np.concatenate(
            [rng.choice(members, quota) for members, quota in classes]
        )
        window_ids, n_windows = _sample_windows(
            batch, offsets, settings.windows_per_visit, rng
        )
        codes = passages.windows(
            np.repeat(batch, n_windows), starts[window_ids], settings.window
        )
        logits = [
            network.logits(
                features.take(chunk.ravel()).embed(embeddings).reshape(*chunk.shape, -1)
            )
            for chunk in np.array_split(
                codes, math.ceil(codes.shape[1] / _WINDOWS_PER_BATCH), axis=1
            )
        ]
        top_windows, counts, doc_logits = _worst_windows(
            np.concatenate(logits), lengths_to_offsets(n_windows), settings.n_worst
        )
        doc_grads = loss_gradient(doc_logits, labels[batch], settings.label_noise)
        logit_grads = np.repeat(doc_grads / counts / len(batch), counts)
        top_features = features.take(codes[:, top_windows].ravel())
        inputs = top_features.embed(embeddings).reshape(
            settings.window, len(top_windows), -1
        )
        network_grads, input_grads = network.gradients(
            inputs, logit_grads.astype(np.float32)
        )
        learning_rate = settings.learning_rate * (1 - step / settings.n_steps)
        network_optimizer.step(network_grads, learning_rate)
        embedding_grads = top_features.gradient(
            input_grads.reshape(len(top_features.words), -1), embeddings
        )
        embedding_optimizer.step(
            [embedding_grads], _EMBEDDING_LEARNING_RATE * learning_rate
        )
    return ToxicityModel(settings, lexicon, embeddings, network)


def loss_gradient(
    logits: np.ndarray, labels: np.ndarray, noise_rate: float
) -> np.ndarray:
    """Return the cross-entropy gradient, assuming ``noise_rate`` of clean texts are labelled toxic.

    This is the standard gradient, with each label weighted by the posterior probability that a
    text labelled toxic really is toxic.
    """
    p_toxic = sigmoid(logits)
    posterior = p_toxic / (noise_rate + (1 - noise_rate) * p_toxic) if noise_rate else 1
    return p_toxic - labels * posterior


def _sample_windows(
    batch: np.ndarray, offsets: np.ndarray, max_windows: int, rng: np.random.Generator
):
    """Return the indices and counts of up to ``max_windows`` windows per text.

    For texts over the limit, half are the leading windows and half are sampled from the rest.
    """
    total_counts = offsets[batch + 1] - offsets[batch]
    counts = np.minimum(total_counts, max_windows)
    indices = concat_ranges(np.zeros_like(counts), counts)
    n_available = np.repeat(total_counts, counts)
    is_random = (n_available > max_windows) & (indices >= max_windows // 2)
    indices[is_random] = rng.integers(max_windows // 2, n_available[is_random])
    return np.repeat(offsets[batch], counts) + indices, counts


def _worst_windows(logits: np.ndarray, offsets: np.ndarray, k: int):
    """Return the indices (highest first), count and mean of each text's top ``k`` logits."""
    counts = np.minimum(np.diff(offsets), k)
    top_k = np.lexsort((-logits, segment_ids(offsets)))[
        concat_ranges(offsets[:-1], counts)
    ]
    return (
        top_k,
        counts,
        segment_sums(logits[top_k], lengths_to_offsets(counts), float) / counts,
    )
