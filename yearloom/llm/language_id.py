"""Language identification for documents that may mix several languages.

Each language has a distribution over hashed byte n-grams, estimated from all labelled texts. A
document is modelled as a sequence of short spans, each drawn from one language.
Expectation-maximisation (EM) finds the mixture weights that maximise the likelihood of the spans,
and a language is included only if it improves that likelihood by more than a penalty.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yearloom.functions.columns import column
from yearloom.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    segment_sums,
    concat_ranges,
    make_struct_array,
    take_segments,
    text_chunks,
)
from yearloom.llm.corpus import make_text_udf, sanitize_text, with_struct_fields
from yearloom.llm.words import SPACE, Words, byte_set

UNDETERMINED = "und"
# The model is sent to every task, so languages times buckets is capped at this value (64 MB).
MAX_MODEL_CELLS = 1 << 24

_ORDERS = (2, 4)
_SPAN_BYTES = 32
_IS_SEPARATOR = (np.arange(256) < 128) & ~byte_set(string.ascii_letters)
# Interpolation weight of the mean distribution over all languages; avoids zero probabilities.
_SMOOTHING = 0.1
# The odds that a span is noise, such as an address, and carries no language signal.
_NOISE = 1e-3
_TOLERANCE = 1e-4

_RESULT_SCHEMA = (
    "struct<lang_pred: string, score: double, languages: array<struct<{}>>>".format(
        "lang: string, share: double"
    )
)


@dataclass(frozen=True)
class LanguageModel:
    """The model's sorted ``languages`` and their log-probabilities for each n-gram bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    bucket_bits: int


def fit_language_model(
    docs: DataFrame, lang_column: str = "lang", bucket_bits: int = 17
) -> LanguageModel:
    """Fit an n-gram model on all texts that contain a letter and have a non-null ``lang_column``.

    Duplicate rows are counted each time. Raises ``ValueError`` if there are more languages than
    ``MAX_MODEL_CELLS`` allows (128 by default); lower ``bucket_bits`` to allow more.
    """
    labelled = docs.filter(column(lang_column).isNotNull()).select(
        column(lang_column).cast("string").alias("lang"),
        sanitize_text(col("text")).alias("text"),
    )
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    labels = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(labels) > max_languages:
        raise ValueError(f"there are over {max_languages} languages; lower bucket_bits")
    label_to_index = {label: index for index, label in enumerate(labels)}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(1 << bucket_bits, np.int64))
        for batch in batches:
            batch = batch.filter(_has_letter(batch["text"]))
            for label in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], label))
                for chunk in text_chunks(texts):
                    for buckets in _ngram_buckets(texts[chunk], bucket_bits)[0]:
                        counts[label.as_py()] += np.bincount(
                            buckets, minlength=1 << bucket_bits
                        )
        for label, bucket_counts in counts.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": label_to_index[label] << bucket_bits | nonzero,
                    "n": bucket_counts[nonzero],
                }
            )

    partial_counts = labelled.mapInArrow(count_partition, "cell long, n long")
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(labels), 1 << bucket_bits))
    counts.ravel()[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    observed = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 0.5**bucket_bits) / (len(observed) + 1)
    log_probs = np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING * background).astype(
        np.float32
    )
    return LanguageModel(
        tuple(labels[index] for index in observed), log_probs, bucket_bits
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Add ``languages`` with their shares, largest first, and the primary one as ``lang_pred``.

    Each additional language must improve the log-likelihood by ``penalty`` times the logarithm of
    the span count. ``score`` is the probability that a span is in the primary language, so it is
    low for mixed or ambiguous texts. Ties go to the first language by name. Null texts, texts with
    no letters and, if the model is empty, all texts are labelled ``und`` with score 0.
    """
    identify_udf = make_text_udf(
        lambda: lambda texts: _identify_batch(texts, model, penalty), _RESULT_SCHEMA
    )
    return with_struct_fields(docs, identify_udf(col("text")))


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _ngram_buckets(
    texts: pa.Array, bucket_bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket of the n-gram ending at each byte, per order, and the text offsets.

    Texts are normalised to lowercase, single-spaced words without ASCII digits or punctuation.
    """
    words = Words(pc.utf8_lower(texts), _IS_SEPARATOR)
    offsets = words.starts[words.bounds]
    ngrams = np.zeros(len(words.data), np.uint32)
    buckets = []
    for lag in range(max(_ORDERS)):
        lagged_bytes = np.roll(words.data, lag).astype(np.uint32)
        lagged_bytes[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))] = (
            SPACE
        )
        ngrams |= lagged_bytes << np.uint32(8 * lag)
        if lag + 1 in _ORDERS:
            buckets.append(
                (ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - bucket_bits)).astype(
                    np.intp
                )
            )
    return buckets, offsets


def _span_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's language likelihoods relative to its maximum, and span offsets by text."""
    buckets, offsets = _ngram_buckets(texts, model.bucket_bits)
    sizes = np.diff(offsets)
    n_spans = np.maximum(sizes // _SPAN_BYTES, 1)
    text_ids = np.repeat(np.arange(len(texts)), n_spans)
    starts = (
        offsets[text_ids]
        + concat_ranges(np.zeros_like(n_spans), n_spans)
        * sizes[text_ids]
        // n_spans[text_ids]
    )
    log_likelihoods = np.column_stack(
        [
            np.add.reduceat(
                sum(log_probs.take(order_buckets) for order_buckets in buckets), starts
            )
            for log_probs in model.log_probabilities
        ]
    ).astype(float)
    # Each byte appears in sum(_ORDERS) n-grams, so divide to count it only once.
    log_ratios = (log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)) / sum(
        _ORDERS
    )
    return np.exp(log_ratios) + _NOISE, lengths_to_offsets(n_spans)


def _mean_posteriors(likelihoods: np.ndarray, offsets: np.ndarray, weights: np.ndarray):
    """Run one EM step and return the span posteriors averaged per text."""
    n_spans = np.diff(offsets)
    joint = likelihoods * np.repeat(weights, n_spans, axis=0)
    return (
        segment_sums(joint / joint.sum(axis=1, keepdims=True), offsets, float)
        / n_spans[:, None]
    )


def fit_mixtures(likelihoods: np.ndarray, offsets: np.ndarray, allowed: np.ndarray):
    """Fit each text's mixture of ``allowed`` languages and return its weights and log-likelihood.

    Convergence is checked per text, so the result does not depend on other texts in the batch.
    """
    weights = allowed / allowed.sum(axis=1, keepdims=True)
    active = np.flatnonzero(allowed.sum(axis=1) > 1)
    while len(active):
        updated = _mean_posteriors(
            *take_segments(likelihoods, offsets, active), weights[active]
        )
        delta = np.abs(updated - weights[active]).max(axis=1)
        weights[active] = updated
        active = active[delta > _TOLERANCE]
    mixture_likelihoods = (
        likelihoods * np.repeat(weights, np.diff(offsets), axis=0)
    ).sum(axis=1)
    return weights, segment_sums(np.log(mixture_likelihoods), offsets, float)


def select_mixtures(
    likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each text's weights for the language subset with the best penalised likelihood.

    The candidates are the top-k languages of the full mixture. That mixture's likelihood is an
    upper bound, so the search stops once even it cannot offset the penalty for another language.
    """
    n_texts = len(offsets) - 1
    n_languages = likelihoods.shape[1]
    best_weights, upper_bound = fit_mixtures(
        likelihoods, offsets, np.ones((n_texts, n_languages), bool)
    )
    ranks = np.argsort(np.argsort(-best_weights, axis=1, kind="stable"), axis=1)
    language_cost = penalty * np.log1p(np.diff(offsets))
    best_scores = np.full(n_texts, -np.inf)
    for k in range(1, n_languages + 1):
        active = np.flatnonzero(upper_bound - k * language_cost > best_scores)
        if not len(active):
            break
        segments = take_segments(likelihoods, offsets, active)
        weights, log_likelihood = fit_mixtures(*segments, ranks[active] < k)
        scores = log_likelihood - k * language_cost[active]
        improved = scores > best_scores[active]
        best_weights[active[improved]], best_scores[active[improved]] = (
            weights[improved],
            scores[improved],
        )
    return best_weights


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    n_languages = len(model.languages)
    weights = np.zeros((len(texts), n_languages))
    scores = np.zeros(len(texts))
    predictions = np.full(len(texts), n_languages)
    valid_indices = np.flatnonzero(_has_letter(texts))
    if n_languages and len(valid_indices):
        likelihoods, offsets = _span_likelihoods(texts.take(valid_indices), model)
        weights[valid_indices] = select_mixtures(likelihoods, offsets, penalty)
        predictions[valid_indices] = weights[valid_indices].argmax(axis=1)
        # Smooth with a one-span pseudocount split across all languages; it matters for short texts.
        smoothed_counts = (
            weights[valid_indices] * np.diff(offsets)[:, None] + 1 / n_languages
        )
        posteriors = _mean_posteriors(likelihoods, offsets, smoothed_counts)
        scores[valid_indices] = posteriors[
            np.arange(len(valid_indices)), predictions[valid_indices]
        ]
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())
    order = np.argsort(-weights, axis=1, kind="stable")
    ranked = np.take_along_axis(weights, order, axis=1)
    detected = make_struct_array(
        lang=labels.take(order[ranked > 0]), share=ranked[ranked > 0]
    )
    languages = pack_lists(detected, lengths_to_offsets((ranked > 0).sum(axis=1)))
    return make_struct_array(
        lang_pred=labels.take(predictions), score=scores, languages=languages
    )
