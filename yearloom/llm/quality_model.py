"""Document quality scoring with calibrated kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel, so each partition reduces its labelled
documents to fixed-size normal equations, which are summed and solved once. Isotonic regression on
out-of-fold scores calibrates the output to a probability. Training uses all labelled rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from yearloom.llm.arrays import segment_ids, pack_rows, segment_sums, unpack_bytes
from yearloom.llm.corpus import make_text_udf
from yearloom.llm.words import Words, byte_set, rolling_hashes

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "capitals": byte_set(string.ascii_uppercase),
    "digits": byte_set(string.digits),
    "prose_marks": byte_set(_PROSE_PUNCTUATION),
    "exclamations": byte_set("!?"),
    "symbols": byte_set(string.punctuation) & ~byte_set(_PROSE_PUNCTUATION + "!?"),
    "line_ends": byte_set("\n"),
}
_NGRAM_SIZES = (1, 2, 5)

# The first two are log-scaled; the rest are fractions of a text's byte or word count.
STATISTICS = (
    "words",
    "word_length",
    *_BYTE_CLASSES,
    *(f"repeated_runs_of_{length}" for length in _NGRAM_SIZES),
)

_FOLDS = 5
# Calibration rounds out-of-fold scores and clips them to a range much wider than the labels'.
_SCORE_DIGITS, _SCORE_RANGE = 3, (-1.0, 2.0)
# Clip statistics to this many standard deviations, so an outlier stays similar to the most extreme
# training examples instead of having near-zero similarity to every example.
_MAX_DEVIATIONS = 4.0
_MIN_DEVIATION = 0.01


def document_statistics(text: Column) -> Column:
    """Compute the ``STATISTICS`` array over the full text. Null or empty text gives all zeros."""
    return make_text_udf(lambda: _compute_text_statistics, "array<double>")(text)


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    data, bounds = unpack_bytes(texts)
    words = Words(texts)
    n_bytes = np.maximum(np.diff(bounds), 1)
    n_words = np.maximum(words.counts, 1)
    word_bytes = np.diff(words.starts[words.bounds]) - words.counts
    hashes = words.hashes()
    text_ids = segment_ids(words.bounds)
    columns = [
        np.log1p(words.counts),
        np.log1p(word_bytes / n_words),
        *(
            segment_sums(mask.take(data), bounds) / n_bytes
            for mask in _BYTE_CLASSES.values()
        ),
        *(
            _count_repeated_ngrams(hashes, text_ids, size, len(texts)) / n_words
            for size in _NGRAM_SIZES
        ),
    ]
    return pack_rows(np.column_stack(columns))


def _count_repeated_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, ngram_size: int, n_texts: int
):
    """Count the word n-grams in each text that duplicate an earlier one, comparing by hash."""
    ngrams = rolling_hashes(hashes, ngram_size)
    start_ids = text_ids[: len(ngrams)]
    end_ids = text_ids[len(text_ids) - len(ngrams) :]
    keys = np.sort(
        (start_ids << 42 | (ngrams >> np.uint64(22)).astype(np.int64))[
            start_ids == end_ids
        ]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 42, minlength=n_texts)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Transform each statistics array into a feature vector, with the intercept last."""
        rows = (
            statistics.flatten().to_numpy().reshape(len(statistics), len(self.centre))
        )
        z_scores = np.clip(
            (rows - self.centre) / self.deviation, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(rows))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` over the features, with an isotonic calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Predict the probability of label 1 from a document's statistics."""

        def probability(arrays: pa.Array) -> pa.Array:
            raw_scores = self.features.of(arrays) @ self.weights
            return pa.array(
                np.interp(raw_scores, self.curve_scores, self.curve_probabilities)
            )

        return arrow_udf(probability, "double")(statistics)

    def ridge_score(self, statistics: Column) -> Column:
        """Return the uncalibrated score, which can break ties between equal probabilities."""

        def predict_raw(arrays: pa.Array) -> pa.Array:
            return pa.array(self.features.of(arrays) @ self.weights)

        return arrow_udf(predict_raw, "double")(statistics)


def fit_quality_model(
    examples: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 1.25,
    penalties: Sequence[float] = (1.0, 0.1, 0.01, 0.001),
    seed: int = 0,
) -> QualityModel:
    """Fit a model on rows with ``statistics`` and a ``label`` between 0 and 1.

    The input is scanned three times, so it should be materialised. Rows with a null in either
    column are dropped, and duplicate rows each count. With no examples every score is 0.5; with a
    single class every score is that class's label. ``bandwidth`` is the kernel bandwidth in
    standard deviations per statistic. The ridge penalty is selected from ``penalties`` by lowest
    out-of-fold error.
    """
    examples = examples.select("statistics", col("label").cast("double")).dropna()
    # Assign duplicate documents to the same fold to prevent leakage between folds.
    examples = examples.withColumn("fold", pmod(xxhash64("statistics"), lit(_FOLDS)))
    stat_cols = [col("statistics")[index] for index in range(len(STATISTICS))]
    count, prior, means, stddevs = examples.agg(
        F.count("*"),
        avg("label"),
        array(*map(avg, stat_cols)),
        array(*map(stddev_pop, stat_cols)),
    ).first()
    scale = 1 / (bandwidth * np.sqrt(len(STATISTICS)))
    features = FourierFeatures(
        centre=np.nan_to_num(np.array(means, float)),
        deviation=np.fmax(np.array(stddevs, float), _MIN_DEVIATION),
        frequencies=np.random.default_rng(seed).normal(
            0, scale, (len(stat_cols), n_frequencies)
        ),
    )
    if count == 0:
        return QualityModel(
            features, np.zeros(features.width), np.zeros(1), np.full(1, 0.5)
        )

    fold_equations = _normal_equations(examples, features)
    total_equations = fold_equations.sum(axis=0)
    identity = np.eye(features.width)

    def solve(equations: np.ndarray, penalty: float) -> np.ndarray:
        """Solve for the ridge weights, regularised towards predicting the mean label."""
        gram = equations[:, :-1]
        moments = equations[:, -1]
        return np.linalg.solve(
            gram + penalty * identity, moments + penalty * prior * identity[-1]
        )

    def out_of_fold_error(penalty: float) -> float:
        """Compute squared error, up to a constant, from the fold equations without a data scan."""
        fits = (
            (solve(total_equations - fold, penalty), fold) for fold in fold_equations
        )
        return sum(weights @ fold @ np.append(weights, -2) for weights, fold in fits)

    best_penalty = min(penalties, key=out_of_fold_error)
    cv_weights = np.array(
        [solve(total_equations - fold, best_penalty) for fold in fold_equations]
    )
    curve = fit_isotonic_curve(*_out_of_fold_counts(examples, features, cv_weights))
    return QualityModel(features, solve(total_equations, best_penalty), *curve)


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return each fold's Gram matrix ``X.T @ X`` with ``X.T @ y`` appended as the last column."""
    shape = _FOLDS, features.width, features.width + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [features.of(batch["statistics"]), batch["label"].to_numpy()]
            )
            for fold in range(_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        if sums.any():
            matrix_rows = sums.reshape(-1, shape[-1])
            yield pa.record_batch(
                {"line": np.arange(len(matrix_rows)), "sums": pack_rows(matrix_rows)}
            )

    partial_sums = examples.mapInArrow(sum_partition, "line long, sums array<double>")
    matrix_rows = dict(
        partial_sums.groupBy("line")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    return np.array(
        [matrix_rows[index].toArray() for index in sorted(matrix_rows)]
    ).reshape(shape)


def _out_of_fold_counts(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
):
    """Return each distinct rounded out-of-fold score with its mean label and row count."""

    def ridge_score(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        scores = (features.of(statistics) * weights[fold.to_numpy()]).sum(axis=1)
        return pa.array(np.clip(scores, *_SCORE_RANGE).round(_SCORE_DIGITS))

    score = arrow_udf(ridge_score, "double")("statistics", "fold").alias("score")
    counts = (
        examples.select(score, "label").groupBy("score").agg(avg("label"), F.count("*"))
    )
    return np.array(sorted(counts.collect())).T


def fit_isotonic_curve(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm and return each block's mean score and label."""
    blocks: list[np.ndarray] = []
    for block in np.column_stack([scores * counts, labels * counts, counts]):
        while blocks and blocks[-1][1] / blocks[-1][2] > block[1] / block[2]:
            block = block + blocks.pop()
        blocks.append(block)
    score_sums, label_sums, sizes = np.array(blocks).T
    return score_sums / sizes, label_sums / sizes
