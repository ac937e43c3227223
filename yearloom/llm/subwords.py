"""Sliding word windows over texts, with word and character n-gram features for each word.

A batch's distinct words are looked up and embedded once, however many windows contain them. An
n-gram is three to eight bytes of a space-padded word, so its bytes form an exact 64-bit key.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from yearloom.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    take_segments,
    unpack_bytes,
)
from yearloom.llm.words import SPACE, WHITESPACE, Words, byte_set

NGRAM_LENGTHS = range(3, 9)

# Don't split on apostrophes or on symbols that replace letters in obfuscated words.
_SEPARATORS = byte_set(WHITESPACE + string.punctuation) & ~byte_set("'*@$")
# The first two embeddings are reserved for window padding and out-of-vocabulary words.
_FILLING, _UNKNOWN, _N_RESERVED = 0, 1, 2
# Additive smoothing: this pseudocount is added to both classes to shrink each feature's evidence.
_SMOOTHING_COUNT = 8
_FILTER_BITS = 20


class Passages:
    """Lowercased, tokenized texts, dictionary-encoded as ``codes`` into the ``distinct`` words."""

    def __init__(self, texts: pa.Array):
        words = Words(pc.utf8_lower(texts), _SEPARATORS)
        encoded = words.to_arrow().dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary
        self.bounds = words.bounds

    def window_starts(self, width: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start within its text, and the offsets of each text's windows.

        Windows extend past both ends, so a text's first and last words appear in as many windows
        as the others. A text with no words has one window.
        """
        overlap = width - stride
        offsets = lengths_to_offsets(
            np.maximum(-(-(np.diff(self.bounds) + overlap) // stride), 1)
        )
        return (
            np.arange(offsets[-1]) - offsets[segment_ids(offsets)]
        ) * stride - overlap, offsets

    def windows(
        self, text_ids: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a (time step, window) matrix of word codes, padded with ``len(distinct)``."""
        positions = self.bounds[text_ids] + starts + np.arange(width)[:, None]
        in_bounds = (positions >= self.bounds[text_ids]) & (
            positions < self.bounds[text_ids + 1]
        )
        codes = np.full(positions.shape, len(self.distinct), np.int32)
        codes[in_bounds] = self.codes[positions[in_bounds]]
        return codes

    def window_sums(
        self, values: np.ndarray, text_ids: np.ndarray, starts: np.ndarray, width: int
    ):
        """Sum ``values``, indexed by word code, over the words of each window."""
        prefix_sums = np.append(0, values[self.codes].cumsum())
        text_starts = self.bounds[text_ids]
        stops = np.minimum(text_starts + starts + width, self.bounds[text_ids + 1])
        return prefix_sums[stops] - prefix_sums[text_starts + np.maximum(starts, 0)]

    def word_keys(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def ngrams(self, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word code and key of every n-gram of the given length, in bounded chunks."""
        data, offsets = unpack_bytes(self.distinct)
        padded = np.concatenate(
            [[SPACE], data, np.zeros(8, int)], dtype=np.uint8, casting="unsafe"
        )
        uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
        word_codes = np.repeat(
            np.arange(len(self.distinct), dtype=np.int32), np.diff(offsets)
        )
        n_positions = len(data) - length + 2
        for start in range(0, n_positions, CHUNK_BYTES):
            stop = min(start + CHUNK_BYTES, n_positions)
            first = word_codes[start:stop]
            last = word_codes[start + length - 2 : stop + length - 2]
            same_word = first == last
            yield first[same_word], uint64_view[start:stop][same_word] & np.uint64(
                (1 << 8 * length) - 1
            )


class KeySet:
    """A set of 64-bit keys with a small Bloom filter that rejects most misses before searching."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._might_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._might_hold[self._slots(keys)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matches in ``keys`` and in ``self.keys``, which must be sorted."""
        candidates = np.flatnonzero(self._might_hold.take(self._slots(keys)))
        positions = np.searchsorted(self.keys, keys[candidates])
        is_match = self.keys.take(positions, mode="clip") == keys[candidates]
        return candidates[is_match], positions[is_match]

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        hashes = keys * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


class Features(NamedTuple):
    """The word embedding index and the n-gram embedding indices for each word code."""

    words: np.ndarray
    ngrams: np.ndarray
    bounds: np.ndarray

    def take(self, codes: np.ndarray) -> Features:
        return Features(
            self.words[codes], *take_segments(self.ngrams, self.bounds, codes)
        )

    def embed(self, embeddings: np.ndarray) -> np.ndarray:
        """Concatenate each code's word embedding with the scaled sum of its n-gram embeddings."""
        ngram_sums = segment_sums(
            embeddings[self.ngrams], self.bounds, embeddings.dtype
        )
        return np.hstack([embeddings[self.words], ngram_sums / len(NGRAM_LENGTHS)])

    def gradient(self, input_grads: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from the output of :meth:`embed` to the embeddings."""
        word_grads, ngram_grads = np.hsplit(input_grads, 2)
        grads = np.zeros_like(embeddings)
        np.add.at(grads, self.words, word_grads)
        np.add.at(
            grads,
            self.ngrams,
            ngram_grads[segment_ids(self.bounds)] / len(NGRAM_LENGTHS),
        )
        return grads


class Lexicon(NamedTuple):
    """The vocabulary of embedded words and n-grams, with each one's ``evidence`` for label 1."""

    words: KeySet
    ngrams: KeySet
    evidence: np.ndarray

    @classmethod
    def learn(cls, passages: Passages, labels: np.ndarray, size: int) -> Lexicon:
        """Build the vocabulary from labelled passages.

        Keeps up to ``size`` each of the most frequent words, the most predictive words, and the
        most predictive n-grams of each length.

        Evidence is a feature's log count ratio between the classes (Wang and Manning, 2012).
        Low-evidence features share an embedding so that the model cannot memorize documents.
        """
        n_distinct = len(passages.distinct)
        pairs = np.sort(segment_ids(passages.bounds) * n_distinct + passages.codes)
        text_ids, word_codes = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], max(n_distinct, 1)
        )
        doc_freq = np.bincount(word_codes, minlength=n_distinct)
        pos_doc_freq = np.bincount(word_codes, labels[text_ids], n_distinct)
        pos_rate = (pos_doc_freq.sum() + 1) / (doc_freq.sum() + 2)

        def select_features(codes: np.ndarray, keys: np.ndarray, n_frequent: int = 0):
            keys, feature_ids = np.unique(keys, return_inverse=True)
            count, pos_count = (
                np.bincount(feature_ids, freq[codes])
                for freq in (doc_freq, pos_doc_freq)
            )
            evidence = np.log(pos_count / pos_rate + _SMOOTHING_COUNT) - np.log(
                (count - pos_count) / (1 - pos_rate) + _SMOOTHING_COUNT
            )
            predictive = np.argsort(-evidence, kind="stable")[:size]
            frequent = np.argsort(-count, kind="stable")[:n_frequent]
            selected = np.union1d(predictive[evidence[predictive] > 1], frequent)
            return keys[selected], np.maximum(evidence[selected] - 1, 0)

        words, word_evidence = select_features(
            np.arange(n_distinct), passages.word_keys(), size
        )
        by_length = [(words[:0], word_evidence[:0])]
        for length in NGRAM_LENGTHS:
            if chunks := list(passages.ngrams(length)):
                by_length.append(select_features(*map(np.concatenate, zip(*chunks))))
        ngrams, ngram_evidence = map(np.concatenate, zip(*by_length))
        order = np.argsort(ngrams)
        evidence = np.concatenate(
            [np.zeros(_N_RESERVED), word_evidence, ngram_evidence[order]]
        )
        return cls(KeySet(words), KeySet(ngrams[order]), evidence)

    def features(self, passages: Passages) -> Features:
        """Return the features of each distinct word, followed by those of the padding code."""
        words = np.append(np.full(len(passages.distinct), _UNKNOWN), _FILLING)
        matches, positions = self.words.find(passages.word_keys())
        words[matches] = _N_RESERVED + positions
        hits = [(matches[:0], positions[:0])]
        for length in NGRAM_LENGTHS:
            for word_codes, keys in passages.ngrams(length):
                matches, positions = self.ngrams.find(keys)
                hits.append(
                    (
                        word_codes[matches],
                        _N_RESERVED + len(self.words.keys) + positions,
                    )
                )
        word_codes, ngrams = map(np.concatenate, zip(*hits))
        offsets = lengths_to_offsets(np.bincount(word_codes, minlength=len(words)))
        return Features(words, ngrams[np.argsort(word_codes, kind="stable")], offsets)
