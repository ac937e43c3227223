"""Vectorized word splitting and dictionary encoding for a batch of texts within a task."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from yearloom.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    take_segments,
    unpack_bytes,
)

WHITESPACE = " \t\n\v\f\r"
SPACE = ord(" ")


def byte_set(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


IS_WHITESPACE = byte_set(WHITESPACE)


class Words:
    """The words of a batch of texts, stored in order in a flat byte buffer.

    ``data`` holds each word followed by one space, and word ``i`` begins at ``starts[i]``, so any
    space-joined range of words is a slice of it. The words of text ``j`` range from ``bounds[j]``
    to ``bounds[j + 1]``. ``origins`` holds each word's byte offset in the original text buffer.
    """

    def __init__(self, texts: pa.Array, is_separator: np.ndarray = IS_WHITESPACE):
        raw_bytes, text_offsets = unpack_bytes(texts)
        padded = np.insert(raw_bytes, text_offsets[1:], SPACE)
        separator_mask = is_separator.take(padded)
        follows_separator = np.concatenate([[True], separator_mask])[:-1]
        word_starts = np.flatnonzero(follows_separator & ~separator_mask)
        np.putmask(padded, separator_mask, SPACE)
        self.data = padded[~(separator_mask & follows_separator)]
        self.starts = np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])
        self.bounds = np.searchsorted(
            word_starts, text_offsets + np.arange(len(text_offsets))
        )
        self.counts = np.diff(self.bounds)
        self.origins = word_starts - np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.origins)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array, each with its trailing space."""
        return pack_bytes(self.data, self.starts)

    def codes(self) -> np.ndarray:
        """Return each word's dictionary index. Indices are equal if and only if the words are."""
        return self.to_arrow().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        encoded = self.to_arrow().dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        return hashes[encoded.indices.to_numpy()]

    def byte_spans(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets in ``data`` of the word ranges ``[start, stop)``."""
        byte_starts = self.starts[start]
        return byte_starts, np.maximum(byte_starts, self.starts[stop] - 1)

    def joined(self, start: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Return the word ranges ``[start, stop)`` as strings joined by single spaces."""
        byte_starts, byte_ends = self.byte_spans(start, stop)
        lengths = byte_ends - byte_starts
        return pack_bytes(
            self.data[concat_ranges(byte_starts, lengths)], lengths_to_offsets(lengths)
        ).cast(pa.string())


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by its start position."""
    n_windows = max(0, len(hashes) - window_size + 1)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        combined += hashes[offset : offset + n_windows]
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> np.uint64(29)
    return combined


class TokenCache:
    """Caches the token ids of words or other text pieces to avoid re-encoding them.

    ``encode`` maps an array of ``bytes`` objects to their token ids and offsets. The cache is
    cleared once it holds more than ``max_pieces`` pieces, or six times as many ids.
    """

    def __init__(
        self,
        encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
        max_pieces: int = 600_000,
    ):
        self._encode = encode
        self._max_pieces = max_pieces
        self._clear()

    def _clear(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._ids, self._bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the offsets of each piece."""
        if len(self._slots) > self._max_pieces or len(self._ids) > 6 * self._max_pieces:
            self._clear()
        encoded = pieces.dictionary_encode()
        unique_pieces = encoded.dictionary.to_numpy(zero_copy_only=False)
        slots = np.fromiter(
            map(self._slots.get, unique_pieces, repeat(-1)),
            np.int64,
            len(unique_pieces),
        )
        misses = np.flatnonzero(slots < 0)
        if len(misses):
            ids, offsets = self._encode(unique_pieces[misses])
            slots[misses] = len(self._slots) + np.arange(len(misses))
            self._slots.update(zip(unique_pieces[misses], slots[misses].tolist()))
            self._bounds = np.concatenate([self._bounds, offsets[1:] + len(self._ids)])
            self._ids = np.concatenate([self._ids, ids], dtype=np.int32)
        return take_segments(self._ids, self._bounds, slots[encoded.indices.to_numpy()])
