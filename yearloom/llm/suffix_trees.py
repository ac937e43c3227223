"""Task-local steps of substring deduplication: selecting suffixes and traversing a subtree."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from yearloom.llm.arrays import pad_segments, concat_ranges
from yearloom.llm.words import Words, rolling_hashes


class Anchors(NamedTuple):
    """The start positions of the selected suffixes, as indices into all words of a batch.

    The windows that selected an anchor together span the word range ``[first, stop)``.
    """

    position: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    seed_hash: np.ndarray
    bounds: np.ndarray


def find_anchors(words: Words, window: int, seed_words: int) -> Anchors:
    """Find each window's minimizer: its leftmost run of ``seed_words`` words with the lowest hash.

    The choice depends only on the window's contents, so identical windows have an anchor at the
    same offset. Adjacent windows usually share an anchor.
    """
    seed_hashes = rolling_hashes(words.hashes(), seed_words)
    index_mask = np.uint64(0xFFFFFFFF)
    rolling_min = seed_hashes & ~index_mask | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    span = 1
    seeds_per_window = window - seed_words + 1
    while span < seeds_per_window:
        step = min(span, seeds_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span += step
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    minimizers = (rolling_min[starts] & index_mask).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
    run_ends = np.flatnonzero(np.diff(minimizers, append=-1))
    positions = minimizers[run_starts]
    offsets = np.searchsorted(positions, words.bounds)
    return Anchors(
        positions,
        starts[run_starts],
        starts[run_ends] + window,
        seed_hashes[positions],
        offsets,
    )


class Subtree:
    """The suffix tree of a group of suffixes, stored as a suffix array and an LCP array.

    ``leaves`` lists the suffixes in traversal order, and ``branch_depths[i]`` is the depth in
    words of the lowest common ancestor of leaves ``i`` and ``i + 1``.
    """

    def __init__(self, symbols: np.ndarray):
        self.leaves = _lexicographic_order(symbols)
        self.branch_depths = _common_prefix_lengths(symbols[self.leaves])

    def nodes_at(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves under internal nodes at exactly this depth, and each leaf's node id."""
        node_ids = np.concatenate([[0], np.cumsum(self.branch_depths < depth)])
        is_branching = np.zeros(len(node_ids), bool)
        is_branching[node_ids[1:][self.branch_depths == depth]] = True
        return self.leaves[is_branching[node_ids]], node_ids[is_branching[node_ids]]


def repeat_reach(
    before: pa.Array, after: pa.Array, occurrences: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeats of ``window`` or more words extend left and right of each suffix start.

    Each suffix is described by the words ``before`` and ``after`` its start and by its number of
    ``occurrences``. The leaves under an internal node share a right-maximal repeat. Sorting them
    by left context puts each next to the leaf that gives its longest left extension, which makes
    the repeat maximal. A suffix that occurs more than once counts as a node at its full depth.
    """
    left = _encode_words(before, backwards=True)
    right = _encode_words(after, backwards=False)
    left_len, right_len = (
        np.count_nonzero(side, axis=1) * (occurrences > 1) for side in (left, right)
    )
    tree = Subtree(right)
    left_rank = np.argsort(_lexicographic_order(left))
    for depth in np.unique(
        tree.branch_depths[tree.branch_depths >= window - left.shape[1]]
    ):
        leaves, node_ids = tree.nodes_at(depth)
        leaves = leaves[np.lexsort((left_rank[leaves], node_ids))]
        extension = _common_prefix_lengths(left[leaves])
        is_repeat = (node_ids[1:] == node_ids[:-1]) & (extension + depth >= window)
        for matches in (leaves[:-1][is_repeat], leaves[1:][is_repeat]):
            left_len[matches] = np.maximum(left_len[matches], extension[is_repeat])
            right_len[matches] = np.maximum(right_len[matches], depth)
    return left_len, right_len


def _encode_words(texts: pa.Array, backwards: bool) -> np.ndarray:
    """Encode each text as a zero-padded row of 1-based word codes."""
    words = Words(texts)
    symbols = words.codes() + 1
    width = words.counts.max(initial=1)
    if backwards:
        return pad_segments(symbols[::-1], len(words) - words.bounds[::-1], width)[::-1]
    return pad_segments(symbols, words.bounds, width)


def _lexicographic_order(symbols: np.ndarray) -> np.ndarray:
    """Return indices that sort the rows bytewise, so rows with a common prefix are adjacent."""
    as_bytes = np.ascontiguousarray(symbols).view(
        f"S{symbols.itemsize * symbols.shape[1]}"
    )
    return np.argsort(as_bytes.ravel())


def _common_prefix_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in words, of each pair of adjacent rows."""
    is_match = (symbols[1:] == symbols[:-1]) & (symbols[1:] != 0)
    return np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
