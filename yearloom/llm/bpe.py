"""Byte-level BPE encoding and decoding with a vocabulary of merge ranks.

Both are column functions that need no shuffle. Each task pre-tokenizes its texts into pieces,
merges each distinct piece once, and serves repeats from a cache.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections.abc import Mapping
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from yearloom.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    chunk_slices,
    pack_bytes,
    pack_lists,
    pack_uint32,
    make_struct_array,
    take_segments,
    unpack_lists,
)
from yearloom.llm.corpus import make_text_udf, with_struct_fields
from yearloom.llm.pretokenizer import build_pretokenizer
from yearloom.llm.words import TokenCache

# Pieces up to this many bytes use the vectorized path, which does one merge per piece per pass.
SHORT_PIECE_BYTES = 64

_NO_MERGE = (1 << 31) - 1
# Candidate merges in a long piece are queued in blocks of this many bytes.
_BLOCK = 32


class Vocabulary:
    """A BPE vocabulary. A token's rank is its id, and lower ranks are merged first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)]
        self.token_lengths = np.array(list(map(len, tokens)))
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_bounds = lengths_to_offsets(self.token_lengths)
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        merges.append((np.iinfo(np.int64).max, _NO_MERGE))
        self._pairs, self._pair_ranks = map(np.array, zip(*merges))

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def digest(self) -> str:
        """Return a checksum of all tokens and their ranks."""
        return hashlib.sha256(
            self.token_bounds.tobytes() + self.token_bytes.tobytes()
        ).hexdigest()

    def merge(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly merge each piece's leftmost lowest-rank pair; return token ids and offsets.

        A piece already in the vocabulary maps to that token, even if merging would differ.
        """
        piece_ids = np.fromiter(
            map(self.ranks.get, pieces, repeat(-1)), np.int64, len(pieces)
        )
        is_long = (
            np.fromiter(map(len, pieces), np.int64, len(pieces)) > SHORT_PIECE_BYTES
        )
        exact_matches = np.flatnonzero(piece_ids >= 0)
        results = [(exact_matches, piece_ids[exact_matches])]
        results += self._merge_short(pieces, np.flatnonzero((piece_ids < 0) & ~is_long))
        for index in np.flatnonzero((piece_ids < 0) & is_long):
            ids = self._merge_long(pieces[index])
            results.append((np.full(len(ids), index), ids))
        piece_indices, ids = map(np.concatenate, zip(*results))
        lengths = np.bincount(piece_indices, minlength=len(pieces))
        return ids[np.argsort(piece_indices, kind="stable")], lengths_to_offsets(
            lengths
        )

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE
        )

    def _merge_short(self, pieces: np.ndarray, active: np.ndarray):
        """Yield the piece indices and token ids of the ``active`` pieces as they finish merging."""
        lengths = np.fromiter(map(len, pieces[active]), np.int64, len(active))
        ids = self.byte_ids[np.frombuffer(b"".join(pieces[active]), np.uint8)]
        # Merge rank of each token with the next one. Merges never cross a piece boundary.
        ranks = self._pair_rank(ids, np.roll(ids, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1])
            done = best >> 32 == _NO_MERGE
            drop_mask = np.repeat(done, lengths)
            yield np.repeat(active[done], lengths[done]), ids[drop_mask]
            merge_pos = best[~done] & 0xFFFFFFFF
            ids[merge_pos] = ranks[merge_pos]
            ranks[merge_pos - 1] = self._pair_rank(ids[merge_pos - 1], ids[merge_pos])
            ranks[merge_pos] = self._pair_rank(
                ids[merge_pos], ids.take(merge_pos + 2, mode="clip")
            )
            drop_mask[merge_pos + 1] = True
            ids, ranks = ids[~drop_mask], ranks[~drop_mask]
            active = active[~done]
            lengths = lengths[~done] - 1

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Merge one piece in near-linear time, using about 14 bytes of memory per input byte.

        Tokens form a linked list backed by 32-bit integer arrays, and each stores its merge rank
        with the next token. A heap holds only the lowest rank in each block.
        """
        size, get_rank = len(piece), self.ranks.get
        token_ends = array("i", range(1, size + 2))
        prev_starts = array("i", range(-1, size))

        def pair_rank(start: int) -> int:
            end = token_ends[token_ends[start]]
            return get_rank(piece[start:end], _NO_MERGE) if end <= size else _NO_MERGE

        def enqueue_block(block: int) -> None:
            rank = min(ranks[block * _BLOCK : (block + 1) * _BLOCK])
            if rank != queued_ranks[block]:
                queued_ranks[block] = rank
                if rank != _NO_MERGE:
                    heapq.heappush(heap, rank << 32 | block)

        ranks = array("i", map(pair_rank, range(size)))
        heap = []
        queued_ranks = array("i", [_NO_MERGE]) * -(-size // _BLOCK)
        for block in range(len(queued_ranks)):
            enqueue_block(block)
        while heap:
            rank, block = divmod(heapq.heappop(heap), 1 << 32)
            if queued_ranks[block] != rank:
                continue
            start = ranks.index(rank, block * _BLOCK)
            prev = max(prev_starts[start], 0)
            middle = token_ends[start]
            end = token_ends[middle]
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            ranks[prev], ranks[start] = pair_rank(prev), pair_rank(start)
            ranks[middle] = queued_ranks[block] = _NO_MERGE
            for dirty_block in {prev // _BLOCK, block, middle // _BLOCK}:
                enqueue_block(dirty_block)
        tokens = (
            piece[start:end] for start, end in zip(range(size), token_ends) if end
        )
        return np.fromiter(map(get_rank, tokens), np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each segment of ``ids`` to bytes."""
        in_range = (
            ids.dtype.kind == "i"
            and ((ids >= 0) & (ids < len(self.token_lengths))).all()
        )
        if not (in_range and self.token_lengths[ids].all()):
            raise ValueError("some ids are null or not in the vocabulary")
        data, token_offsets = take_segments(self.token_bytes, self.token_bounds, ids)
        return pack_bytes(data, token_offsets[offsets]).cast(pa.binary())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    offsets: bool = True,
    verify: bool = False,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize each text, adding token ``ids`` and their starting UTF-8 byte ``offsets``.

    There are no special tokens: text that looks like one is encoded as ordinary text. Null or empty
    text has no ids. Offsets are optional. With ``verify``, the same task decodes the ids and adds
    a ``round_trips`` column indicating whether the result matches the input.

    With ``as_bytes``, the ids are packed as little-endian unsigned 32-bit integers and a
    ``decoded`` bytes column is added. A separate :func:`decode` would need a second Python worker.
    """
    pretokenizer = build_pretokenizer()

    def make_encoder():
        cache = TokenCache(vocabulary.merge)

        def encode_texts(texts: pa.Array) -> pa.Array:
            pieces, text_piece_offsets = pretokenizer.split(texts)
            ids, piece_id_offsets = cache.encode(pieces)
            id_offsets = piece_id_offsets[text_piece_offsets]
            fields = {
                "ids": (
                    pack_uint32(ids, id_offsets)
                    if as_bytes
                    else pack_lists(ids, id_offsets)
                )
            }
            if offsets:
                byte_offsets = lengths_to_offsets(vocabulary.token_lengths[ids])
                relative_offsets = byte_offsets[:-1] - np.repeat(
                    byte_offsets[id_offsets[:-1]], np.diff(id_offsets)
                )
                fields["offsets"] = pack_lists(
                    relative_offsets.astype(np.int32), id_offsets
                )
            if as_bytes:
                fields["decoded"] = vocabulary.decode(ids, id_offsets)
            if verify:
                fields["round_trips"] = pc.equal(
                    vocabulary.decode(ids, id_offsets), texts
                )
            return make_struct_array(**fields)

        return encode_texts

    schema = f"ids {'binary' if as_bytes else 'array<int>'}"
    schema += ", offsets array<int>" if offsets else ""
    schema += (", decoded binary" if as_bytes else "") + (
        ", round_trips boolean" if verify else ""
    )
    return with_struct_fields(docs, make_text_udf(make_encoder, schema)(col("text")))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of ids to bytes, preserving null. Out-of-vocabulary ids raise an error.

    The result is binary because a partial token sequence can end mid-character.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        chunks = chunk_slices(sizes, CHUNK_BYTES // 4)
        decoded = [
            vocabulary.decode(*unpack_lists(id_lists[chunk])) for chunk in chunks
        ]
        result = pa.concat_arrays([pa.array([], pa.binary()), *decoded])
        if id_lists.null_count:
            is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
            return result.take(pa.array(np.arange(len(id_lists)), mask=is_null))
        return result

    return arrow_udf(decode_batch, "binary")(ids)
