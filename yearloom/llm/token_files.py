"""Read and write a corpus as flat files of token ids that a trainer can memory-map.

A folder holds one *shard* per Spark partition, in ascending order of ``doc_id``:

``<shard>.bin``    the token ids of all documents, as little-endian unsigned 16 or 32-bit integers
``<shard>.idx``    unsigned 64-bit token offsets: one per document, plus the end offset
``<shard>.docs``   the document ids, as signed 64-bit integers
``manifest.json``  the token dtype, and each shard's name, counts and ``base``

A shard's base is the number of tokens in all preceding shards, so the concatenated ``.bin`` files
form one stream, in which a document starts at its shard's base plus its offset. Each task attempt
writes under a unique name and the manifest is committed last, so retries never expose partial
data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import accumulate, chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from yearloom.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    pack_lists,
    pack_uint32,
    text_chunks,
)
from yearloom.llm.corpus import ROW_KEY, cache_per_worker, row_hash, sanitize_text
from yearloom.llm.words import SPACE, TokenCache, Words
from yearloom.sources.filesystem import Folder

MANIFEST = "manifest.json"

_SHARD_SCHEMA = "number int, name string, documents long, null_ids long, tokens long"
_WORDS_PER_ENCODE_CALL = 250
# About 180 MB per Python worker.
_MAX_CACHED_WORDS = 1_300_000
_IDS_PER_BATCH = 1 << 20
_PROBE_TEXT = " Two  words,\tthen\n\n12 more: it's the end. "


class TextEncoder:
    """A wrapper that applies a ``tokenizers`` tokenizer without special tokens or truncation.

    With ``by_word``, token ids are cached per word. This is several times faster, and gives the
    same ids as long as the tokenizer splits on whitespace and discards it.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache = (
            TokenCache(_word_encoder(self.tokenizer), _MAX_CACHED_WORDS)
            if by_word
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        if self._cache is None:
            id_lists = [self.encode_whole(text) for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(id_lists), np.int32
            ), lengths_to_offsets(list(map(len, id_lists)))
        words = Words(texts)
        ids, offsets = self._cache.encode(words.to_arrow())
        return ids, offsets[words.bounds]

    def encode_whole(self, text: str) -> list[int]:
        """Return the token ids of one text, bypassing the word cache."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _word_encoder(tokenizer: Tokenizer):
    def encode(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_ENCODE_CALL):
            # One joined string encodes faster than a list; offsets map tokens back to words.
            text = b"".join(words[start : start + _WORDS_PER_ENCODE_CALL]).decode()
            encoded = tokenizer.encode(text, add_special_tokens=False)
            spaces = np.flatnonzero(
                np.frombuffer(text.encode("utf-32-le"), "<u4") == SPACE
            )
            token_starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
            ids += encoded.ids
            lengths.append(np.diff(np.searchsorted(token_starts, spaces), prepend=0))
        return np.array(ids, np.int32), lengths_to_offsets(np.concatenate(lengths))

    return encode


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    by_word: bool = False,
) -> None:
    """Tokenize every text, append ``end_id`` to it, and write the shards and their manifest.

    A null or empty text encodes to just ``end_id``. Null document ids sort first; rows with
    duplicate ids are all kept, ordered by text hash. Empty input produces a manifest with no
    shards. Other columns are ignored. The folder must not already contain a manifest. See
    :class:`TextEncoder` for ``by_word``.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    probe = TextEncoder(tokenizer_json, by_word)
    if probe.encode(pa.array([_PROBE_TEXT]))[0].tolist() != probe.encode_whole(
        _PROBE_TEXT
    ):
        raise ValueError(
            "this tokenizer keeps white space, so it cannot be applied by word"
        )
    dtype = (
        "<u2" if max(end_id, *probe.tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )
    target = Folder(docs.sparkSession, folder)
    if target.has(MANIFEST):
        raise FileExistsError(f"{target.path} already holds token files")
    target.create()
    uri = target.arrow_uri()
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: TextEncoder(tokenizer_json, by_word)
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            yield _write_shard(
                chain([first_batch], batches), uri, get_encoder(), end_id, dtype
            )

    keyed_docs = docs.select(
        col("doc_id").cast("long"), row_hash(), sanitize_text(col("text")).alias("text")
    )
    sorted_docs = keyed_docs.repartitionByRange(*ROW_KEY).sortWithinPartitions(*ROW_KEY)
    shard_stats = sorted(sorted_docs.mapInArrow(write_shard, _SHARD_SCHEMA).collect())
    base_offsets = accumulate((shard.tokens for shard in shard_stats), initial=0)
    shards = [
        {**shard.asDict(), "base": base}
        for shard, base in zip(shard_stats, base_offsets)
    ]
    manifest = {"dtype": dtype, "end_id": end_id, "shards": shards}
    target.publish_text(MANIFEST, json.dumps(manifest))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: TextEncoder,
    end_id: int,
    dtype: str,
) -> pa.RecordBatch:
    """Stream one partition into its three files, and return the shard's metadata row."""
    fs, root = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    name = f"shard-{partition_id:06d}-{uuid.uuid4().hex[:12]}"
    n_docs = n_null_ids = n_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, doc_id_file = (
            stack.enter_context(
                fs.open_output_stream(f"{root}/{name}.{extension}", None)
            )
            for extension in ("bin", "idx", "docs")
        )
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][chunk])
                end_offsets = n_tokens + offsets[1:] + np.arange(1, len(offsets))
                token_file.write(np.insert(ids.astype(dtype), offsets[1:], end_id))
                offset_file.write(end_offsets.astype("<u8"))
                n_tokens = int(end_offsets[-1])
            doc_id_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_docs += batch.num_rows
            n_null_ids += batch["doc_id"].null_count
    counts = {"documents": [n_docs], "null_ids": [n_null_ids], "tokens": [n_tokens]}
    return pa.record_batch(
        {"number": pa.array([partition_id], pa.int32()), "name": [name], **counts}
    )


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and token ``ids``.

    The ids include the end token. They are returned as an array or, if ``packed``, as the bytes of
    little-endian unsigned 32-bit integers. Each shard is read by a separate task.
    """
    source = Folder(spark, folder)
    manifest = json.loads(source.read_text(MANIFEST))
    uri = source.arrow_uri()
    dtype = manifest["dtype"]
    n_shards = len(manifest["shards"])

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard, np.dtype(dtype), packed)

    shards = spark.createDataFrame(manifest["shards"], f"{_SHARD_SCHEMA}, base long")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}"
    return shards.repartitionById(max(1, n_shards), "number").mapInArrow(
        read_shards, schema
    )


def _read_shard(
    uri: str, shard: dict, dtype: np.dtype, packed: bool
) -> Iterator[pa.RecordBatch]:
    with ExitStack() as stack:
        token_file, offset_file, doc_id_file = (
            stack.enter_context(
                _open_random_access(f"{uri}/{shard['name']}.{extension}")
            )
            for extension in ("bin", "idx", "docs")
        )
        offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
        doc_ids = np.frombuffer(doc_id_file.read_buffer(), "<i8")
        actual_counts = (
            len(offsets) - 1,
            len(doc_ids),
            token_file.size() / dtype.itemsize,
        )
        if actual_counts != (shard["documents"], shard["documents"], shard["tokens"]):
            raise OSError(f"the files of {shard['name']} do not match the manifest")
        is_null = np.arange(len(doc_ids)) < shard["null_ids"]
        for chunk in chunk_slices(np.diff(offsets), _IDS_PER_BATCH):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1] - offsets[chunk.start]
            ids = np.frombuffer(
                token_file.read_buffer(int(chunk_offsets[-1]) * dtype.itemsize), dtype
            )
            ids_column = (
                pack_uint32(ids, chunk_offsets)
                if packed
                else pack_lists(ids.astype(np.int64), chunk_offsets)
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[chunk], mask=is_null[chunk]),
                    "start": shard["base"] + offsets[chunk],
                    "n_tokens": np.diff(chunk_offsets),
                    "ids": ids_column,
                }
            )


def _open_random_access(uri: str) -> pa.NativeFile:
    """Memory-map a file on a locally mounted file system, or otherwise open it for range reads."""
    fs, path = FileSystem.from_uri(uri)
    if isinstance(fs, LocalFileSystem):
        return pa.memory_map(path)
    return fs.open_input_file(path)
