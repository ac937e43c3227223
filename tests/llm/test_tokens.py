"""Test byte-level BPE against tiktoken and token files against the tokenizers library."""

import base64
import hashlib
import json
import random
import tracemalloc
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    generate_table_rows,
    random_text,
)
from tests.support import sort_nulls_last, rows
from yearloom.llm import bpe, queries
from yearloom.llm.pretokenizer import SPLIT_PATTERN, build_pretokenizer
from yearloom.llm.token_files import TextEncoder, read_token_files, write_token_files
from yearloom.llm.words import TokenCache

RANK_FILE = queries.tokenizer_file("byte_bpe_50k.tiktoken")
WORD_TOKENIZER = queries.tokenizer_file("word_bpe_49k.json")
BYTE_TOKENIZER = queries.tokenizer_file("byte_bpe_50k.json")
PRETOKENIZER = build_pretokenizer()
EDGE_CASE_CHARS = "'stmdrevlS a1²!.\n\t \x1ćé語🙂"
# Characters that are composed, decomposed or reordered by Unicode normalization or lowercasing.
NORMALIZATION_SENSITIVE_CHARS = "Σİ\u0958\ufb2c\u1100\u1161\u0323\u2000"


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    entries = map(bytes.split, Path(RANK_FILE).read_bytes().splitlines())
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(RANK_FILE)


@pytest.fixture(scope="module")
def word_encoder():
    return TextEncoder(Path(WORD_TOKENIZER).read_text(), by_word=True)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def encode_text(text, vocabulary):
    pieces, _ = PRETOKENIZER.split(pa.array([text]))
    return TokenCache(vocabulary.merge).encode(pieces)[0].tolist()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=14), min_size=1, max_size=5))
def test_pretokenizer_matches_split_regex(texts):
    pieces, offsets = PRETOKENIZER.split(pa.array(texts))
    actual = [
        [piece.decode() for piece in pieces[a:b].to_pylist()]
        for a, b in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_code_point_classes_match_tiktoken(library, vocabulary):
    code_points = [*range(0xD800), *range(0xE000, 0x33500), *range(0xE0000, 0xE0200)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encode_text(text, vocabulary) == library.encode_ordinary(text)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab ", max_size=40) | st.text("ab", min_size=70, max_size=150),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, text):
    all_tokens = [
        *(token.encode() for token in tokens),
        *(bytes([byte]) for byte in range(256)),
    ]
    ranks = {token: rank for rank, token in enumerate(all_tokens)}
    assert encode_text(text, bpe.Vocabulary(ranks)) == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshrd", "é語"])
def test_merges_long_piece_with_bounded_memory(library, vocabulary, letters):
    text = "".join(random.Random(0).choices(letters, k=30_000))
    assert encode_text(text, vocabulary) == library.encode_ordinary(text)
    pieces = np.array([text.encode()], object)
    tracemalloc.start()
    vocabulary.merge(pieces)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 50 * len(pieces[0])


def test_cache_eviction_preserves_token_ids(library, vocabulary):
    cache = TokenCache(vocabulary.merge, max_pieces=30)
    for seed in range(6):
        text = random_text(seed, 25, vocabulary=60)
        ids, _ = cache.encode(PRETOKENIZER.split(pa.array([text]))[0])
        assert ids.tolist() == library.encode_ordinary(text)


def test_round_trip_digests(spark, library, generated_dir, odd_corpus_dir):
    generated_docs = [(row["doc_id"], row["text"]) for row in generate_table_rows()]
    for data_dir, documents in (
        (generated_dir, generated_docs),
        (odd_corpus_dir, EDGE_CASE_DOCUMENTS),
    ):
        expected = []
        for doc_id, text, *_ in documents:
            ids = library.encode_ordinary(text or "")
            digests = (
                hashlib.sha256(data)
                for data in (pack_token_ids(ids), (text or "").encode())
            )
            expected.append(
                (doc_id, len(ids), *(digest.hexdigest() for digest in digests))
            )
        assert rows(queries.bpe_round_trips(spark, data_dir)) == sort_nulls_last(
            expected
        )


def test_offsets_match_token_boundaries(corpus, library, vocabulary):
    for row in bpe.encode(
        corpus(list(enumerate(EDGE_CASE_TEXTS))), vocabulary, verify=True
    ).collect():
        data = (row.text or "").encode()
        tokens = [data[start:end] for start, end in pairwise([*row.offsets, len(data)])]
        assert tokens == library.decode_tokens_bytes(row.ids)
        assert row.round_trips


def test_decode_preserves_nulls_and_rejects_unknown_ids(table, vocabulary):
    def decode_ids(*id_lists):
        df = table("ids array<int>", [(ids,) for ids in id_lists])
        return rows(df.select(bpe.decode(col("ids"), vocabulary)))

    assert decode_ids(None, [], [31373, 995]) == [(b"",), (b"hello world",), (None,)]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode_ids([50256])


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text(
            EDGE_CASE_CHARS + NORMALIZATION_SENSITIVE_CHARS + "\r\x0b\x0c<|>",
            max_size=20,
        ),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, texts):
    ids, offsets = word_encoder.encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [word_encoder.encode_whole(text) for text in texts]


def test_token_file_index_has_offsets_lengths_and_checksums(
    spark, generated_dir, many_tasks
):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    documents = sorted((row["doc_id"], row["text"]) for row in generate_table_rows())
    id_lists = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for _, text in documents
    ]
    starts = accumulate(map(len, id_lists), initial=0)
    assert rows(queries.token_file_index(spark, generated_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (doc_id, _), ids, start in zip(documents, id_lists, starts)
    ]


@pytest.mark.parametrize(
    "tokenizer_file, by_word, end_id, dtype",
    [(WORD_TOKENIZER, True, 1, "<u2"), (BYTE_TOKENIZER, False, 70_000, "<u4")],
)
def test_edge_case_documents_round_trip_through_memory_mapped_files(
    spark, corpus, tmp_path, many_tasks, tokenizer_file, by_word, end_id, dtype
):
    output_dir = tmp_path / "with space"
    write_token_files(
        corpus(EDGE_CASE_DOCUMENTS),
        str(output_dir),
        tokenizer_file,
        end_id,
        by_word=by_word,
    )
    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert sort_nulls_last((row.doc_id, row.ids) for row in actual) == sort_nulls_last(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]

    manifest = json.loads((output_dir / "manifest.json").read_text())
    assert manifest["dtype"] == dtype and len(manifest["shards"]) > 1
    shard_paths = [output_dir / f"{shard['name']}.bin" for shard in manifest["shards"]]
    stream = np.concatenate([np.memmap(path, dtype, "r") for path in shard_paths])
    assert len(stream) == sum(row.n_tokens for row in actual)
    assert all(
        stream[row.start : row.start + row.n_tokens].tolist() == row.ids
        for row in actual
    )


def test_token_files_reject_overwrites_and_truncated_shards(spark, corpus, tmp_path):
    docs_df = corpus([(1, "some words")])
    write_token_files(docs_df, str(tmp_path), WORD_TOKENIZER, 1)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), WORD_TOKENIZER, 1)
    (shard,) = tmp_path.glob("*.bin")
    (tmp_path / "shard-000000-lost.bin").write_bytes(b"what a lost task left behind")
    assert read_token_files(spark, str(tmp_path)).count() == 1
    shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(PythonException, match="do not match"):
        read_token_files(spark, str(tmp_path)).collect()


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(corpus, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            corpus([(1, "a b")]), str(tmp_path), BYTE_TOKENIZER, 1, by_word=True
        )
