"""Test substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, random_text, words
from tests.support import sort_nulls_last, rows, shuffled_columns, write_data_dir
from yearloom.llm import queries
from yearloom.llm.substring_dedup import remove_repeated_passages, split_by_prefix


def expected_rows(documents, window):
    tokenized = [words(text) for _, text, *_ in documents]
    ngrams = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for (doc_id, *_), tokens, doc_ngrams in zip(documents, tokenized, ngrams):
        removed = {
            i + j
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        yield doc_id, len(tokens), len(removed), [
            word for i, word in enumerate(tokens) if i not in removed
        ]


def assert_matches_reference(corpus, documents, window, **options):
    result = remove_repeated_passages(corpus(documents), window, **options).collect()
    actual = sort_nulls_last(
        (row.doc_id, row.n_words, row.n_removed, words(row.text)) for row in result
    )
    assert actual == sort_nulls_last(expected_rows(documents, window))
    assert 0 < sum(row.n_removed for row in result) < sum(row.n_words for row in result)


@pytest.mark.parametrize(
    "window, vocabulary, group_suffixes",
    [(1, 9_000, 500), (2, 100, 500), (7, 4, 500), (13, 2, 5_000), (13, 2, 40)],
)
def test_removes_random_duplicates_with_small_vocabulary(
    corpus, window, vocabulary, group_suffixes
):
    documents = [(i, random_text(i, i * 3, vocabulary)) for i in range(60)]
    assert_matches_reference(corpus, documents, window, group_suffixes=group_suffixes)


def test_handles_passages_near_window_length_and_edge_case_rows(corpus, many_tasks):
    rng = random.Random(2)
    source = words(random_text("source", 6_000))
    documents = [(1_000, " ".join(source)), *EDGE_CASE_DOCUMENTS]
    for i in range(80):
        start = rng.randrange(len(source))
        passage = "\n".join(source[start : start + rng.choice([20, 34, 35, 36, 60])])
        documents.append(
            (
                2_000 + i,
                f"{random_text(-i - 1, i % 50)} {passage} {random_text(i, i % 7)}",
            )
        )
    assert_matches_reference(corpus, documents, 35)


@pytest.mark.parametrize("phrase_words", [30, 40])
def test_handles_frequent_phrase_exceeding_group_capacity(
    corpus, many_tasks, phrase_words
):
    phrase = random_text("phrase", phrase_words)
    documents = [
        (i, f"{random_text(i, 30, 3)} {phrase} {random_text(-i - 1, 30, 3)}")
        for i in range(120)
    ]
    assert_matches_reference(corpus, documents, 35, group_suffixes=15)


def test_extends_prefixes_only_for_oversized_groups(table):
    suffixes = (
        [f"a b {i} x" for i in range(9)]
        + [f"b {i} x x" for i in range(9)]
        + ["c 1", "c 2"]
    )
    suffixes_df = table(
        "after string", [(text,) for text in suffixes + ["d d d d 1"] * 4]
    )
    within_capacity_df, oversized_df = split_by_prefix(
        suffixes_df, capacity=3, max_prefix=4
    )
    assert sorted(
        row["count"] for row in within_capacity_df.groupBy("prefix").count().collect()
    ) == [
        *[1] * 18,
        2,
    ]
    assert rows(oversized_df, "after") == [("d d d d 1",)] * 4


def test_preserves_whitespace_in_remaining_text(corpus):
    documents = [(1, " own\n\nwords a b\tc  stay\n"), (2, "a b c"), (3, None)]
    assert rows(remove_repeated_passages(corpus(documents), 3), "doc_id", "text") == [
        (1, " own\n\nwords stay\n"),
        (2, ""),
        (3, ""),
    ]


def test_report_shuffles_text_once(spark, tmp_path):
    documents = [(n % 3, random_text(n % 4, 60)) for n in range(20)]
    data_dir = write_data_dir(tmp_path, {"documents": (DOCUMENTS_SCHEMA, documents)})
    with shuffled_columns(spark) as shuffles:
        actual = rows(queries.deduplicated_passages(spark, data_dir), "n_removed")
    assert (
        actual == [(60,)] * 20 and sum("text" in columns for columns in shuffles) == 1
    )
