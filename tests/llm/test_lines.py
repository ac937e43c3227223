"""Test line deduplication and quality rules against pure Python reference implementations."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_DOCUMENTS,
    generate_table_rows,
    random_text,
    words,
)
from tests.support import sort_nulls_last, rows
from yearloom.llm import quality_rules, queries
from yearloom.llm.bitmaps import keep_runs, apply_line_bitmap
from yearloom.llm.line_dedup import drop_repeated_lines, keep_bitmaps
from yearloom.llm.quality_rules import (
    MEASURES,
    QualityRules,
    apply_quality_rules,
    assess_quality,
)

LONG_LINE = "A line of exactly forty code points: é🙂."


def reference_line_dedup(documents, min_chars, min_documents):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in documents:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids - {None}, default=None)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_documents
    }
    for doc_id, text, *_ in documents:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def test_bitmaps_are_run_length_encoded(table):
    df = table(
        "dropped array<int>", [([2],), ([4, 0, 1],), ([0, 1, 2, 3, 4],), (None,)]
    )
    runs = keep_runs(col("dropped"))
    assert rows(df.select(runs, apply_line_bitmap(lit("a\nb\nc\nd\ne"), runs))) == [
        ([0, 2, 2, 1], "c\nd"),
        ([0, 5], ""),
        ([2, 1], "a\nb\nd\ne"),
        (None, "a\nb\nc\nd\ne"),
    ]


def test_default_thresholds_are_forty_code_points_and_five_documents(corpus):
    assert len(LONG_LINE) == 40
    rare_line = LONG_LINE.replace("é", "É")
    short_line = LONG_LINE[1:] + "  "
    documents = [
        (i, f"{short_line}\n\t{LONG_LINE}\r\n{rare_line}\n{rare_line}")
        for i in range(4)
    ]
    documents.append((9, f"{short_line}\na LINE{LONG_LINE[6:]}\n{LONG_LINE}"))
    actual = rows(keep_bitmaps(corpus(documents)), "doc_id", "keep_runs", "n_dropped")
    assert actual == [(i, [1, 1], 1) for i in range(4)]


@pytest.mark.parametrize("lines_per_task", [1_000_000, 25])
def test_line_dedup_matches_reference_with_and_without_skew(
    corpus, many_tasks, lines_per_task
):
    rng = random.Random(1)
    pool = [f"Shared line {i}" for i in range(40)] + ["", "tiny", " SHARED LINE 0\r"]
    weights = [1 / (1 + i) for i in range(len(pool))]
    documents = [
        (
            rng.choice([i, i, i // 2, None]),
            "\n".join(rng.choices(pool, weights, k=i % 7)),
        )
        for i in range(150)
    ]
    documents += EDGE_CASE_DOCUMENTS[:-1] + documents[:5]
    result = drop_repeated_lines(corpus(documents), 8, 3, lines_per_task)
    actual = rows(result, "doc_id", "text", "n_lines", "n_dropped")
    assert actual == sort_nulls_last(reference_line_dedup(documents, 8, 3))


def test_line_dedup_handles_document_with_many_lines(corpus):
    documents = [(1, "\n".join([LONG_LINE, "stays"] * 100_000)), (2, LONG_LINE)]
    actual = rows(
        drop_repeated_lines(corpus(documents), min_documents=2), "text", "n_dropped"
    )
    assert actual == [(LONG_LINE, 0), ("\n".join(["stays"] * 100_000), 100_000)]


def reference_quality_metrics(text):
    doc_words = words(text)
    ngrams = [tuple(doc_words[i : i + 8]) for i in range(len(doc_words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(doc_words) < 20 or 100 * len(repeated_positions) > 30 * len(doc_words),
    )


def test_base_quality_metrics_match_reference(spark, generated_dir, odd_corpus_dir):
    generated_documents = [
        (row["doc_id"], row["text"]) for row in generate_table_rows()
    ]
    for data_dir, documents in (
        (generated_dir, generated_documents),
        (odd_corpus_dir, EDGE_CASE_DOCUMENTS),
    ):
        verdicts = queries.quality_verdicts(spark, data_dir)
        expected = sort_nulls_last(
            (doc_id, *reference_quality_metrics(text)) for doc_id, text, *_ in documents
        )
        assert rows(verdicts, "doc_id", *MEASURES, "base_failed") == expected
        assert verdicts.filter("base_failed AND kept").isEmpty()


def test_keeps_high_quality_documents_with_at_least_sixty_words(spark, generated_dir):
    high_quality_ids = {
        row["doc_id"] for row in generate_table_rows("labels") if row["quality"]
    }
    verdicts = (
        queries.quality_verdicts(spark, generated_dir).filter("n_words >= 60").collect()
    )
    assert all(row.kept for row in verdicts if row.doc_id in high_quality_ids)


@pytest.mark.parametrize("broadcast_rows", [100, -1])
def test_removes_boilerplate_and_drops_documents_with_little_content(
    corpus, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_ROWS", broadcast_rows)
    menu = random_text("menu", 100, line_words=100)
    bodies = {
        i: random_text(i, n_words) for i, n_words in enumerate([40, 40, 19, 30, 40, 40])
    }
    documents = [
        (0, f"{menu} page 1\n\n{bodies[0]}", None, None),
        (1, f"{bodies[1]}\n  {menu.upper()}\tpage 22", None, None),
        (2, f"{menu} page 3\n{bodies[2]}", None, None),
        (3, f"{menu} page 4\n{bodies[3]}", None, None),
        (4, f"{menu} page 5\n{bodies[4]}", None, "elsewhere"),
        *((10 + copy, bodies[5], None, None) for copy in range(6)),
    ]
    filtered_df = apply_quality_rules(
        corpus(documents * 2), rules=QualityRules(max_line_documents=3)
    )
    assert rows(filtered_df, "doc_id", "text") == sorted(
        2 * [(0, f"\n{bodies[0]}"), (1, bodies[1]), *(row[:2] for row in documents[4:])]
    )


def test_boilerplate_line_must_also_exceed_host_share_threshold(corpus):
    texts = [random_text(i, 30) + "\nthe footer" * (i < 4) for i in range(10)]
    docs = corpus([(i, text, None, "host") for i, text in enumerate(texts)])
    for share, n_removed in ((0.39, 4), (0.4, 0)):
        rules = QualityRules(max_line_documents=3, max_line_share=share)
        assert (
            assess_quality(docs, rules=rules).filter("n_boilerplate_words = 2").count()
            == n_removed
        )
