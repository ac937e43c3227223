"""Rule-based filters for documents that are too short, too repetitive or mostly host boilerplate.

A single pass over the text computes each document's metrics and line hashes; line frequencies are
then counted from the hashes alone. This module uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from yearloom.functions.columns import column, let
from yearloom.llm.bitmaps import keep_runs, apply_line_bitmap
from yearloom.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    join_annotations,
    split_into_lines,
    named_struct,
    row_hash,
    row_key_columns,
    row_number_columns,
    text_or_empty,
    split_into_words,
)
from yearloom.operators.joins import MAX_BROADCAST_ROWS, salted_join
from yearloom.sources.scratch import store

SYMBOL = "[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_LINE_KEY = ["host_hash", "line_hash"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet.

    A document fails the *base* rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of them are in repeated n-grams of ``repeat_window`` words.

    A line is *boilerplate* for a host if the number of the host's documents containing it exceeds
    ``max_line_documents`` and their fraction exceeds ``max_line_share``. Exact duplicates count as
    one document: they do not indicate a template, and one copy should reach deduplication.

    A document is *depleted* if removing lines leaves it with fewer than ``min_words`` words or
    with less than ``min_remaining_share`` of its original word count.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 10
    max_line_share: float = 0.01
    min_remaining_share: float = 0.25

    def is_too_few(self, n_remaining: Column, n_words: Column) -> Column:
        """Check whether a document with ``n_remaining`` of its ``n_words`` words is depleted."""
        return n_remaining < greatest(
            lit(self.min_words), self.min_remaining_share * n_words
        )

    def depletes(self, before: Column, after: Column) -> Column:
        """Check whether shortening a text from ``before`` to ``after`` leaves too few words."""
        return self.is_too_few(
            *(regexp_count(text, lit(WORD_PATTERN)) for text in (after, before))
        )


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with boilerplate removed from ``text``."""
    results = assess_quality(docs, host, rules).filter(
        "NOT kept OR keep_runs IS NOT NULL"
    )
    doc_annotations = results.select(
        *row_key_columns(docs), "kept", "keep_runs"
    ).distinct()
    joined, annotation_col = join_annotations(
        docs, store(doc_annotations, "quality-verdicts"), column(host)
    )
    valid_docs = joined.filter(coalesce(col(annotation_col)["kept"], lit(True)))
    return valid_docs.withColumn(
        "text", apply_line_bitmap(col("text"), col(annotation_col)["keep_runs"])
    ).drop(annotation_col)


def assess_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the rules for each input row, omitting the text and other non-key input columns.

    Returns ``doc_id``, the ``MEASURES``, ``base_failed``, ``kept``, ``depleted``,
    ``n_boilerplate_lines``, ``n_boilerplate_words``, the bitmap ``keep_runs`` and ``row_hash``.

    Lines are compared after lowercasing, collapsing whitespace and replacing numbers with 0. Lines
    with no words are never removed. Rows with a null host are grouped as one host. Null or empty
    text has no words and therefore fails. Duplicate rows get the same result.
    """
    profiles = store(
        _profile_documents(docs, column(host), rules.repeat_window), "quality-profiles"
    )
    joined = profiles.withColumn("row", struct(*ROW_KEY)).join(
        store(_boilerplate_removals(profiles, rules), "boilerplate-removals"),
        "row",
        "left",
    )
    n_words = col("n_words")
    n_removed = coalesce("n_boilerplate_words", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_depleted = (n_removed > 0) & rules.is_too_few(n_words - n_removed, n_words)
    return joined.select(
        "doc_id",
        *MEASURES,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        is_depleted.alias("depleted"),
        coalesce("n_boilerplate_lines", lit(0)).alias("n_boilerplate_lines"),
        n_removed.alias("n_boilerplate_words"),
        "keep_runs",
        "row_hash",
        *row_number_columns(docs),
    )


def _profile_documents(docs: DataFrame, host: Column, repeat_window: int) -> DataFrame:
    """Compute each row's metrics and a ``lines`` array of per-line hashes and word counts."""
    text = text_or_empty()

    def build_profile(lines: Column, line_words: Column, words: Column) -> Column:
        nonblank_lines = F.filter(lines, lambda _, i: size(line_words[i]) > 0)
        metrics = (
            size(words),
            F.length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL)),
            let(nonblank_lines, lambda arr: size(arr) - size(array_distinct(arr))),
            _count_repeated_words(words, repeat_window),
        )
        fields = {name: metric.cast("long") for name, metric in zip(MEASURES, metrics)}
        return named_struct({**fields, "lines": transform(line_words, _line_profile)})

    def profile_lines(lines: Column) -> Column:
        return let(
            transform(lines, split_into_words),
            lambda line_words: let(
                flatten(line_words),
                lambda words: build_profile(lines, line_words, words),
            ),
        )

    return docs.select(
        "doc_id",
        row_hash(host),
        *row_number_columns(docs),
        xxhash64(host).alias("host_hash"),
        inline(array(let(split_into_lines(text), profile_lines))),
    )


def _line_profile(words: Column) -> Column:
    normalised = regexp_replace(lower(array_join(words, " ")), "[0-9]+", "0")
    return named_struct({"line_hash": xxhash64(normalised), "line_words": size(words)})


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by n-grams of length ``window`` that occur more than once."""
    starts = sequence(lit(0), size(words) - window)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(window)]

    def find_repeated_starts(ngrams: Column) -> Column:
        def equals_neighbour(ngram: Column, i: Column) -> Column:
            before, after = (get(ngrams, i + offset)["words"] for offset in (-1, 1))
            return ngram["words"].eqNullSafe(before) | ngram["words"].eqNullSafe(after)

        return sort_array(F.filter(ngrams, equals_neighbour)["start"])

    def count_covered_words(positions: Column) -> Column:
        lengths = transform(
            positions,
            lambda start, i: least(lit(window), get(positions, i + 1) - start),
        )
        return aggregate(lengths, lit(0), lambda total, length: total + length)

    ngrams = transform(
        starts,
        lambda i: named_struct({"words": concat_ws(" ", *get_ngram(i)), "start": i}),
    )
    # Most texts have no repeated n-grams. Check hashes first to skip building and sorting n-grams.
    hashes = transform(starts, lambda i: xxhash64(*get_ngram(i)))
    return (
        when(size(words) <= window, 0)
        .when(size(array_distinct(hashes)) > size(words) - window, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_repeated_starts), count_covered_words)
        )
    )


def _boilerplate_removals(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the bitmap and the removed line and word counts for each ``row`` with boilerplate."""
    lines = (
        profiles.select(
            *ROW_KEY, "host_hash", posexplode("lines").alias("position", "line")
        )
        .select(*ROW_KEY, "host_hash", "position", "line.*")
        .filter("line_words > 0")
    )
    boilerplate = store(
        _find_boilerplate_lines(profiles, lines, rules), "boilerplate-lines"
    )
    if boilerplate.count() <= MAX_BROADCAST_ROWS:
        matched_lines = lines.join(broadcast(boilerplate), _LINE_KEY)
    else:
        matched_lines = salted_join(lines, boilerplate, _LINE_KEY, "doc_id, row_hash")
    removed = col("removed")
    n_words = aggregate(
        removed["line_words"], lit(0), lambda total, words: total + words
    )
    return (
        matched_lines.groupBy(*ROW_KEY)
        .agg(collect_set(struct("position", "line_words")).alias("removed"))
        .select(
            struct(*ROW_KEY).alias("row"),
            keep_runs(removed["position"]).alias("keep_runs"),
            size(removed).cast("long").alias("n_boilerplate_lines"),
            n_words.cast("long").alias("n_boilerplate_words"),
        )
    )


def _find_boilerplate_lines(
    profiles: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Find lines whose document frequency on a host exceeds both boilerplate thresholds.

    The distinct document count runs in two stages, the first also keyed by document, so neither a
    very large host nor a very common line skews the work onto a single task.
    """
    doc_count = count_distinct("row_hash")
    exceeds_limit = col("documents") > rules.max_line_documents
    hosts = (
        profiles.groupBy("host_hash")
        .agg(doc_count.alias("documents"))
        .filter(exceeds_limit)
    )
    frequent = (
        lines.groupBy(*_LINE_KEY)
        .agg(doc_count.alias("documents"))
        .filter(exceeds_limit)
    )
    limits = hosts.select(
        "host_hash", (rules.max_line_share * col("documents")).alias("most")
    )
    joined = salted_join(
        store(frequent, "frequent-lines"), limits, ["host_hash"], "line_hash"
    )
    return joined.filter("documents > most").select(*_LINE_KEY)
