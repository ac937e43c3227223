"""Line-level deduplication: keep each frequently shared line in only one document.

Duplicate detection sorts only hashes and produces only bitmaps, so it shuffles no text. Applying
the bitmaps shuffles each text once, without a sort, to join it to its bitmap, unless the texts are
bucketed by row number. This module uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    desc_nulls_last,
    first,
    isnull,
    lag,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    row_number,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from yearloom.llm.bitmaps import keep_runs, apply_line_bitmap
from yearloom.llm.corpus import (
    join_annotations,
    split_into_lines,
    row_hash,
    row_key_columns,
    row_number_columns,
    text_or_empty,
)
from yearloom.llm.words import WHITESPACE
from yearloom.operators.partitioning import target_rows_per_task
from yearloom.sources.scratch import store

LINES_PER_TASK = 4_000_000

# Lines are keyed by two 64-bit hashes, since a single hash would collide across billions of lines.
_KEY = ("key_high", "key_low")
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SAMPLED_PER_TASK = 200


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    lines_per_task: int = LINES_PER_TASK,
    *,
    counts: bool = True,
    rejects: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Remove the duplicate lines identified by :func:`keep_bitmaps` from ``text``.

    If ``counts`` is set, add ``n_lines`` (the original line count) and ``n_dropped``. Null or empty
    text counts as one line and is unchanged; text that loses every line becomes empty. A row is
    filtered out only if it loses lines and ``rejects(original_text, new_text)`` is true.
    """
    bitmaps = store(
        keep_bitmaps(docs, min_chars, min_documents, lines_per_task), "keep-bitmaps"
    )
    joined, annotation_col = join_annotations(docs, bitmaps)
    updates = {"text": apply_line_bitmap(col("text"), col(annotation_col)["keep_runs"])}
    if rejects:
        joined = joined.filter(
            isnull(annotation_col) | ~rejects(text_or_empty(), updates["text"])
        )
    if counts:
        updates["n_lines"] = size(split_into_lines(text_or_empty())).cast("long")
        updates["n_dropped"] = coalesce(col(annotation_col)["n_dropped"], lit(0)).cast(
            "long"
        )
    return joined.withColumns(updates).drop(annotation_col)


def keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    lines_per_task: int = LINES_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``row_hash``, ``keep_runs`` and ``n_dropped`` for documents losing lines.

    Lines are normalised by trimming whitespace and lowercasing A-Z. A normalised line of at least
    ``min_chars`` code points that appears in at least ``min_documents`` documents is kept only in
    the document with the largest id, which retains all its occurrences. Rows with the same id
    count as one document, and a null id is treated as the smallest.
    """
    lines = store(_hash_lines(docs, min_chars), "line-keys")
    n_lines = lines.count()
    rows_per_task = target_rows_per_task(docs.sparkSession, n_lines, lines_per_task)
    n_partitions = max(1, math.ceil(n_lines / rows_per_task))
    is_hot_key = col(_KEY[0]).isin(_find_hot_hashes(lines, rows_per_task, n_partitions))
    annotated = _with_first_occurrences(
        lines.filter(~is_hot_key), n_partitions
    ).unionByName(_with_hot_key_first_occurrences(lines.filter(is_hot_key)))
    dropped = annotated.filter(
        f"n_documents >= {min_documents} AND NOT doc_id <=> first_document"
    )
    return (
        dropped.groupBy(*row_key_columns(docs))
        .agg(collect_set("position").alias("dropped"))
        .select(
            *row_key_columns(docs),
            keep_runs(col("dropped")).alias("keep_runs"),
            size("dropped").alias("n_dropped"),
        )
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the hash, row key and position of lines at least ``min_chars`` long once trimmed."""
    key_cols = row_key_columns(docs)
    lines_col = split_into_lines(text_or_empty()).alias("lines")
    lines = docs.select(
        "doc_id", row_hash(), *row_number_columns(docs), lines_col
    ).select(*key_cols, posexplode("lines").alias("position", "line"))
    stripped = btrim("line", lit(WHITESPACE))
    keyed = lines.filter(length(stripped) >= min_chars).withColumn(
        "key", _lower_ascii(stripped)
    )
    hashes = xxhash64("key"), xxhash64(lit("second"), "key")
    return keyed.select(
        *(h.alias(name) for h, name in zip(hashes, _KEY)), *key_cols, "position"
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but would also change non-ASCII letters."""
    translated = translate(text, _CAPITALS, _CAPITALS.lower())
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def _with_first_occurrences(lines: DataFrame, n_partitions: int) -> DataFrame:
    """Add ``first_document`` and ``n_documents`` per key by scanning sorted range partitions."""
    sort_cols = desc_nulls_last("doc_id"), "position"
    sorted_lines = lines.repartitionByRange(n_partitions, *_KEY).sortWithinPartitions(
        *_KEY, *sort_cols
    )
    key_window = Window.partitionBy(*_KEY)
    ordered_window = key_window.orderBy(*sort_cols)
    is_new_doc = (row_number().over(ordered_window) == 1) | ~col("doc_id").eqNullSafe(
        lag("doc_id").over(ordered_window)
    )
    flagged = sorted_lines.withColumns(
        {
            "first_document": first("doc_id").over(ordered_window),
            "opens": is_new_doc.cast("int"),
        }
    )
    return flagged.withColumn("n_documents", F.sum("opens").over(key_window)).drop(
        "opens"
    )


def _find_hot_hashes(lines: DataFrame, share: int, n_partitions: int) -> list[int]:
    """Return up to ``n_partitions`` hashes that would each fill a partition of ``share`` rows.

    Counts are estimated from a sample. This affects only how a key is processed, not the result.
    """
    fraction = min(1.0, _SAMPLED_PER_TASK / share)
    counts = lines.select(_KEY[0]).sample(fraction, seed=0).groupBy(_KEY[0]).count()
    hot_keys = counts.filter(col("count") > fraction * share).orderBy(desc("count"))
    return [row[0] for row in hot_keys.limit(n_partitions).collect()]


def _with_hot_key_first_occurrences(lines: DataFrame) -> DataFrame:
    """Add ``first_document`` and ``n_documents`` for hot keys, broadcasting to avoid a shuffle."""
    key_stats = lines.groupBy(*_KEY).agg(
        F.max("doc_id").alias("first_document"),
        count_distinct(struct("doc_id")).alias("n_documents"),
    )
    return lines.join(broadcast(key_stats), list(_KEY))
