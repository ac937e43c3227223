"""Splittable reader for CSV files with line breaks in quoted fields.

A task that starts mid-file cannot tell whether it is inside quotes. However, each line applies one
of four transitions to the quote state: keep, toggle, reset to inside or reset to outside. These
transitions compose, so an aggregation reduces each split to a single transition, and a prefix scan
over a file's splits gives the initial state of each. Counting quotes is not enough, because a
quote within an unquoted field is a literal character.

Only splits that contain multiline records are shuffled. Their lines are sorted once and then
reassembled into records batch by batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    isnotnull,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    when,
    xxhash64,
)

from yearloom.functions import csv
from yearloom.operators.joins import MAX_BROADCAST_ROWS
from yearloom.session import ship_module_to_executors
from yearloom.sources.scratch import store

ship_module_to_executors(__name__)

# A quote left open across whole splits totaling more than this is treated as unterminated.
# Otherwise the rest of the file would become a single value in a single task.
MAX_QUOTED_BYTES = 64 * 2**20

_SPLIT_KEY = ["file_id", "split"]
_FIRST_LINE_COLUMNS = ["file", "serial", "first_of_file"]
# A line's serial (monotonically_increasing_id) stores the input partition ID above this many bits.
_PARTITION_ID_SHIFT = 33


def read_record_texts(
    spark: SparkSession, path: str, max_quoted_bytes: int = MAX_QUOTED_BYTES
) -> DataFrame:
    """Return each record's ``file``, raw ``text`` and whether it ``is_first`` in its file.

    Lines may end in LF or CRLF. Record terminators are stripped, quoted line breaks are preserved,
    and empty lines between records are skipped. The lines are materialized once so that downstream
    stages and retried tasks all see the same splits.
    """
    lines_df = store(_read_lines_with_quote_transitions(spark, path), "csv-lines")
    splits_df = store(_summarize_splits(lines_df), "csv-splits")
    n_splits, n_tails, has_open_quotes, max_partition_id = splits_df.selectExpr(
        "count(*)",
        "count(tail)",
        "bool_or(has_opening)",
        f"shiftright(max(home), {_PARTITION_ID_SHIFT})",
    ).first()
    join_hint = "broadcast" if n_splits <= MAX_BROADCAST_ROWS else "shuffle_hash"

    def get_split_lines(selected_splits_df: DataFrame) -> DataFrame:
        return lines_df.join(selected_splits_df.hint(join_hint), _SPLIT_KEY)

    if has_open_quotes:
        # If no split has a tail, limit(0) lets the optimizer prune this scan of the lines.
        tail_splits_df = (
            splits_df.filter("tail IS NOT NULL") if n_tails else splits_df.limit(0)
        )
        tail_lines_df = get_split_lines(
            tail_splits_df.select(*_SPLIT_KEY, "tail")
        ).filter("serial >= tail")
        states_df = store(
            _resolve_split_states(splits_df, tail_lines_df, max_quoted_bytes),
            "csv-splits",
        )
        reassembled_df = _reassemble_records(
            get_split_lines(states_df.filter("has_breaks")), max_partition_id + 1
        )
        records_df = reassembled_df.union(
            get_split_lines(states_df.filter("NOT has_breaks")).select(
                *reassembled_df.columns
            )
        )
    else:
        records_df = get_split_lines(splits_df.select(*_SPLIT_KEY, "first_of_file"))
    text = expr(r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)")
    return records_df.filter(~col("text").isin("", "\r")).select(
        "file", text.alias("text"), expr("serial <=> first_of_file AS is_first")
    )


def _read_lines_with_quote_transitions(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and compute the quote state transition of each.

    ``opens`` is true if the line ends inside quotes when it starts outside them. ``resets`` is true
    if its end state does not depend on its start state.
    """
    text = col("value")
    has_quote = text.contains('"')
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split"),
        col("_metadata.file_block_length").alias("split_bytes"),
        monotonically_increasing_id().alias("serial"),
        text.alias("text"),
        text.isin("", "\r").alias("is_empty"),
        (has_quote & csv.ends_inside_quotes(text)).alias("opens"),
        (~has_quote | csv.ends_inside_quotes(concat(lit('"'), text))).alias(
            "stays_open"
        ),
    )
    return lines_df.withColumn("resets", expr("opens = stays_open")).drop("stays_open")


def _compose_transitions(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``opens`` and ``resets`` with the cumulative transition through the current row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flip_counts_df = transitions_df.withColumn(
        "flips", count_if("opens").over(running_window)
    )
    flips_before_reset = F.max(expr("IF(resets, flips - int(opens), NULL)")).over(
        running_window
    )
    composed_cols = {
        "opens": expr("(flips - coalesce(forgotten, 0)) % 2 = 1"),
        "resets": isnotnull("forgotten"),
    }
    return flip_counts_df.withColumn("forgotten", flips_before_reset).withColumns(
        composed_cols
    )


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Aggregate lines to one row per split, identified by its first serial (``home``).

    ``head_end`` is the first line to end outside quotes, assuming the split starts inside them.
    The split's end state depends only on the lines from its last reset onward. If any of those has
    ``opens`` set, ``tail`` is the first line of that range.
    """
    last_reset = "coalesce(max(IF(resets, serial, NULL)), min(serial))"
    splits_df = lines_df.groupBy("file", *_SPLIT_KEY, "split_bytes").agg(
        expr("min(serial) AS home"),
        expr("min(IF(is_empty, NULL, serial)) AS first_line"),
        expr("min(IF(opens != resets, serial, NULL)) AS head_end"),
        expr(
            f"IF(max(IF(opens, serial, NULL)) >= {last_reset}, {last_reset}, NULL) AS tail"
        ),
        expr("bool_or(resets) AS resets"),
        expr("bool_or(opens) AS has_opening"),
    )
    no_preceding_lines = count("first_line").over(_before(_file_window())) == 0
    return splits_df.withColumn(
        "first_of_file", when(no_preceding_lines, col("first_line"))
    )


def _resolve_split_states(
    splits_df: DataFrame, tail_lines_df: DataFrame, max_quoted_bytes: int
) -> DataFrame:
    """Resolve each split's initial quote state and flag multiline records with ``has_breaks``.

    ``tail_lines_df`` holds each split's lines from ``tail`` onward. If a split starts inside
    quotes, its lines through ``head_end`` (all of them if that is null) continue a record that
    started in the split ``head_home``.
    """
    parity_df = (
        tail_lines_df.filter("opens")
        .groupBy(*_SPLIT_KEY)
        .agg(expr("count(*) % 2 = 1 AS opens"))
    )
    transitions_df = splits_df.join(parity_df, _SPLIT_KEY, "left").withColumn(
        "opens", expr("opens IS TRUE")
    )
    starts_in_quotes = lag("opens", 1, False).over(_file_window())
    is_fully_quoted = expr("inside AND head_end IS NULL")
    last_start_split = last(when(~is_fully_quoted, col("home")), ignorenulls=True)
    states_df = _compose_transitions(transitions_df, _file_window()).withColumn(
        "inside", starts_in_quotes
    )
    states_df = states_df.withColumn(
        "head", when(col("inside"), last_start_split.over(_before(_file_window())))
    )

    quoted_bytes = F.sum(when(is_fully_quoted, col("split_bytes")))
    exceeds_limit = (
        quoted_bytes.over(Window.partitionBy("file_id", "head")) > max_quoted_bytes
    )
    quote_error = raise_error(format_string("a quote in %s is never closed", "file"))
    start_split = (
        when(exceeds_limit, quote_error).otherwise(col("head")).alias("head_home")
    )
    has_breaks = expr("inside OR has_opening AS has_breaks")
    return states_df.select(
        *_SPLIT_KEY, "home", "first_of_file", has_breaks, start_split, "head_end"
    )


def _reassemble_records(lines_df: DataFrame, n_partitions: int) -> DataFrame:
    """Shuffle each line to the split where its record starts, then concatenate lines into records.

    Splits keep their input partition IDs, because hash partitioning would distribute them unevenly.
    Window functions and a groupBy would also work, but each would buffer an entire split.
    """
    start_split = expr("IF(serial > head_end, home, coalesce(head_home, home))")
    assigned_df = lines_df.withColumns(
        {
            "home": start_split,
            "task": shiftright(start_split, _PARTITION_ID_SHIFT).cast("int"),
        }
    )
    partitioned_df = assigned_df.repartitionById(n_partitions, "task")
    sorted_df = partitioned_df.sortWithinPartitions("home", "split", "serial")
    projected_df = sorted_df.select(
        *_FIRST_LINE_COLUMNS, "text", "home", "opens", "resets"
    )
    return projected_df.mapInArrow(
        _reassemble_batches, projected_df.select(*_FIRST_LINE_COLUMNS, "text").schema
    )


def _reassemble_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's records, buffering only the last, which may continue in the next batch."""
    buffered = []
    for batch in _mark_record_starts(batches):
        start_indices = np.flatnonzero(batch["begins"])
        if len(start_indices):
            yield from _concat_record_lines([*buffered, batch[: start_indices[-1]]])
            buffered = [batch[start_indices[-1] :]]
        else:
            buffered.append(batch)
    yield from _concat_record_lines(buffered)


def _mark_record_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag each line that ``begins`` a record, using the logic of :func:`_compose_transitions`."""
    prev_split_id, in_quotes = -1, False
    for batch in filter(len, batches):
        split_ids, opens, resets = (
            np.asarray(batch[name]) for name in ("home", "opens", "resets")
        )
        is_new_split = np.diff(split_ids, prepend=prev_split_id) != 0
        flips = np.cumsum(opens) + in_quotes
        flips_before_reset = np.maximum.accumulate(
            np.where(resets | is_new_split, flips - opens, 0)
        )
        ends_in_quotes = (flips - flips_before_reset) % 2 == 1
        is_record_start = is_new_split | ~np.append(in_quotes, ends_in_quotes[:-1])
        prev_split_id = split_ids[-1]
        in_quotes = ends_in_quotes[-1]
        yield batch.append_column("begins", pa.array(is_record_start))


def _concat_record_lines(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into one row per record. The batches must contain only complete records."""
    if any(map(len, batches)):
        lines = pa.Table.from_batches(batches)
        start_indices = np.flatnonzero(lines["begins"])
        line_texts = lines["text"].combine_chunks()
        lines_by_record = pa.ListArray.from_arrays(
            np.append(start_indices, len(line_texts)), line_texts
        )
        record_texts = pc.binary_join(lines_by_record, pa.scalar("\n", line_texts.type))
        records = (
            lines.select(_FIRST_LINE_COLUMNS)
            .take(start_indices)
            .append_column("text", record_texts)
        )
        yield from records.to_batches()


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_id").orderBy("split")


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
