"""Run-length encoded bitmaps that mark which lines of a document to keep.

A bitmap is an array of run lengths: lines kept, lines dropped, lines kept, and so on. Lines after
the last run are kept, so ``[2, 1]`` drops only the third line, and null drops none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    sort_array,
    transform,
    when,
)

from yearloom.functions.columns import let
from yearloom.llm.corpus import split_into_lines


def keep_runs(dropped: Column) -> Column:
    """Build a bitmap that drops the lines at the given zero-based positions."""
    next_positions = transform(dropped, lambda position: position + 1)
    boundaries = concat(
        array_except(dropped, next_positions), array_except(next_positions, dropped)
    )
    return let(
        sort_array(boundaries),
        lambda ends: transform(
            ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0))
        ),
    )


def apply_line_bitmap(text: Column, runs: Column) -> Column:
    """Filter lines by a bitmap and rejoin them with newlines. A null bitmap is a no-op."""
    bits = flatten(transform(runs, lambda length, i: array_repeat(i % 2 == 0, length)))
    kept_lines = let(
        bits,
        lambda mask: F.filter(
            split_into_lines(text), lambda _, i: coalesce(get(mask, i), lit(True))
        ),
    )
    return when(runs.isNull(), text).otherwise(array_join(kept_lines, "\n"))
