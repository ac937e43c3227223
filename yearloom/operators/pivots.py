"""Dynamic pivots whose columns are discovered from the data.

Spark's built-in pivot collects all distinct codes, and fails beyond ten thousand of them or when
writing two that differ only in case. Here each record stores its values in a sparse code-to-value
map, so any number of codes fit, new codes need no schema change, and empty cells take no space.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    try_element_at,
)

from yearloom.functions.columns import column
from yearloom.operators.joins import join_materialized_lookup
from yearloom.operators.ordering import number_rows
from yearloom.operators.reshape import drop_missing

CELLS = "cells"
MAX_COLUMNS = 1_000


def pivot_all_means(
    long_df: DataFrame, key_cols: Sequence[str], pivot_col: str, value_col: str
) -> DataFrame:
    """Pivot to one record per key, with ``cells`` mapping each code in ``pivot_col`` to its mean.

    Rows with a missing key, code or value are dropped first, so no record is empty. Repeated rows
    are partially aggregated before the shuffle.
    """
    valid_df = drop_missing(long_df, [*key_cols, pivot_col, value_col])
    means_df = valid_df.groupBy(*map(column, [*key_cols, pivot_col])).agg(
        avg(column(value_col)).alias(value_col)
    )
    return collect_cells(means_df, key_cols, pivot_col, value_col)


def collect_cells(
    cells_df: DataFrame, key_cols: Sequence[str], pivot_col: str, value_col: str
) -> DataFrame:
    """Collect one ``cells`` map per key. The input must have at most one row per key and code."""
    entries = sort_array(collect_list(struct(column(pivot_col), column(value_col))))
    return cells_df.groupBy(*map(column, key_cols)).agg(
        map_from_entries(entries).alias(CELLS)
    )


def find_pivot_columns(records: DataFrame) -> DataFrame:
    """Return each distinct ``code`` with its ``n_values`` count and 1-based ``column_no``."""
    codes_df = records.select(explode(map_keys(CELLS)).alias("code"))
    counts_df = codes_df.groupBy("code").agg(count("*").alias("n_values"))
    numbered_df = number_rows(counts_df, ["code"], "column_no")
    return numbered_df.withColumn("column_no", col("column_no").cast("int"))


@dataclass(frozen=True)
class Pivot:
    """Materialized pivot ``records`` and their ``columns`` from :func:`find_pivot_columns`."""

    records: DataFrame
    columns: DataFrame

    def filled_cells(self) -> DataFrame:
        """Unpivot to one row per populated cell.

        Returns the keys, ``code``, ``column_no``, the record's cell count ``n_filled``, and ``value``.
        """
        key_cols = self.records.drop(CELLS).columns
        cells_df = self.records.select(
            *map(column, key_cols),
            size(CELLS).alias("n_filled"),
            explode(CELLS).alias("code", "value"),
        )
        joined_df = join_materialized_lookup(
            cells_df, self.columns.select("code", "column_no"), ["code"]
        )
        return joined_df.select(
            *map(column, key_cols), "code", "column_no", "n_filled", "value"
        )

    def to_wide(self, max_columns: int = MAX_COLUMNS) -> DataFrame:
        """Convert the records to wide format, with one column per code.

        Columns are named after their codes. If a name is empty or collides case-insensitively with
        another, '#' and the column number are appended. Raises ``ValueError`` if there are more
        than ``max_columns`` codes.
        """
        code_rows = (
            self.columns.orderBy("column_no").select("code").take(max_columns + 1)
        )
        if len(code_rows) > max_columns:
            raise ValueError(
                f"the pivot has more than {max_columns} columns; read its {CELLS}"
            )
        key_cols = self.records.drop(CELLS).columns
        codes = [code for (code,) in code_rows]
        name_counts = Counter(str(name).lower() for name in ["", *key_cols, *codes])
        value_cols = []
        for column_no, code in enumerate(codes, start=1):
            name = str(code)
            while name_counts[name.lower()] > 1:
                name += f"#{column_no}"
                name_counts[name.lower()] += 1
            value_cols.append(try_element_at(CELLS, lit(code)).alias(name))
        return self.records.select(*map(column, key_cols), *value_cols)
