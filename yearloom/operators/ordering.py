"""Row numbering and lag/lead for tables and groups of any size.

A window function sorts each group in a single task. These operators instead range-partition and
sort the table into partitions of roughly equal size, so a group may span several. Partitions are
processed independently, and only one summary row per partition and group is exchanged to handle
the boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from yearloom.functions.columns import ColumnOrName, literal_array
from yearloom.operators.joins import broadcast_if_small
from yearloom.sources.scratch import materialize

_PARTITION_ID = "_slice"
_ROW_ID = "_serial"
_RUN = "_run"


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort rows and add a partition id and a row id that is consecutive within each partition.

    Range boundaries come from sampling, so the result is materialized: all downstream steps and
    task retries must see the same partitions.
    """
    id_cols = {
        _PARTITION_ID: spark_partition_id(),
        _ROW_ID: monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(id_cols))


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. The result is sorted by it across and within partitions."""
    sorted_df = _range_partition_and_sort(df, order_by)
    stats_df = sorted_df.groupBy(_PARTITION_ID).agg(F.min(_ROW_ID), count("*"))
    partition_stats = sorted(stats_df.collect())
    offsets = [0] * (partition_stats[-1][_PARTITION_ID] + 1 if partition_stats else 0)
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    for (partition_id, first_row_id, _), start in zip(partition_stats, starts):
        offsets[partition_id] = start - first_row_id
    row_number = col(_ROW_ID) + get(literal_array(offsets, "bigint"), _PARTITION_ID)
    return sorted_df.withColumn(output_col, row_number).drop(_PARTITION_ID, _ROW_ID)


def number_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, and the group's row count as column ``size`` if given."""
    # A run is the part of a group in one partition. Its struct key makes the join null-safe.
    runs_df = _range_partition_and_sort(df, [*group_cols, *order_by]).withColumn(
        _RUN, struct(_PARTITION_ID, *group_cols)
    )
    stats_df = runs_df.groupBy(_RUN).agg(
        F.min(_ROW_ID).alias("first"), count("*").alias("rows")
    )
    group_window = Window.partitionBy(*(f"{_RUN}.{name}" for name in group_cols))
    cumulative_count = F.sum("rows").over(group_window.orderBy("first"))
    window_exprs = [(cumulative_count + expr("1 - rows - first")).alias("_shift")]
    if size:
        window_exprs.append(F.sum("rows").over(group_window).alias(size))
    # With few groups, measuring and broadcasting the offsets avoids a second shuffle of the rows.
    offsets_df = broadcast_if_small(materialize(stats_df.select(_RUN, *window_exprs)))
    return (
        runs_df.join(offsets_df, _RUN, "left")
        .withColumn(output_col, expr(f"{_ROW_ID} + _shift"))
        .drop(_RUN, _PARTITION_ID, _ROW_ID, "_shift")
    )


def value_intervals(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Collapse observations, at most one per key and time, into intervals of constant value.

    An interval starts at a key's first observation and at each change of value, using null-safe
    comparison. It ends where the next one starts; the last one has a null end.
    """
    observations_df = df.select(struct(*key_cols).alias("_key"), time_col, value_col)
    # Equal keys only need to be adjacent, and hashes sort much faster than strings.
    sorted_df = _range_partition_and_sort(
        observations_df, [xxhash64("_key"), "_key", time_col]
    )
    # The windows' default hash partitioning would send several range partitions to one task.
    sorted_df = sorted_df.repartitionById(
        max(sorted_df.rdd.getNumPartitions(), 1), _PARTITION_ID
    )
    changes_df = _with_adjacent_row(
        sorted_df, ["_key", value_col], "_before", following=False
    ).filter(f"NOT (_before._key <=> _key AND _before.{value_col} <=> {value_col})")
    return _with_adjacent_row(
        changes_df, ["_key", time_col], "_after", following=True
    ).selectExpr(
        "_key.*",
        f"{time_col} AS {start_col}",
        f"IF(_after._key <=> _key, _after.{time_col}, NULL) AS {end_col}",
        value_col,
    )


def _with_adjacent_row(
    sorted_df: DataFrame, columns: Sequence[str], output_col: str, *, following: bool
) -> DataFrame:
    """Add a struct of ``columns`` from the previous or next row in the global sort order.

    Only one row per partition is broadcast to handle partition boundaries.
    """
    offset_fn, boundary_agg = (lead, min_by) if following else (lag, max_by)
    row_struct = struct(*columns)
    across_partitions = offset_fn(boundary_agg(row_struct, _ROW_ID)).over(
        Window.orderBy(_PARTITION_ID)
    )
    boundary_df = sorted_df.groupBy(_PARTITION_ID).agg(
        across_partitions.alias("_carried")
    )
    within_partition = offset_fn(row_struct).over(
        Window.partitionBy(_PARTITION_ID).orderBy(_ROW_ID)
    )
    return (
        sorted_df.withColumn(output_col, within_partition)
        .join(broadcast(boundary_df), _PARTITION_ID, "left")
        .withColumn(output_col, coalesce(output_col, "_carried"))
        .drop("_carried")
    )
