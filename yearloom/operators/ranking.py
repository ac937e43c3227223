"""Top-k selection over a table or within groups. Ties are always broken by ascending key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    isnull,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from yearloom.functions.columns import ColumnOrName
from yearloom.operators.joins import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS


def ranking_order(measure: str, key: str) -> list[ColumnOrName]:
    """Return the ranking sort order: descending measure with nulls last, then ascending key."""
    return [desc_nulls_last(measure), key]


def top_k_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_groups(
    df: DataFrame, key: str, value_col: str, total_col: str, k: int
) -> DataFrame:
    """Return the ``k`` non-null keys with the largest sums, along with those sums."""
    totals = (
        df.filter(isnotnull(key)).groupBy(key).agg(F.sum(value_col).alias(total_col))
    )
    return totals.orderBy(*ranking_order(total_col, key)).limit(k)


def top_k_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank if ``rank_col`` is given.

    Spark also applies the limit before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even the largest group shuffles at most
    ``k`` rows per input task.
    """
    rank_name = rank_col or "_rank"
    # Spark's sorter compares the first sort key before comparing full rows. Putting a hash of all
    # group columns first resolves most comparisons at that stage.
    window = Window.partitionBy(xxhash64(*group_cols), *group_cols).orderBy(*order_by)
    top_df = df.withColumn(rank_name, row_number().over(window)).filter(
        f"{rank_name} <= {k}"
    )
    return top_df if rank_col else top_df.drop(rank_name)


def prefilter_top_k(
    df: DataFrame, group_cols: Sequence[str], measure: str, key: str, k: int
) -> DataFrame:
    """Prune most rows that cannot be in their group's top ``k``, without sorting them.

    Each group is hashed on ``key`` into ``k`` buckets. The bucket maxima come from ``k`` distinct
    rows, so the smallest is a lower bound for the top ``k``. These thresholds are broadcast only
    for the largest groups with short group keys; all other groups are left unfiltered.
    """
    buckets = df.groupBy(*group_cols, expr(f"pmod(xxhash64({key}), {k}) AS hand")).agg(
        F.max(measure).alias("best"), count("*").alias("size")
    )
    group_key_bytes = octet_length(
        struct(*(f"_{name}" for name in group_cols)).cast("string")
    )
    thresholds = (
        buckets.groupBy(*(col(name).alias(f"_{name}") for name in group_cols))
        .agg(
            expr(f"IF(count(best) = {k}, min(best), NULL) AS _floor"),
            F.sum("size").alias("_n"),
        )
        .orderBy(desc("_n"))
        .limit(MAX_BROADCAST_ROWS)
        .filter(group_key_bytes <= MAX_BROADCAST_BYTES // MAX_BROADCAST_ROWS)
    )
    join_condition = expr(" AND ".join(f"{name} <=> _{name}" for name in group_cols))
    # The measure is evaluated twice, so allow a tolerance for floating-point differences.
    is_candidate = (
        f"_floor IS NULL OR {measure} >= least(_floor * 0.999999D, _floor * 1.000001D)"
    )
    return (
        df.join(broadcast(thresholds), join_condition, "left")
        .filter(is_candidate)
        .select(*df.columns)
    )


def first_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` and dropping null keys."""
    return top_k_rows_per_group(
        df.dropna(subset=list(key_cols)), key_cols, [order_by], 1
    )


def rank_by_total(
    df: DataFrame,
    group_cols: Sequence[str],
    category: str,
    value_col: str,
    rank_col: str,
) -> DataFrame:
    """Dense-rank the categories within each group by ascending total, then by name.

    Rows in the same category share a rank, and a null category gets a null rank. Each group is
    processed by a single task, so the input should already be bounded by a limit.
    """
    totals = df.withColumn(
        "_total", F.sum(value_col).over(Window.partitionBy(*group_cols, category))
    )
    window = Window.partitionBy(*group_cols).orderBy(
        isnull(category), "_total", category
    )
    rank = when(isnotnull(category), dense_rank().over(window))
    return totals.withColumn(rank_col, rank).drop("_total")
