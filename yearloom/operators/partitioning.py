"""Helpers for partitioning rows across tasks and batches."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

# Minimum number of rows that justifies the overhead of launching a task.
MIN_TASK_ROWS = 1_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def target_rows_per_task(spark: SparkSession, n_rows: int, max_rows: int) -> int:
    """Return the rows per task for an even split of ``n_rows``, capped at ``max_rows``."""
    return min(
        max_rows, max(MIN_TASK_ROWS, -(-n_rows // get_shuffle_partitions(spark)))
    )


def repartition_groups_round_robin(
    df: DataFrame, group_col: str, n_groups: int
) -> DataFrame:
    """Assign 0-based group ids to partitions round-robin; hashing would leave some tasks idle."""
    n_partitions = max(1, min(n_groups, get_shuffle_partitions(df.sparkSession)))
    return df.repartitionById(n_partitions, group_col)


def repartition_with_salt(
    df: DataFrame, group_col: str, row_key: str, n_buckets: int
) -> DataFrame:
    """Repartition by group, salting each into ``n_buckets`` buckets by a hash of ``row_key``.

    This keeps the number of output files per group low without sending a large group to one task.
    """
    return df.repartition(
        col(group_col), pmod(xxhash64(row_key), lit(max(1, n_buckets)))
    )


def spread(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan across all cores for expensive per-row processing.

    An input that already has enough partitions is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key_cols)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def time_range_predicates(df: DataFrame, time_col: str, n_ranges: int) -> list[Column]:
    """Build predicates that cover a timestamp_ntz column in up to ``n_ranges`` equal, consecutive ranges."""
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        return []
    resolution = timedelta(microseconds=1)
    duration = (max_time - min_time) // n_ranges + resolution
    starts = (min_time + duration * i for i in range(n_ranges))
    return [
        is_between_times(time_col, start, start + duration - resolution)
        for start in starts
        if start <= max_time
    ]


def is_between_times(time_col: str, start: datetime, end: datetime) -> Column:
    """Build an inclusive timestamp_ntz range predicate that allows Parquet row group skipping."""
    return expr(f"{time_col} BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'")
