"""Join helpers for dimension tables and group aggregates."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    element_at,
    expr,
    format_string,
    isnull,
    lit,
    octet_length,
    pmod,
    raise_error,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType, StructField

from yearloom.functions.columns import column, literal_array, make_unique_names

# A code-to-label lookup: a small mapping, or a (code, label) DataFrame of any size.
CodeLabels = Mapping[str, str | None] | DataFrame

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 2**20
ROWS_PER_SALT = 5_000
MAX_HOT_KEYS = 10_000
STREAM_SALTS = 64


def is_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> bool:
    """Return whether a materialized DataFrame is within both the row and byte limits.

    Numeric and boolean columns are sized without being read.
    """
    row_bytes = sum(map(_field_size_bytes, df.schema), lit(0).cast("long"))
    n_rows, n_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return n_rows <= max_rows and (n_bytes or 0) <= max_bytes


def _field_size_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (BooleanType, NumericType)):
        return lit(8)
    return coalesce(octet_length(column(field.name).cast("string")), lit(0))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Measure a materialized DataFrame and add a broadcast hint if it :func:`is_small`."""
    return broadcast(df) if is_small(df, max_rows) else df


def join_materialized_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Perform a null-safe, skew-tolerant inner join with a materialized lookup table.

    The lookup is measured first. If it is within the row and byte limits, it is broadcast to avoid
    shuffling ``df``. Otherwise the join is salted.
    """
    join_key, hash_col = make_unique_names(
        df.columns + lookup_df.columns, "_key", "_row"
    )
    # Struct comparison treats null fields as equal, which makes the join null-safe.
    key_struct = struct(*map(column, on))
    left = df.withColumn(join_key, key_struct)
    right = lookup_df.withColumn(join_key, key_struct).drop(*on)
    if is_small(lookup_df, max_bytes=max_broadcast_bytes):
        return left.join(broadcast(right), join_key).drop(join_key)
    return salted_join(
        left.withColumn(hash_col, content_hash(df)), right, [join_key], hash_col
    ).drop(join_key, hash_col)


def content_hash(df: DataFrame) -> Column:
    """Hash all columns for salting. Spark can hash maps and variants only as strings."""
    hashable_cols = (
        (
            column(name).cast("string")
            if re.search("map<|variant", dtype)
            else column(name)
        )
        for name, dtype in df.dtypes
    )
    return xxhash64(*hashable_cols)


def deduplicate_dimension(dim_df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate rows and null keys from a dimension table to prevent join fan-out.

    Conflicting rows for the same key raise an error when the result is evaluated. A join on the
    key needs the same shuffle anyway.
    """
    attributes = struct(*(column(name) for name in dim_df.columns if name != key))
    min_max_df = (
        dim_df.dropna(subset=key)
        .groupBy(key)
        .agg(F.min(attributes), F.max(attributes))
        .toDF(key, "a", "b")
    )
    conflict_error = raise_error(
        format_string(f"different rows have the {key} %s", key)
    )
    return min_max_df.filter(
        when(expr("a = b"), True).otherwise(conflict_error)
    ).select(key, "a.*")


def join_excluding_flagged(
    df: DataFrame,
    dim_df: DataFrame,
    key: str,
    flag_col: str,
    *,
    known_small: bool = False,
) -> DataFrame:
    """Left join a dimension table with unique keys and drop rows where its ``flag_col`` is true.

    Unmatched rows, which an inner join would lose, and rows with a null flag are kept. Both sides
    grow with the data and Spark underestimates array sizes, so the dimension is broadcast only if
    the caller sets ``known_small``.
    """
    joined_df = df.join(
        dim_df.hint("broadcast" if known_small else "merge"), key, "left"
    )
    return joined_df.filter(f"{flag_col} IS NOT TRUE").drop(flag_col)


def exclude_flagged(
    df: DataFrame, dim_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Drop only the rows whose key is flagged in the dimension table."""
    return df.join(dim_df.filter(flag_col).select(key), key, "left_anti")


def decode(df: DataFrame, code_col: str, labels: CodeLabels) -> DataFrame:
    """Replace the codes in a column with their labels.

    Unmatched codes are left unchanged, while codes mapped to a null label become null; ``coalesce``
    cannot distinguish the two. Codes may be skewed, so the join with a lookup table is salted.
    Streams cannot be counted up front, so they use a fixed ``STREAM_SALTS`` salts per code.
    """
    code = column(code_col)
    if isinstance(labels, Mapping):
        position = array_position(literal_array(labels, "string"), code).cast("int")
        label = element_at(literal_array(labels.values(), "string"), position)
        return df.withColumn(code_col, when(position > 0, label).otherwise(code))
    join_key, hash_col, entry_col = make_unique_names(
        df.columns, "_code", "_row", "_entry"
    )
    lookup_df = labels.select(
        col("code").alias(join_key), struct("label").alias(entry_col)
    )
    keyed_df = df.withColumns({join_key: code, hash_col: content_hash(df)})
    if df.isStreaming:
        replicated_df = lookup_df.withColumn(
            hash_col, expr(f"explode(sequence(0L, {STREAM_SALTS - 1}))")
        )
        joined_df = keyed_df.withColumn(hash_col, pmod(hash_col, STREAM_SALTS)).join(
            replicated_df, [join_key, hash_col], "left"
        )
    else:
        joined_df = salted_join(keyed_df, lookup_df, [join_key], hash_col, "left")
    decoded = when(isnull(entry_col), code).otherwise(col(entry_col)["label"])
    return joined_df.withColumn(code_col, decoded).drop(join_key, hash_col, entry_col)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_key: str,
    how: str = "inner",
    *,
    lookup_key: str | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys to handle skew in ``df``.

    A hot key's rows are hashed on ``row_key`` into a number of salt buckets proportional to their
    count, and only that key's lookup rows are replicated to each bucket. For an inner join with a
    skewed lookup, ``lookup_key`` salts that side in the same way. Null keys never match, but are
    salted like any other key.
    """
    if how != "inner" and (how != "left" or lookup_key):
        raise ValueError("a salted join is inner, or left without a lookup_key")
    join_keys = list(on)
    key_hash = _key_hash(df, lookup_df, join_keys)
    left_hot_keys = _find_hot_keys(df, key_hash, rows_per_salt)
    salt_col, lookup_salt_col = make_unique_names(
        df.columns + lookup_df.columns, "_salt", "_lookup_salt"
    )
    left = _add_salt(df, key_hash, left_hot_keys, salt_col, divide_by=row_key)
    right = _add_salt(lookup_df, key_hash, left_hot_keys, salt_col)
    salt_cols = [salt_col]
    if lookup_key:
        right_hot_keys = _find_hot_keys(lookup_df, key_hash, rows_per_salt)
        # Force a sort-merge join: neither side is small enough to broadcast, whatever Spark estimates.
        left = _add_salt(left, key_hash, right_hot_keys, lookup_salt_col).hint("merge")
        right = _add_salt(
            right, key_hash, right_hot_keys, lookup_salt_col, divide_by=lookup_key
        )
        salt_cols.append(lookup_salt_col)
    return left.join(right, join_keys + salt_cols, how).drop(*salt_cols)


def _key_hash(df: DataFrame, lookup_df: DataFrame, join_keys: list[str]) -> Column:
    """Hash the join keys, cast to their common types so that both sides hash identically.

    Colliding keys get the same number of salt buckets, which does not affect the join result.
    """
    common_schema = df.select(*join_keys).union(lookup_df.select(*join_keys)).schema
    return xxhash64(
        *(column(field.name).cast(field.dataType) for field in common_schema)
    )


def _find_hot_keys(df: DataFrame, key_hash: Column, rows_per_salt: int) -> DataFrame:
    """Return the hash and salt bucket count of each key that needs more than one bucket.

    The result is broadcast, so it is capped at the ``MAX_HOT_KEYS`` most frequent keys, at 16 bytes
    each. Any other key has less than ``1 / MAX_HOT_KEYS`` of the rows and is joined unsalted.
    """
    n_buckets = expr(f"ceil(count(*) / {rows_per_salt}) AS _shares")
    bucket_counts = df.groupBy(key_hash.alias("_hot")).agg(n_buckets)
    return (
        bucket_counts.filter("_shares > 1")
        .orderBy(desc("_shares"), "_hot")
        .limit(MAX_HOT_KEYS)
    )


def _add_salt(
    df: DataFrame,
    key_hash: Column,
    hot_keys: DataFrame,
    salt_col: str,
    divide_by: str | None = None,
) -> DataFrame:
    """Salt each row by hashing ``divide_by``, or, if omitted, replicate it for each salt of its key."""
    hash_col, n_buckets_col = make_unique_names(df.columns, *hot_keys.columns)
    n_buckets = f"coalesce({n_buckets_col}, 1)"
    hashed_salt = f"pmod(xxhash64({divide_by}), {n_buckets})"
    all_salts = f"explode(sequence(0L, {n_buckets} - 1))"
    broadcast_keys = broadcast(hot_keys.toDF(hash_col, n_buckets_col))
    joined_df = df.join(broadcast_keys, key_hash == col(hash_col), "left")
    return joined_df.withColumn(
        salt_col, expr(hashed_salt if divide_by else all_salts)
    ).drop(hash_col, n_buckets_col)


def with_group_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    row_key: str,
    output_col: str,
    aggregate: Column,
) -> DataFrame:
    """Add a group aggregate to each row, avoiding a window that would put a group in one task."""
    aggregated_df = df.groupBy(*group_cols).agg(aggregate.alias(output_col))
    return salted_join(df, aggregated_df, group_cols, row_key, "left").select(
        *df.columns, output_col
    )
