"""Filter rows by membership in a key set of any size."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from yearloom.functions.choices import required_filter
from yearloom.functions.columns import column, quote_identifier, make_unique_names
from yearloom.operators.joins import content_hash, salted_join
from yearloom.sources.scratch import store

# The keys to keep: a collection, or the first column of a DataFrame.
KeySelection = Collection | DataFrame

# Maximum number of values to push down to the scan, which can then skip row groups and pages.
MAX_PUSHDOWN_VALUES = 1_000
# A word and its index take 16 bytes, which caps a Bloom filter at 16 MB.
MAX_FILTER_WORDS = 1 << 20

# These settings give a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


@dataclass(frozen=True)
class BloomFilter:
    """A size-bounded, blocked Bloom filter. It allows false positives but no false negatives.

    Each key sets several bits of one 64-bit word, so the filter is a small table of ``words`` that
    is built by one aggregation and probed by a broadcast join. Once the size limit is reached, more
    than four keys per word raise the false positive rate instead of growing the filter.
    """

    words: DataFrame
    n_words: int
    key_type: str

    @classmethod
    def of(cls, keys_df: DataFrame, max_words: int = MAX_FILTER_WORDS) -> BloomFilter:
        """Build a filter from the non-null values in the first column. Scans ``keys_df`` twice."""
        key, key_type = keys_df.dtypes[0]
        n_words = min(max_words, max(1, math.ceil(keys_df.count() / _KEYS_PER_WORD)))
        word_index, bitmask = _word_and_bits(key, key_type, n_words)
        non_null_df = keys_df.filter(column(key).isNotNull())
        words = non_null_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        return cls(words, n_words, key_type)

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` might be in the filter, without shuffling ``df``."""
        word_index, bitmask = _word_and_bits(key, self.key_type, self.n_words)
        index_col, bits_col = make_unique_names(df.columns, *self.words.columns)
        might_contain = (word_index == col(index_col)) & (
            col(bits_col).bitwiseAND(bitmask) == bitmask
        )
        words = broadcast(self.words.toDF(index_col, bits_col))
        return df.filter(column(key).isNotNull()).join(words, might_contain, "semi")


def _word_and_bits(key: str, key_type: str, n_words: int) -> tuple[Column, Column]:
    key_hash = f"xxhash64(try_cast({quote_identifier(key)} AS {key_type}))"
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return expr(f"shiftrightunsigned({key_hash}, 32) % {n_words}"), expr(
        " | ".join(bits)
    )


def semi_join(
    df: DataFrame, key: str, keys_df: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Keep the rows whose ``key`` is in the first column of ``keys_df``, without duplicating them.

    A :class:`BloomFilter` removes nearly all non-matching rows before the exact join's shuffle.
    That join is salted because keys may be skewed. Nulls never match. Mismatched key types are
    coerced as in any join, so the string '007' matches the number 7.
    """
    join_key, hash_col = make_unique_names(df.columns, "_key", "_row")
    coerced_keys = (
        df.select(column(key))
        .limit(0)
        .union(keys_df.select(column(keys_df.columns[0])))
    )
    distinct_keys = store(coerced_keys.toDF(join_key).distinct(), "chosen-keys")
    candidates_df = BloomFilter.of(distinct_keys, max_words).narrow(df, key)
    keyed_df = candidates_df.withColumns(
        {join_key: column(key), hash_col: content_hash(df)}
    )
    return salted_join(keyed_df, distinct_keys, [join_key], hash_col).select(
        *map(column, df.columns)
    )


def filter_by_keys(df: DataFrame, key: str, selected_keys: KeySelection) -> DataFrame:
    """Filter to the selected keys, using a predicate for small sets or else a :func:`semi_join`."""
    if isinstance(selected_keys, DataFrame):
        head_rows = selected_keys.select(column(selected_keys.columns[0])).take(
            MAX_PUSHDOWN_VALUES + 1
        )
        if len(head_rows) > MAX_PUSHDOWN_VALUES:
            return semi_join(df, key, selected_keys)
        selected_keys = [value for (value,) in head_rows]
    values = [value for value in selected_keys if value is not None]
    if len(values) <= MAX_PUSHDOWN_VALUES:
        return df.filter(required_filter(key, values))
    return semi_join(
        df, key, df.sparkSession.createDataFrame(pa.table({"value": values}))
    )
