"""Shared helpers for conversation operators: compact turn metadata and turn ordering.

A table of turns has ``conv_id``, ``turn``, ``role`` and ``text`` columns; any others are ignored.
Null roles and texts are treated as empty, and rows with a null id form one conversation. Turns are
ordered by ``turn`` with nulls first. Ties are broken by role, the first ``OPENING_CHARS``
characters of the text and then its hash, so ordering never sorts or shuffles the full texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    md5,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema

from yearloom.llm.corpus import text_or_empty

OPENING_CHARS = 48
TURN_ORDER = ("turn", "role", "opening", "content")

_DIGESTS_PER_BATCH = 10_000


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select the four turn columns, replacing null roles and texts with empty strings.

    Also adds ``content``, a 128-bit hash of the role and text.
    """
    role = coalesce(col("role"), lit(""))
    text = text_or_empty()
    content_hash = unhex(md5(concat_ws(":", length(role), role, text))).alias("content")
    return turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), content_hash
    )


def turn_marks(turns: DataFrame, *text_features: Column) -> DataFrame:
    """Select each turn's ``conv_id``, the ``TURN_ORDER`` columns and the given text features."""
    with_opening = normalize_turns(turns).withColumn(
        "opening", substring("text", 1, OPENING_CHARS)
    )
    return with_opening.select("conv_id", *TURN_ORDER, *text_features)


def ordered_sha256_by_key(
    df: DataFrame, key: str, order: str, text: Column, separator: str
) -> DataFrame:
    """Return each ``key`` with the hex ``sha256`` of its non-null texts concatenated in ``order``.

    A digest cannot be partially aggregated, so each key's texts stream through a single task, which
    holds only one batch in memory at a time.
    """
    schema = df.select(key, lit("").alias("sha256")).schema
    arrow_schema = to_arrow_schema(schema)
    separator_bytes = separator.encode()

    def hash_group(rows: Iterator[tuple]) -> str:
        digest = hashlib.sha256(next(rows)[1])
        for _, text_bytes in rows:
            digest.update(separator_bytes + text_bytes)
        return digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b[0].to_pylist(), b[1].to_pylist()))
        digests = (
            (group_key, hash_group(group))
            for group_key, group in groupby(rows, itemgetter(0))
        )
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*digest_batch))), schema=arrow_schema
            )

    texts = df.select(key, order, text.cast("binary")).toDF("key", "place", "piece")
    sorted_texts = (
        texts.dropna(subset="piece")
        .repartition("key")
        .sortWithinPartitions("key", "place")
    )
    return sorted_texts.select("key", "piece").mapInArrow(hash_partition, schema)
