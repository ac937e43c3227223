"""Shared helpers for corpus operators: text expressions and joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    split,
    xxhash64,
)

from yearloom.functions.columns import column
from yearloom.llm.arrays import text_chunks

T = TypeVar("T")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rows are keyed by id and content hash, because ids alone may be null or duplicated.
ROW_KEY = ("doc_id", "row_hash")

_ROW_NUMBER = "corpus_row"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_into_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_into_lines(text: Column) -> Column:
    """Split text on line feeds. Empty text produces one empty line."""
    return split(text, "\n", -1)


def row_hash(*context_columns: Column) -> Column:
    """Hash the text and any other columns that affect the result, for use in ``ROW_KEY``."""
    return xxhash64(text_or_empty(), *context_columns).alias("row_hash")


def with_row_numbers(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a metadata-tagged unique row number, and return the DataFrame and the column name.

    Materialise the result immediately, bucketed by that column. Annotations can then be joined on
    the row number without shuffling the documents. Null and duplicate ids do not cause skew.
    """
    name = unique_column_name(docs, _ROW_NUMBER)
    row_number = monotonically_increasing_id().alias(name, metadata={_ROW_NUMBER: True})
    return docs.select("*", row_number), name


def row_number_columns(df: DataFrame) -> list[str]:
    """Return a list with the name of the :func:`with_row_numbers` column, or an empty list."""
    return [field.name for field in df.schema if _ROW_NUMBER in field.metadata][:1]


def row_key_columns(df: DataFrame) -> list[str]:
    """Return the ``ROW_KEY`` columns, followed by the row number column if present."""
    return [*ROW_KEY, *row_number_columns(df)]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {existing.lower() for existing in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    name = unique_column_name(df, "fields")
    with_struct = df.select("*", explode(F.array(struct)).alias(name))
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, *context_columns: Column
) -> tuple[DataFrame, str]:
    """Left-join documents to ``annotations_df``, which must be unique by :func:`row_key_columns`.

    Each annotation is added as a struct column, whose name is also returned. Annotations grow with
    the corpus and are far larger in memory than on disk, so they are never broadcast. They are
    small relative to the texts, though, so a shuffle hash join is used to avoid sorting the texts.
    Texts bucketed by row number are not shuffled either.
    """
    name = unique_column_name(docs, "note")
    annotation = col(name)
    join_condition = column("doc_id").eqNullSafe(annotation["doc_id"]) & (
        row_hash(*context_columns) == annotation["row_hash"]
    )
    for row_number_column in row_number_columns(docs):
        join_condition = column(row_number_column) == annotation[row_number_column]
    annotation_structs = annotations_df.select(F.struct("*").alias(name)).hint(
        "shuffle_hash"
    )
    return docs.join(annotation_structs, join_condition, "left"), name


def make_text_udf(
    transform_factory: Callable[[], Callable[..., pa.Array]], return_type: str
) -> Callable:
    """Create an Arrow UDF that takes a text column and any additional columns.

    ``transform_factory`` is called once per task and returns a function over Arrow arrays. That
    function receives about a megabyte of whole texts at a time, never null or malformed.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in batches:
            arrays = batch.flatten()
            for chunk in text_chunks(arrays[0]):
                yield transform(*(array[chunk] for array in arrays))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform_batches(batches)
        # Workers are reused across tasks and would otherwise retain peak memory in later stages.
        for pool in pa.default_memory_pool(), pa.system_memory_pool():
            pool.release_unused()

    udf = arrow_udf(compute, return_type)
    return lambda text, *extra_columns: udf(
        F.struct(sanitize_text(text), *extra_columns)
    )


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for an object that is lazily built once per Python worker.

    A worker keeps a broadcast value for as long as its tasks use it, so a cache stored there stays
    warm across tasks. Results must not depend on that reuse.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def sanitize_text(text: Column) -> Column:
    """Replace nulls with empty strings and malformed bytes with U+FFFD, for decoding in Python."""
    return make_valid_utf8(coalesce(text, lit("")))


def named_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct from a mapping of field names to columns."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))
