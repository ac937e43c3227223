"""Read and write CSV files with headers and configurable null markers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    lit,
    raise_error,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from yearloom.functions import csv
from yearloom.functions.arrays import array_to_columns
from yearloom.functions.columns import column, literal_array
from yearloom.functions.numbers import to_integer_strict
from yearloom.functions.text import label, replace_literal
from yearloom.operators.ordering import number_rows_per_group
from yearloom.sources.csv_records import read_record_texts


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    null_markers: Sequence[str] = csv.EXPORTED_NULL_MARKERS,
    *,
    rename: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a common header, failing on a header or field count mismatch.

    Columns in ``schema`` are cast to their declared types. The rest are inferred as bigint, double
    or string in one extra pass over all values. Spark's built-in inference supports only one null
    marker, so a single 'NA' would turn a numeric column into a string column.

    ``rename`` maps source column names to the names used in the result and in ``schema``. With
    ``multiline``, quoted fields may contain line breaks, at the cost of materializing the lines once.
    """
    if multiline:
        records_df = require_well_formed_records(
            read_records(spark, path, read_raw_header(spark, path))
        )
        raw_df = records_df.select(
            *array_to_columns("fields", *read_header(spark, path, multiline=True))
        )
    else:
        reader = spark.read.options(**csv.RFC_4180_OPTIONS)
        raw_df = reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    raw_df = raw_df.toDF(*rename_header(raw_df.columns, rename or {}))
    cleaned_df = raw_df.select(
        *(csv.missing_to_null(column(c), null_markers).alias(c) for c in raw_df.columns)
    )
    declared_schema = StructType.fromDDL(schema) if schema else []
    column_types = {f.name: f.dataType.simpleString() for f in declared_schema}
    undeclared_cols = [name for name in cleaned_df.columns if name not in column_types]
    if undeclared_cols:
        inferred_types = (
            csv.inferred_type(column(name), plain_only=False)
            for name in undeclared_cols
        )
        column_types.update(
            zip(undeclared_cols, cleaned_df.agg(*inferred_types).first())
        )
    return cleaned_df.select(
        *(_cast_column(name, column_types[name]) for name in cleaned_df.columns)
    )


def rename_header(header: Sequence[str], rename: Mapping[str, str]) -> list[str]:
    """Apply ``rename`` to a header, raising ValueError if it refers to an unknown column."""
    if unknown_cols := [name for name in rename if name not in header]:
        raise ValueError(f"the files have no columns {unknown_cols}")
    return [rename.get(name, name) for name in header]


def _cast_column(name: str, data_type: str) -> Column:
    if not data_type.endswith("int"):
        return column(name).cast(data_type).alias(name)
    # Integers are often exported as '12.0' or '1e+05'.
    decimal_fallback = to_integer_strict(
        column(name).cast("decimal(38, 18)"), name, data_type
    )
    return coalesce(column(name).try_cast(data_type), decimal_fallback).alias(name)


def read_header(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> list[str]:
    """Return the column names from the CSV header."""
    reader = spark.read.options(**csv.RFC_4180_OPTIONS, multiLine=multiline)
    return reader.csv(path, header=True).columns


def read_raw_header(spark: SparkSession, path: str) -> list[str]:
    """Return one file's header names verbatim, or an empty list if the files are empty."""
    reader = spark.read.options(**csv.RFC_4180_OPTIONS, multiLine=True)
    return [name or "" for name in reader.csv(path).first() or ()]


def read_records(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Parse CSV records into ``file``, ``fields`` and ``malformed_text`` columns.

    Fields are unquoted but otherwise unchanged: an empty field is null and ``""`` is an empty
    string. ``malformed_text`` is set only for records with the wrong field count or an unterminated
    quote. Short records are padded with nulls. A header that differs from ``header`` is an error.

    Quoted fields may contain line breaks, and large files are still read in parallel.
    """
    text, fields = col("text"), col("fields")

    def normalize_header(names: Column) -> Column:
        return transform(
            names, lambda name: replace_literal(concat_ws("", name), "\r", "")
        )

    header_matches = normalize_header(
        csv.split_record_lenient(text)
    ) == normalize_header(literal_array(header, "string"))
    header_error = raise_error(
        label("the header differs from the others in ", col("file"))
    )
    is_data = (
        when(~col("is_first"), True).when(header_matches, False).otherwise(header_error)
    )
    # A plain filter would let downstream predicates and their casts be pushed down to header rows.
    parsed_fields = explode(when(is_data, array(csv.split_record_lenient(text))))
    n_missing = len(header) - size(fields)
    padded_fields = concat(fields, array_repeat(lit(None).cast("string"), n_missing))
    is_malformed = (n_missing != 0) | (
        text.contains('"') & csv.ends_inside_quotes(text)
    )
    return (
        read_record_texts(spark, path)
        .withColumn("fields", parsed_fields)
        .select(
            "file",
            when(n_missing > 0, padded_fields).otherwise(fields).alias("fields"),
            when(is_malformed, text).alias("malformed_text"),
        )
    )


def require_well_formed_records(records_df: DataFrame) -> DataFrame:
    """Select ``fields`` from :func:`read_records` output. Malformed records raise when evaluated."""
    malformed_error = raise_error(
        label("a record does not fit the header: ", col("malformed_text"))
    )
    fields = when(isnull("malformed_text"), col("fields")).otherwise(malformed_error)
    return records_df.select(fields.alias("fields"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files as numbered lines: file_id (a path hash), line_no, received_at and line_text.

    Large files are read in splits as usual, with line numbers continuing across splits.
    """
    lines_df = spark.read.text(path).selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS serial",
        "convert_timezone('UTC', _metadata.file_modification_time) AS received_at",
        "value AS line_text",
    )
    numbered_df = number_rows_per_group(
        lines_df, ["file_id"], ["split_start", "serial"], "line_no"
    )
    return numbered_df.selectExpr(
        "file_id", "int(line_no) AS line_no", "received_at", "line_text"
    )


def get_common_header(lines_df: DataFrame) -> list[str]:
    """Return the header from :func:`read_lines` output, which must be the same in every file."""
    headers_df = (
        lines_df.filter("line_no = 1")
        .select(csv.split_record(col("line_text")))
        .distinct()
    )
    headers = [header for (header,) in headers_df.take(2)]
    if len(headers) != 1 or headers[0] is None:
        raise ValueError(f"the files do not share one well-formed header: {headers}")
    return headers[0]


def write_csv(df: DataFrame, path: str, null_marker: str = "") -> None:
    """Write CSV with headers to a new folder: nulls as ``null_marker``, empty strings as ``""``.

    Files are numbered by partition, so file name order preserves the order of a sorted DataFrame.
    """
    writer = df.write.options(**csv.RFC_4180_OPTIONS)
    writer.csv(path, header=True, nullValue=null_marker, emptyValue='""')
