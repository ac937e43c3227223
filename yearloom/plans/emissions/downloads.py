"""Ingest CSV downloads of the economies and the indicator extract in their source format."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    raise_error,
    size,
    transform,
    when,
)

from yearloom.functions import csv
from yearloom.functions.arrays import array_to_columns
from yearloom.functions.columns import literal_array
from yearloom.functions.periods import parse_year_column
from yearloom.functions.text import label
from yearloom.sources import schemas
from yearloom.sources.constraints import QUARANTINE, validate_rows
from yearloom.sources.csv_files import (
    read_raw_header,
    read_records,
    require_well_formed_records,
)
from yearloom.sources.outputs import OutputFolder
from yearloom.sources.scratch import Workspace

ECONOMIES_TABLE = "economies"
EXTRACT_TABLE = "indicator_wide"

# Maps each table column to its source CSV header, in schema order.
SOURCE_HEADERS = {
    "id": "id",
    "name": "name",
    "is_aggregate": "aggregate",
    "region_code": "region",
    "income_code": "incomeLevel",
}


def import_economies(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the ``economies`` table with a CSV download and return the new table.

    If :func:`ingest_economies` rejects the download, the existing table is left unchanged.
    """
    output = OutputFolder(spark, output_dir)
    with Workspace(spark):
        economies = ingest_economies(spark, source_path, output, headers)
        with output.publish(refused=None) as draft:
            draft.parts.pop(QUARANTINE, None)
            return draft.replace(ECONOMIES_TABLE, economies)


def ingest_economies(
    spark: SparkSession,
    source_path: str,
    output: OutputFolder,
    headers: Mapping[str, str] | None,
) -> DataFrame:
    """Read with :func:`read_economies_download` and enforce unique IDs to prevent join fan-out.

    Identical rows are deduplicated across all files. Any remaining rows with a null or duplicate
    ID are written to the output's quarantine, and ``ConstraintViolationError`` is raised.
    """
    return validate_rows(
        read_economies_download(spark, source_path, headers), key=["id"]
    ).admit(source_path, output)


def read_economies_download(
    spark: SparkSession, source_path: str, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV download and conform it to the ``economies`` schema.

    Columns are mapped by ``SOURCE_HEADERS``, with overrides from ``headers``; unmapped columns are
    ignored. Missing region or income columns default to empty strings. Any other missing column
    raises ``MissingColumnsError`` naming its header. Strings are preserved, including 'NA', which
    is a valid code. A record with the wrong field count or an invalid boolean fails when evaluated.
    """
    if unknown := [name for name in headers or {} if name not in SOURCE_HEADERS]:
        raise ValueError(f"{ECONOMIES_TABLE} has no columns {unknown}")
    header_mapping = {**SOURCE_HEADERS, **(headers or {})}
    csv_headers = read_raw_header(spark, source_path)
    required = (
        header_mapping[name] for name in schemas.REQUIRED_COLUMNS[ECONOMIES_TABLE]
    )
    if missing := [header for header in required if header not in csv_headers]:
        raise schemas.MissingColumnsError(source_path, missing)

    columns = (
        (
            get("fields", csv_headers.index(header))
            if header in csv_headers
            else lit("")
        ).alias(name)
        for name, header in header_mapping.items()
    )
    raw = require_well_formed_records(
        read_records(spark, source_path, csv_headers)
    ).select(*columns)
    return raw.withColumn("is_aggregate", _parse_boolean(col("is_aggregate")))


def _parse_boolean(field: Column) -> Column:
    """Parse a flag, raising on invalid values because null would count a roll-up as a country."""
    text = _missing_to_null(field)
    parse_error = raise_error(label("a roll-up flag is neither true nor false: ", text))
    return when(text.isNotNull(), coalesce(text.try_cast("boolean"), parse_error))


def ingest_extract(
    spark: SparkSession, source_path: str, output: OutputFolder
) -> DataFrame:
    """Read and validate an extract CSV, returning one column per year, such as ``yr2020``.

    Codes are preserved, including 'NA'. Records with the wrong field count or a value that is
    neither numeric nor missing are written to the output's quarantine with their source file and
    fields, and ``ConstraintViolationError`` is raised. ``ValueError`` is raised if the header lacks
    either key column, has a non-key column that is not a year, or has duplicate keys or years.
    """
    header = read_raw_header(spark, source_path)
    keys = schemas.INDICATOR_KEYS
    schemas.require_columns(EXTRACT_TABLE, header)
    index_by_year = {
        parse_year_column(name): i for i, name in enumerate(header) if name not in keys
    }
    if len(keys) + len(index_by_year) != len(header):
        raise ValueError(f"{source_path} has several columns for one key or year")
    raw_values = transform(
        literal_array(index_by_year.values(), "int"),
        lambda i: _missing_to_null(get("fields", i)),
    )
    records = read_records(spark, source_path, header).withColumn("texts", raw_values)
    parsed = records.withColumn("values", transform("texts", csv.to_exported_number))
    has_invalid_number = size(array_compact("values")) < size(array_compact("texts"))
    flagged = parsed.select(
        "file",
        *(get("fields", header.index(key)).alias(key) for key in keys),
        "values",
        when(has_invalid_number | isnotnull("malformed_text"), col("fields")).alias(
            "fields"
        ),
        "malformed_text",
    )
    rules = {
        "bad_shape": isnotnull("malformed_text"),
        "bad_number": isnotnull("fields"),
    }
    validated = validate_rows(flagged, rules).admit(source_path, output)
    return validated.select(
        *keys, *array_to_columns("values", *(f"yr{year:04d}" for year in index_by_year))
    )


def _missing_to_null(field: Column) -> Column:
    return csv.missing_to_null(field, csv.EXPORTED_NULL_MARKERS)
