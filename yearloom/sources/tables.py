"""Readers for a data directory that stores each table as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, inline, xxhash64

from yearloom.functions.columns import literal_array
from yearloom.sources import schemas

log = logging.getLogger(__name__)

# Exceptions that Spark raises for a missing, unreadable or corrupt source.
READ_ERRORS = (PySparkException, Py4JJavaError)


class LoadResult(NamedTuple):
    """A loaded table, or an empty table and an error message if the source was not found."""

    table: DataFrame
    error: str | None


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def declared_schema(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's schema, inspecting its files if it is wide or has required columns."""
    if name in schemas.TABLE_SCHEMAS and name not in schemas.REQUIRED_COLUMNS:
        return schemas.TABLE_SCHEMAS[name]
    return schemas.get_table_schema(
        name, read_wide_table(spark, data_dir, name).columns
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    reader = spark.read.schema(declared_schema(spark, data_dir, name))
    return reader.parquet(table_path(data_dir, name))


def read_wide_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with schema merging, to include columns added over time."""
    return spark.read.parquet(table_path(data_dir, name), mergeSchema=True)


def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide indicator extract with two string keys and all other columns as doubles."""
    return read_table(spark, data_dir, "indicator_wide")


def read_present_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like :func:`read_table`, but drop missing columns instead of null-filling."""
    source_columns = spark.read.parquet(table_path(data_dir, name)).columns
    df = spark.read.schema(schemas.get_table_schema(name, source_columns)).parquet(
        table_path(data_dir, name)
    )
    return df.drop(*(column for column in df.columns if column not in source_columns))


def load(
    spark: SparkSession, path: str, schema: str, *, empty_if_missing: bool = False
) -> LoadResult:
    """Read Parquet with the given schema. A missing source raises unless ``empty_if_missing``."""
    try:
        return LoadResult(spark.read.schema(schema).parquet(path), None)
    except AnalysisException as error:
        if not empty_if_missing:
            raise
        log.warning("Could not load %s: %s", path, error_summary(error))
        return LoadResult(empty_table(spark, schema), error_summary(error))


def fingerprint(spark: SparkSession, data_dir: str, names: Iterable[str]) -> str:
    """Return a fingerprint that changes when a file in these tables is added, removed or rewritten.

    Uses only file paths, sizes and modification times. At least one table must exist.
    """
    pattern = table_path(data_dir, "{" + ",".join(names) + "}")
    files = spark.read.load(pattern, format="binaryFile", recursiveFileLookup=True)
    summary = files.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    )
    return "{}:{}".format(*summary.first())


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding ``createDataFrame``'s Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_array(rows, f"struct<{schema}>"))
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return literal_table(spark, [], schema).limit(0)


def error_summary(error: Exception) -> str:
    """Return the first line of an exception's message, without the stack trace."""
    message = str(error.java_exception if isinstance(error, Py4JJavaError) else error)
    return message.strip().partition("\n")[0] or type(error).__name__
