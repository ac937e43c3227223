"""Validate and parse wide-format returns from CSV files with headers.

Columns are matched by position: country, two codes and year, followed by the counts named in the
header. Numbers are validated by value, so '1.2e+02' is a valid count and '2.5' is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)

from yearloom.functions import csv
from yearloom.functions.arrays import array_to_columns
from yearloom.functions.numbers import count_non_null, row_sum
from yearloom.plans.cases.deliveries import BAD_NUMBER, BAD_SHAPE, OK
from yearloom.plans.cases.returns import count_names
from yearloom.sources.schemas import CASE_KEYS

# Marks an unparseable count. It is also a legal value, so records containing it are revalidated.
_PARSE_ERROR_SENTINEL = -(2**63)


def get_count_columns(header: Sequence[str]) -> Sequence[str]:
    """Return the count column names in a header, raising ``ValueError`` if there are none."""
    if len(header) <= len(CASE_KEYS):
        raise ValueError(
            f"returns need {len(CASE_KEYS)} keys and a count, but have {header}"
        )
    return header[len(CASE_KEYS) :]


def validate_records(records: DataFrame) -> DataFrame:
    """Add a validation ``status`` and typed keys to each record from ``csv_files.read_records``.

    Valid records get a ``counts`` array; invalid records keep their raw fields. The status is
    'bad_shape' for the wrong number of fields, and 'bad_number' if the year or a count is neither
    missing nor an integer.
    """
    *text_keys, year = (
        _null_if_missing(get("fields", i)) for i in range(len(CASE_KEYS))
    )
    raw_counts = F.slice("fields", len(CASE_KEYS) + 1, size("fields"))
    parsed = records.select(
        "*",
        *(text.alias(key) for text, key in zip(text_keys, CASE_KEYS)),
        csv.to_whole_number(year).try_cast("int").alias("year"),
        transform(raw_counts, _parse_count_or_sentinel).alias("counts"),
    )
    status = (
        when(isnotnull("malformed_text"), BAD_SHAPE)
        .when(year.isNotNull() & isnull("year"), BAD_NUMBER)
        .when(array_position("counts", _PARSE_ERROR_SENTINEL) == 0, OK)
        .when(exists(raw_counts, _is_invalid_number), BAD_NUMBER)
        .otherwise(OK)
    )
    is_valid = col("status") == OK
    return parsed.withColumn("status", status).select(
        "file",
        "status",
        *CASE_KEYS,
        when(is_valid, col("counts")).alias("counts"),
        when(~is_valid, col("fields")).alias("fields"),
        "malformed_text",
    )


def _null_if_missing(field: Column) -> Column:
    return csv.missing_to_null(field, csv.EXPORTED_NULL_MARKERS)


def _parse_count_or_sentinel(field: Column) -> Column:
    count = coalesce(csv.to_whole_number(field), lit(_PARSE_ERROR_SENTINEL))
    return when(~field.isin(*csv.EXPORTED_NULL_MARKERS), count)


def _is_invalid_number(field: Column) -> Column:
    return _null_if_missing(field).isNotNull() & csv.to_whole_number(field).isNull()


def good_returns(validated: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Select the valid records as wide-format returns."""
    return validated.filter(col("status") == OK).select(
        *CASE_KEYS, *array_to_columns("counts", *count_cols)
    )


def quarantine(validated: DataFrame) -> DataFrame:
    """Select the invalid records with their file, status, raw fields and any parsed keys."""
    return validated.filter(col("status") != OK).drop("counts")


def account_for(returns: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count records by status, country and year, plus non-null counts and cases for valid ones."""
    count_cols = count_names(returns)
    group_cols = ["status", "country", "year"]
    valid_df = returns.select(
        lit(OK).alias("status"),
        "country",
        "year",
        count_non_null(count_cols).alias("n_counts"),
        coalesce(row_sum(count_cols), lit(0)).alias("cases"),
    )
    records = valid_df.unionByName(
        quarantined.select(*group_cols), allowMissingColumns=True
    )
    return records.groupBy(*group_cols).agg(
        F.count("*").alias("n_records"),
        F.sum("n_counts").alias("n_counts"),
        F.sum("cases").alias("cases"),
    )
