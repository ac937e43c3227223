"""Validate the raw lines of delivered CSV returns and parse them into typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    when,
)

from yearloom.functions import csv
from yearloom.functions.columns import quote_identifier
from yearloom.functions.numbers import count_non_null, row_sum
from yearloom.sources.schemas import CASE_COUNTS, CASE_KEYS, case_numbers_schema

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

_LINE_COLUMNS = ("file_id", "line_no", "line_text", "status")
_TEXT_KEYS = CASE_KEYS[:-1]
_TEXT_FIELDS = rf"\A{','.join([csv.ANY_FIELD] * len(_TEXT_KEYS))}"

# Spreadsheets export integers as '12.0'.
_INTEGER_FIELD = csv.nullable_field_pattern(r"-?+[0-9]{1,9}+(?:\.0)?+")


def parse_records(
    lines: DataFrame, count_cols: Sequence[str] = CASE_COUNTS
) -> DataFrame:
    """Parse each line into a record with a ``status``, skipping headers and empty lines.

    Valid records get the typed columns of a wide return; invalid records keep their ``line_text``.
    """
    records = lines.filter("line_no <> 1 AND line_text <> ''")
    is_valid = col("status") == OK
    # ``inline`` blocks predicate pushdown, which would repeat the parse for each downstream filter.
    parsed = records.withColumn("status", _status(len(count_cols))).select(
        "file_id",
        "line_no",
        when(~is_valid, col("line_text")).alias("line_text"),
        "status",
        when(is_valid, _text_fields()).alias("texts"),
        inline(array(when(is_valid, _numbers(count_cols)))),
    )
    keys = (
        csv.missing_to_null(get("texts", i)).alias(key)
        for i, key in enumerate(_TEXT_KEYS)
    )
    return parsed.select(
        *_LINE_COLUMNS, *keys, "year", *map(quote_identifier, count_cols)
    )


def _status(n_counts: int) -> Column:
    def numeric_fields_match(pattern: str) -> Column:
        return rlike(
            "line_text", lit(rf"{_TEXT_FIELDS}(?:,{pattern}){{{n_counts + 1}}}+\z")
        )

    return (
        when(numeric_fields_match(_INTEGER_FIELD), OK)
        .when(numeric_fields_match(csv.ANY_FIELD), BAD_NUMBER)
        .otherwise(BAD_SHAPE)
    )


def _text_fields() -> Column:
    # Bypass Spark's CSV parser, which can drop a NUL character from a quoted field.
    return csv.split_record(regexp_extract("line_text", _TEXT_FIELDS, 0))


def _numbers(count_cols: Sequence[str]) -> Column:
    # In a valid record's numeric fields, anything other than signs, digits and commas is a quote,
    # a null marker or '.0'. Strip these so Spark can parse the numbers as their declared types.
    numeric_csv = regexp_replace("line_text", rf"{_TEXT_FIELDS},|\.0|[^-0-9,.]++", "")
    return from_csv(numeric_csv, case_numbers_schema(count_cols))


def valid_returns(records: DataFrame) -> DataFrame:
    """Select the valid records as wide-format returns."""
    return records.filter(col("status") == OK).drop(*_LINE_COLUMNS)


def quarantine(records: DataFrame) -> DataFrame:
    """Select the invalid records with their file ID, line number, raw text and status."""
    return records.filter(col("status") != OK).select(*_LINE_COLUMNS)


def build_audit_report(records: DataFrame) -> DataFrame:
    """Report each record's status and, if valid, its keys, number of non-null counts and total."""
    count_cols = records.columns[len(_LINE_COLUMNS) + len(CASE_KEYS) :]
    is_valid = col("status") == OK
    return records.select(
        "file_id",
        "line_no",
        "status",
        *CASE_KEYS,
        when(is_valid, count_non_null(count_cols)).alias("n_counts"),
        when(is_valid, coalesce(row_sum(count_cols), lit(0))).alias("total_cases"),
    )
