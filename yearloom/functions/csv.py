"""Parsing of strict RFC 4180 records, null markers and plain decimal numbers.

Spark's CSV reader silently repairs stray quotes and pads short records. These
expressions detect malformed records so they can be quarantined.
All quantifiers are possessive, so matching is linear and stack-safe for any line length.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    when,
)

from yearloom.functions.text import replace_literal

# Null markers used in source files.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "NaN", "None")

# Null markers exported by spreadsheets, data frames and C runtimes.
EXPORTED_NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark CSV read/write options for RFC 4180 quoting with no whitespace trimming.
RFC_4180_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

ANY_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'

# As in most parsers, quoting applies only from the start of a field to the closing quote.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_LENIENT_FIELD = rf'(?:{_OPEN_QUOTE}"|(?!"))[^,]*+'

_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER = rf"\A-?+{_DECIMAL}\z"
_WHOLE_NUMBER = r"\A-?+[0-9]{1,18}+\z"
_SCIENTIFIC_NUMBER = rf"\A[-+]?+{_DECIMAL}(?:[eE][-+]?+[0-9]{{1,3}}+)?+\z"
# With at most 15 digits and below 10^15, a number is an integer iff its nearest double is.
_SHORT_NUMBER = r"\A[-+]?+[0-9]{1,6}+(?:\.[0-9]{0,9}+)?+(?:[eE][-+]?+0{0,2}[0-9])?+\z"

# Numbers exported by other programs may also have padding, a plus sign or an exponent.
_EXPORTED_NUMBER = rf"\A *+[-+]?+{_DECIMAL}(?:[eE][-+]?+[0-9]++)?+ *+\z"
_EXPORTED_WHOLE_NUMBER = r"\A *+[-+]?+[0-9]{1,18}+ *+\z"


def nullable_field_pattern(pattern: str) -> str:
    """Build a regex for an optionally quoted field that matches ``pattern`` or a null marker."""
    null_markers = [re.escape(marker) for marker in NULL_MARKERS if marker]
    value = "|".join([pattern, *null_markers])
    return f'(?:{value}|"(?:{value})?+")?+'


def is_well_formed(line: Column) -> Column:
    """Check whether a line is a valid CSV record with any number of fields."""
    return line.rlike(rf"\A{ANY_FIELD}(?:,{ANY_FIELD})*+\z")


def split_record(line: Column) -> Column:
    """Split a line into unquoted fields; return null if it is empty or malformed."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({ANY_FIELD})"))
    return when(line.rlike(r'\A[^"\r\n]++\z'), split(line, ",")).when(
        (line != "") & is_well_formed(line), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace_literal(inner, '""', '"')).otherwise(
        field
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether a record prefix ends inside a quoted field."""
    return text.rlike(rf"\A(?:{_LENIENT_FIELD},)*+{_OPEN_QUOTE}\z")


def split_record_lenient(record: Column) -> Column:
    """Split any record into unquoted fields; an empty field is null and ``""`` is an empty string.

    Stray quotes within a field and any characters after a closing quote are kept as literal text.
    """

    def unquote_field(field: Column) -> Column:
        quoted, suffix = (
            regexp_extract(field, rf'(?s)({_OPEN_QUOTE})"?(.*)', i) for i in (1, 2)
        )
        text = concat(replace_literal(substr(quoted, lit(2)), '""', '"'), suffix)
        return when(field.startswith('"'), text).when(field != "", field)

    has_quote = record.contains('"')
    comma_split = split(record, ",")
    raw_fields = when(~has_quote, comma_split).otherwise(
        regexp_extract_all(
            concat(lit(","), record), lit(f",((?:{_OPEN_QUOTE})?+[^,]*+)")
        )
    )
    has_empty_field = concat(lit(","), record, lit(",")).contains(",,")
    return when(
        has_quote | has_empty_field, transform(raw_fields, unquote_field)
    ).otherwise(comma_split)


def missing_to_null(
    field: Column, null_markers: Sequence[str] = NULL_MARKERS
) -> Column:
    """Replace null markers with null."""
    return when(~field.isin(*null_markers), field)


def to_number(field: Column) -> Column:
    """Parse a plain decimal such as '-3', '.2' or '007'; return null for anything else."""
    return when(field.rlike(_NUMBER), field.cast("double"))


def to_exported_number(field: Column) -> Column:
    """Parse a number such as ' +1.5E-3' or '-inf'; return null for anything else."""
    # A cast alone would also accept Java literals such as '7d' and '0x1p3'.
    is_number = field.rlike(_EXPORTED_NUMBER) | field.rlike(
        r"(?i)\A[-+]?+inf(?:inity)?+\z"
    )
    return when(is_number, field.cast("double"))


def to_whole_number(field: Column) -> Column:
    """Parse a field such as '120', '120.0' or '1.2e+02' as an exact bigint.

    Return null if it has any fractional part, is out of range or is not numeric.
    """
    rounded = field.try_cast("decimal(38, 0)").try_cast("bigint")
    # Rounding is lossless only if the significant digits are unchanged.
    digits = btrim(regexp_replace(field, "[eE].*+|[^0-9]", ""), lit("0"))
    is_exact = digits == btrim(rounded.cast("string"), lit("-0"))
    as_double = field.cast("double")
    return (
        when(field.rlike(_WHOLE_NUMBER), field.cast("bigint"))
        .when(
            field.rlike(_SHORT_NUMBER),
            when(as_double % 1 == 0, as_double.cast("bigint")),
        )
        .when(
            field.rlike(_SCIENTIFIC_NUMBER),
            when(digits == "", 0).when(is_exact, rounded),
        )
    )


def inferred_type(field: Column, *, plain_only: bool = True) -> Column:
    """Aggregate to the narrowest type (bigint, double or string) that fits all non-null fields.

    Defaults to double if there are no values. ``plain_only=False`` also accepts '+5' and '1e+05'.
    """
    integer_pattern = _WHOLE_NUMBER if plain_only else _EXPORTED_WHOLE_NUMBER
    number_pattern = _NUMBER if plain_only else _EXPORTED_NUMBER
    type_rank = (
        when(field.rlike(integer_pattern), 1)
        .when(field.rlike(number_pattern), 2)
        .when(field.isNotNull(), 3)
    )
    max_rank = F.max(type_rank)
    return (
        when(max_rank == 1, "bigint").when(max_rank == 3, "string").otherwise("double")
    )
