"""String cleaning, splitting and concatenation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    lower,
    nullif,
    octet_length,
    pandas_udf,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    substring_index,
    when,
)

from yearloom.functions.columns import ColumnOrName

# Unicode whitespace, plus the file, group, record and unit separators.
_WHITESPACE = r"[\s\x1C-\x1F]"

# The lookbehind tries a trailing match only once per run, keeping long inner runs linear-time.
_OUTER_WHITESPACE = rf"(?U)\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z"


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip both ends as Python's ``str.strip`` does; ``F.trim`` removes only plain spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE, "")


def normalize_name(name: ColumnOrName) -> Column:
    """Strip, lowercase and NFC-normalize a name; return null if the result is empty.

    Spark has no Unicode normalization, so that step runs in Python. Apply this to distinct names.
    """

    @pandas_udf("string")
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: unicodedata.normalize("NFC", text), na_action="ignore"
        )

    return normalize_nfc(nullif(lower(strip_whitespace(name)), lit("")))


def replace_literal(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` in one pass, without treating it as a regex."""
    return replace(text, lit(old), lit(new))


def split_to_columns(
    text: ColumnOrName, separator: str, num_parts: int
) -> list[Column]:
    """Split on a literal separator; the last part has the remainder and missing parts are null."""
    pattern = "".join(rf"\x{{{ord(character):x}}}" for character in separator)
    parts = split(text, pattern, num_parts)
    return [get(parts, index) for index in range(num_parts)]


def split_first_char(text: ColumnOrName) -> tuple[Column, Column]:
    """Split text into its first character and the remainder, which may be empty."""
    return substring(text, 1, 1), substr(text, lit(2))


def first_words(text: ColumnOrName, count: int) -> Column:
    """Return the text before the ``count``-th space, or all of it if there are fewer spaces."""
    return substring_index(text, " ", count)


def is_non_blank(text: ColumnOrName) -> Column:
    """Check whether text is neither null nor empty. Whitespace counts as non-blank."""
    return coalesce(octet_length(text) > 0, lit(False))


def default_if_blank(text: ColumnOrName, fallback: str) -> Column:
    """Replace null or empty text with ``fallback``."""
    return coalesce(nullif(text, lit("")), lit(fallback))


def label(*parts: Column | str) -> Column:
    """Concatenate literals and columns; any null column gives null, never the string 'null'."""
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )


def count_label(count: Column, singular: str, plural: str) -> Column:
    """Format a count with its noun, such as '0 links', '1 link' or '2 links'."""
    return label(count, " ", when(count == 1, singular).otherwise(plural))
