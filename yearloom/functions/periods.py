"""Parsing of years from period codes and column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import when

from yearloom.functions.columns import ColumnOrName
from yearloom.functions.text import replace_literal

YEAR_PREFIX = "YR"


def parse_year(code: ColumnOrName) -> Column:
    """Parse the year from a code such as 'YR2019' or '2019'; return null for anything else."""
    digits = replace_literal(code, YEAR_PREFIX, "")
    return when(digits.rlike(r"\A[0-9]{4}\z"), digits.cast("int"))


def parse_year_column(name: str) -> int:
    """Parse the year from a column name such as 'yr2019', 'YR2019' or '2019'."""
    match = re.fullmatch(rf"(?:{YEAR_PREFIX})?([0-9]{{4}})", name, re.IGNORECASE)
    if match is None:
        raise ValueError(f"column {name!r} does not name a year")
    return int(match.group(1))
