"""Null-aware arithmetic and number formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    format_number,
    greatest,
    least,
    lit,
    log10,
    nanvl,
    raise_error,
    when,
)

from yearloom.functions.columns import ColumnOrName, quote_identifier
from yearloom.functions.text import replace_literal


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    return nanvl(value, expr("double(NULL)"))


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a number is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def to_integer_strict(value: Column, name: str, data_type: str = "bigint") -> Column:
    """Cast to an integer type, failing the query on fractional values instead of truncating."""
    message = concat(
        lit(f"{name} holds "), value.cast("string"), lit(", not a whole number")
    )
    return when(value % 1 != 0, raise_error(message)).otherwise(value.cast(data_type))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``; null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def split_unit_and_multiple(value: Column) -> tuple[Column, Column]:
    """Split a double into a unit (its power of ten) and a decimal multiple of that unit.

    Summing per unit allows a term to be subtracted exactly later. In a sum of doubles, removing
    a very large outlier would leave its rounding error behind. An infinity is its own unit.
    """
    finite = is_finite(value)
    power_of_ten = F.pow(10, greatest(floor(log10(F.abs(value))), lit(-300)))
    multiple = when(finite, value / power_of_ten).otherwise(1).cast("decimal(18, 16)")
    return when(finite, power_of_ten).otherwise(value), multiple


def any_non_null(columns: Sequence[str]) -> Column:
    """Check whether any of the given columns is non-null in each row."""
    return expr(
        f"coalesce({', '.join([*map(quote_identifier, columns), 'NULL'])}) IS NOT NULL"
    )


def row_sum(columns: Sequence[str]) -> Column:
    """Sum the non-null values across the given columns; return null if there are none."""
    total = _pairwise_sum_sql(
        [f"coalesce({quote_identifier(name)}, 0L)" for name in columns]
    )
    return when(any_non_null(columns), expr(total))


def positive_row_sum(columns: Sequence[str]) -> Column:
    """Sum the positive values across the given columns; return 0 if there are none."""
    return expr(
        _pairwise_sum_sql(
            [f"greatest({quote_identifier(name)}, 0L)" for name in columns]
        )
    )


def count_non_null(columns: Sequence[str]) -> Column:
    """Count each row's non-null values across the given columns."""
    return expr(
        _pairwise_sum_sql(
            [f"int({quote_identifier(name)} IS NOT NULL)" for name in columns]
        )
    )


def _pairwise_sum_sql(terms: Sequence[str]) -> str:
    """Build a pairwise SQL sum; chaining hundreds of terms would overflow the analyzer's stack."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return (
        f"({_pairwise_sum_sql(terms[:middle])} + {_pairwise_sum_sql(terms[middle:])})"
    )


def format_measure(value: ColumnOrName, decimal_places: int, thousands: bool) -> Column:
    """Format a number with half-even rounding and optional thousands separators."""
    text = format_number(value, decimal_places)
    return text if thousands else replace_literal(text, ",", "")
