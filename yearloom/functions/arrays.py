"""Array column helpers that treat null arrays as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, coalesce, concat_ws, get, lit

from yearloom.functions.columns import ColumnOrName


def array_length(array_col: ColumnOrName) -> Column:
    """Return the number of elements, including nulls, or 0 for a null array."""
    return coalesce(array_size(array_col), lit(0))


def join_non_null(array_col: ColumnOrName, separator: str = "") -> Column:
    """Concatenate the non-null elements, returning an empty string for a null array."""
    return concat_ws(separator, array_col)


def join_first_n(array_col: ColumnOrName, n: int, separator: str) -> Column:
    """Concatenate the first ``n`` elements, treating null elements as empty strings."""
    return coalesce(array_join(F.slice(array_col, 1, n), separator, ""), lit(""))


def array_to_columns(array_col: ColumnOrName, *names: str) -> list[Column]:
    """Extract the leading array elements as named columns, using null for missing elements."""
    return [get(array_col, index).alias(name) for index, name in enumerate(names)]
