"""Predicates and join keys for multi-value dashboard filters."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat,
    expr,
    lit,
    transform,
    when,
)

from yearloom.functions.columns import ColumnOrName, column, quote_identifier

# Join keys for real values are prefixed so they cannot collide with the wildcard.
_WILDCARD = "*"
_VALUE_PREFIX = "="


def required_filter(name: str, values: Collection | None) -> Column:
    """Build an IN predicate where ``None`` matches all rows and an empty list matches none."""
    if values is None:
        return lit(True)
    if not values or any(type(value) not in (str, int) for value in values):
        return column(name).isin(*values)
    # Send a single SQL string to the JVM; ``isin`` would make several calls per value.
    literals = (
        f"string(X'{v.encode().hex()}')" if type(v) is str else str(v) for v in values
    )
    return expr(f"{quote_identifier(name)} IN ({', '.join(literals)})")


def optional_filter(name: str, values: Collection | None) -> Column:
    """Build an IN predicate where both ``None`` and an empty list match all rows."""
    return required_filter(name, values or None)


def filter_join_keys(values: ColumnOrName, allows_all: Column) -> Column:
    """Return a saved filter's join keys: its distinct values, or the wildcard if ``allows_all``.

    Exploding these and :func:`value_join_keys` turns a membership test into an equi-join.
    """
    keys = transform(array_distinct(array_compact(values)), _key)
    return when(allows_all, array(lit(_WILDCARD))).otherwise(keys)


def value_join_keys(value: ColumnOrName) -> Column:
    """Return a row's join keys: the wildcard, plus the key for its value if non-null."""
    return array_compact(array(lit(_WILDCARD), _key(value)))


def _key(value: ColumnOrName) -> Column:
    return concat(lit(_VALUE_PREFIX), value)
