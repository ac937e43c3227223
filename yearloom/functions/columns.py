"""Helpers for safely handling arbitrary column names and building nested-type literals."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote an identifier so dots, spaces and special characters are not parsed as syntax."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_identifier(name))


def make_unique_names(existing: Iterable[str], *candidates: str) -> list[str]:
    """Append underscores until each candidate is unique among the existing and new names."""
    used_names = {name.lower() for name in existing}
    names = []
    for name in candidates:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that keeps its type even when it is empty or all null.

    The values are sent to the JVM as one JSON string, which the optimizer constant-folds;
    ``F.lit`` would make a call per element.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
