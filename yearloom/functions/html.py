"""HTML fragments built from columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, transform, when

from yearloom.functions.arrays import join_non_null
from yearloom.functions.columns import ColumnOrName
from yearloom.functions.text import label, replace_literal

# The ampersand must come first to avoid double-escaping the other entities.
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}

_SAFE_URL_PATTERN = r"(?i)\A(?:https?://|#)"


def escape(text: ColumnOrName) -> Column:
    """Escape text for use inside an HTML element or a double-quoted attribute."""
    for char, entity in _ENTITIES.items():
        text = replace_literal(text, char, entity)
    return text


def concat_markup(*parts: Column | str) -> Column:
    """Concatenate literal markup and columns without escaping, skipping nulls."""
    return concat_ws(
        "", *(lit(part) if isinstance(part, str) else part for part in parts)
    )


def render_each(items: ColumnOrName, render: Callable[[Column], Column]) -> Column:
    """Render and concatenate array elements in order; a null array gives an empty string."""
    return join_non_null(transform(items, render))


def render_list_items(items: ColumnOrName) -> Column:
    """Render one ``<li>`` per non-null element. Elements are not escaped."""
    return render_each(items, lambda item: label("<li>", item, "</li>"))


def render_external_link(text: Column, url: Column) -> Column:
    """Render a link with escaped text, omitting ``href`` unless the URL is HTTP(S) or a fragment."""
    opening_tag = when(
        url.rlike(_SAFE_URL_PATTERN),
        label('<a rel="noreferrer" target="_blank" href="', escape(url), '">'),
    )
    return concat_markup(
        coalesce(opening_tag, lit("<a>")), escape(coalesce(text, url)), "</a>"
    )
