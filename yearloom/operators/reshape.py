"""Reshape DataFrames between wide, long and nested formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    expr,
    get,
    lit,
    posexplode,
    posexplode_outer,
    when,
)
from pyspark.sql.types import StructType

from yearloom.functions.columns import (
    ColumnOrName,
    column,
    literal_array,
    quote_identifier,
)

_INDEX = "_index"


def select_by_position(df: DataFrame, *positions: int | slice) -> DataFrame:
    """Select columns by zero-based position or slice, in the given order."""
    names = []
    for position in positions:
        selected = df.columns[position]
        names += selected if isinstance(position, slice) else [selected]
    return df.selectExpr(*map(quote_identifier, names))


def drop_missing(
    df: DataFrame, subset: Sequence[str] | None = None, how: str = "any"
) -> DataFrame:
    """Apply ``dropna`` with quoted column names, so Spark does not parse dots as field access."""
    return df.dropna(
        how,
        subset=list(map(quote_identifier, df.columns if subset is None else subset)),
    )


def conform_to_schema(
    df: DataFrame, schema: str, defaults: Mapping | None = None
) -> DataFrame:
    """Select, reorder and cast columns to match a schema exactly.

    Missing columns are filled from ``defaults``, or with null if they have no default.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in StructType.fromDDL(schema):
        if source_types.get(field.name) == field.dataType:
            columns.append(quote_identifier(field.name))
            continue
        default = (defaults or {}).get(field.name)
        value = column(field.name) if field.name in source_types else lit(default)
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_tag(
    tag_col: str, tagged_dfs: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Apply :func:`union_by_name` to (tag, DataFrame) pairs, adding the tag as the first column."""
    return union_by_name(
        df.select(lit(tag).alias(tag_col), "*") for tag, df in tagged_dfs
    )


def unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    source_cols: Sequence[str],
    value_col: str,
    **attributes: Sequence[str | int | None],
) -> DataFrame:
    """Unpivot to one row per input row and source column, keeping null values.

    Each keyword argument adds a metadata column and supplies one entry per source column. This
    lets column names be parsed once while the plan is built, rather than once per output row as
    they would be after ``DataFrame.unpivot``.
    """
    quoted_ids = [quote_identifier(name) for name in id_cols]
    explode_expr = f"posexplode(array({', '.join(map(quote_identifier, source_cols))})) AS ({_INDEX}, {quote_identifier(value_col)})"
    attribute_cols = []
    for name, entries in attributes.items():
        element_type = (
            "int" if any(isinstance(entry, int) for entry in entries) else "string"
        )
        attribute_cols.append(
            get(literal_array(entries, element_type), _INDEX).alias(name)
        )
    return df.selectExpr(*quoted_ids, explode_expr).select(
        *quoted_ids, *attribute_cols, quote_identifier(value_col)
    )


def pivot_mean(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key with the mean for each code; ``columns`` maps output names to codes.

    Rows with a missing key or value are dropped first, so no output row is all null. Conditional
    aggregation needs one shuffle, whereas ``GroupedData.pivot`` needs two.
    """
    valid_df = drop_missing(
        df.filter(column(pivot_col).isin(*columns.values())), [*keys, value_col]
    )
    means = [
        avg(when(column(pivot_col) == code, column(value_col))).alias(name)
        for name, code in columns.items()
    ]
    return valid_df.groupBy(*map(quote_identifier, keys)).agg(*means)


def explode_children(
    df: DataFrame,
    parent_cols: Sequence[ColumnOrName],
    array_col: ColumnOrName,
    position_col: str,
    child_col: str,
    *,
    keep_childless: bool = False,
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position.

    With ``keep_childless``, a null or empty array yields one row with position 0 and a null child.
    """
    explode = posexplode_outer if keep_childless else posexplode
    exploded = df.select(
        *parent_cols, explode(array_col).alias(position_col, child_col)
    )
    return exploded.withColumn(
        position_col, expr(f"coalesce({quote_identifier(position_col)} + 1, 0)")
    )
