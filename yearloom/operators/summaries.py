"""Column summaries: distinct values, prefix checks and approximate distinct counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    xxhash64,
)

from yearloom.operators.reshape import unpivot

# 2 ** 14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def distinct_values(df: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Return distinct non-null (dimension, value) pairs for string expressions in a single pass."""
    names = list(dimensions)
    projected = df.select(*(expr.alias(name) for name, expr in dimensions.items()))
    unpivoted = unpivot(projected, [], names, "value", dimension=names)
    return unpivoted.filter("value IS NOT NULL").distinct()


def any_starts_with(value: Column, prefix: str) -> Column:
    """Build an aggregate that checks if any value, cast to string, has the prefix. Never null."""
    return coalesce(bool_or(value.cast("string").startswith(prefix)), lit(False))


def estimate_distinct_by_year(
    df: DataFrame, value_col: str, yearly_col: str, cumulative_col: str
) -> DataFrame:
    """Estimate yearly and cumulative distinct counts.

    Each task shuffles one HyperLogLog sketch per year instead of the raw values, and the
    cumulative union processes only one row per year.
    """
    # Hash the values first, because the sketch ignores empty strings.
    sketches = df.groupBy("year").agg(
        hll_sketch_agg(xxhash64(value_col), _SKETCH_BITS).alias("own")
    )
    cumulative = sketches.withColumn(
        "so_far", hll_union_agg("own").over(Window.orderBy("year"))
    )
    return cumulative.select(
        "year",
        _sketch_estimate("own").alias(yearly_col),
        _sketch_estimate("so_far").alias(cumulative_col),
    )


def _sketch_estimate(sketch_col: str) -> Column:
    """Estimate cardinality. The self-union forces a register-only, order-independent estimate."""
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))
