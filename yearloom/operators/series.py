"""Yearly time series operators: lags, running totals, interpolation, trends and stacked bands.

The input has one row per entity and year, with an integer ``year`` column. The size of each
entity's window partition is therefore bounded by the number of years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lag,
    lead,
    map_from_entries,
    struct,
    when,
)


def _entity_window(entity: str) -> WindowSpec:
    return Window.partitionBy(entity).orderBy("year")


def previous_year_value(entity: str, value: str) -> Column:
    """Return the entity's value for the previous calendar year, or null if that year is missing."""
    window = _entity_window(entity)
    return when(lag("year").over(window) == expr("year - 1"), lag(value).over(window))


def trailing_years_window(entity: str, n_years: int) -> WindowSpec:
    """Return a range window over the last ``n_years`` calendar years, regardless of gaps."""
    return _entity_window(entity).rangeBetween(1 - n_years, Window.currentRow)


def running_total(entity: str, value: str) -> Column:
    """Return the entity's cumulative sum up to and including the current row's year."""
    window = _entity_window(entity).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(value).over(window)


def fill_gaps(df: DataFrame, entity: str, value: str) -> DataFrame:
    """Linearly interpolate missing years between each entity's first and last year.

    Returns the entity, ``year``, ``value`` and ``is_filled``.
    """
    window = _entity_window(entity)
    intervals = df.select(
        entity,
        "year",
        col(value).alias("start"),
        lead(value).over(window).alias("finish"),
        (lead("year").over(window) - col("year")).alias("length"),
    )
    exploded = intervals.withColumn(
        "step", expr("explode(sequence(0, coalesce(length, 1) - 1))")
    )
    return exploded.selectExpr(
        entity,
        "year + step AS year",
        "IF(step = 0, start, start + (finish - start) * step / length) AS value",
        "step > 0 AS is_filled",
    )


def fit_trends(df: DataFrame, entity: str, value: str, min_years: int) -> DataFrame:
    """Fit a least-squares linear trend for each entity.

    Returns the entity, ``n_years``, ``last_year``, ``slope``, ``fitted_last`` and ``r2``. A
    constant series has slope 0 and a null ``r2``. It is detected by comparing its min and max,
    because floating-point error can produce a small nonzero variance.
    """
    aggregates = (
        "count(*) AS n_years",
        "max(year) AS last_year",
        "avg(year) AS mean_year",
        f"avg({value}) AS mean_value",
        f"min({value}) = max({value}) AS is_flat",
        f"regr_slope({value}, year) AS slope",
        f"regr_r2({value}, year) AS r2",
    )
    fits = (
        df.groupBy(entity).agg(*map(expr, aggregates)).filter(f"n_years >= {min_years}")
    )
    return fits.withColumn("slope", expr("IF(is_flat, 0D, slope)")).selectExpr(
        entity,
        "n_years",
        "last_year",
        "slope",
        "mean_value + slope * (last_year - mean_year) AS fitted_last",
        "IF(is_flat, NULL, r2) AS r2",
    )


def stack_bands(df: DataFrame, facet: str, layer: str, value: str) -> DataFrame:
    """Compute the ``band_low`` and ``band_high`` bounds of each layer in a stacked area chart.

    Every layer of a facet appears in each of the facet's years, zero-filled where missing. Layers
    stack in ascending order. The input is one chart's data, with one row per facet, year and layer.
    """
    layers = collect_set(layer).over(Window.partitionBy(facet))
    facet_years = (
        df.withColumn("_layers", layers)
        .groupBy(facet, "year")
        .agg(
            any_value("_layers").alias("_layers"),
            map_from_entries(collect_list(struct(layer, value))).alias("_values"),
        )
    )
    filled = facet_years.select(
        facet, "year", explode("_layers").alias(layer), "_values"
    ).selectExpr(
        facet,
        "year",
        layer,
        f"coalesce(try_element_at(_values, {layer}), 0) AS {value}",
    )
    band_high = F.sum(value).over(Window.partitionBy(facet, "year").orderBy(layer))
    return filled.withColumns(
        {"band_low": band_high - col(value), "band_high": band_high}
    )
