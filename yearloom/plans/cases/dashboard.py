"""Build the tables for the case dashboard, which tracks the countries with the most cases.

Countries are ranked across all years and count columns. Filters are applied to the resulting
series and never affect the ranking.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, isnull, row_number

from yearloom.functions.choices import (
    filter_join_keys,
    required_filter,
    value_join_keys,
)
from yearloom.functions.text import is_non_blank
from yearloom.operators.joins import broadcast_if_small, join_excluding_flagged
from yearloom.operators.ranking import (
    top_k_rows,
    top_k_rows_per_group,
    ranking_order,
    top_groups,
)
from yearloom.operators.reshape import union_with_tag, conform_to_schema
from yearloom.operators.series import stack_bands
from yearloom.operators.summaries import distinct_values

# Dashboard defaults.
TOP_COUNTRIES = 4
FIRST_YEAR = 1995
LAST_YEAR = 2015
PREVIEW_ROWS = 20

SERIES_KEY = ("country", "year", "sex")

_SECTION_SCHEMA = "country string, year int, sex string, agg_sum bigint, band_low bigint, band_high bigint"


@dataclass(frozen=True)
class CaseFilter:
    """Sidebar filter selections. ``None`` matches every value; an empty list matches nothing."""

    countries: Sequence[str] | None = None
    sexes: Sequence[str] | None = None
    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR

    def apply(self, series: DataFrame) -> DataFrame:
        """Filter a series by country, sex and inclusive year range."""
        return series.filter(
            required_filter("country", self.countries)
            & required_filter("sex", self.sexes)
            & col("year").between(self.first_year, self.last_year)
        )


def top_series(sums: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """Return sums by year and sex for the top ``k`` countries, with their all-time ``cases``.

    Rows with a null sex count towards ``cases`` but are excluded from the output.
    """
    top_countries = broadcast(top_groups(sums, "country", "agg_sum", "cases", k))
    return sums.filter("sex IS NOT NULL").join(top_countries, "country")


def regional_top_series(
    sums: DataFrame, economies: DataFrame, k: int = TOP_COUNTRIES
) -> DataFrame:
    """Compute :func:`top_series` per region from ``iso3`` sums, excluding aggregate economies."""
    totals = sums.groupBy("iso3").agg(F.sum("agg_sum").alias("cases"))
    with_region = join_excluding_flagged(totals, economies, "iso3", "is_aggregate")
    top_countries = top_k_rows_per_group(
        with_region.filter(is_non_blank("region")),
        ["region"],
        ranking_order("cases", "iso3"),
        k,
    )
    # The number of regions is unbounded, so use a sort-merge join instead of a broadcast.
    series = sums.filter("sex IS NOT NULL").join(top_countries.hint("merge"), "iso3")
    return series.select("region", "iso3", "year", "sex", "agg_sum", "cases")


def filter_options(series: DataFrame) -> DataFrame:
    """Return the sorted countries and sexes of a top series, with its year range on each row."""
    options = distinct_values(series, {"country": col("country"), "sex": col("sex")})
    return options.withColumns(
        {
            "position": row_number().over(
                Window.partitionBy("dimension").orderBy("value")
            ),
            "min_year": series.agg(F.min("year")).scalar(),
            "max_year": series.agg(F.max("year")).scalar(),
        }
    )


def area_bands(series: DataFrame) -> DataFrame:
    """Build stacked area chart data for a top series: one facet per country, one band per sex."""
    return stack_bands(series, facet="country", layer="sex", value="agg_sum")


def preview(series: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` rows by country, year and sex, with their ``position``."""
    return top_k_rows(series, SERIES_KEY, n_rows, "position")


def combine_view_sections(
    options: DataFrame, chart_df: DataFrame, preview_df: DataFrame
) -> DataFrame:
    """Union the results of :func:`filter_options`, :func:`area_bands` and :func:`preview`.

    The sections are country, sex, year_min, year_max, chart and preview. Columns that do not
    apply to a section are null.
    """
    sections = {
        "country": options.filter("dimension = 'country'").selectExpr(
            "value AS country"
        ),
        "sex": options.filter("dimension = 'sex'").selectExpr("value AS sex"),
        "year_min": options.selectExpr("min_year AS year").distinct(),
        "year_max": options.selectExpr("max_year AS year").distinct(),
        "chart": chart_df,
        "preview": preview_df,
    }
    tagged_dfs = (
        (name, conform_to_schema(df, _SECTION_SCHEMA)) for name, df in sections.items()
    )
    return union_with_tag("section", tagged_dfs)


def series_for_saved_views(views: DataFrame, series: DataFrame) -> DataFrame:
    """Return the rows of a stored top series that match each saved view's filters.

    The series has one row per year and sex for a fixed number of countries. Broadcasting it avoids
    shuffling the views, so there is no skew when many of them select the same country.
    """
    keyed_views = views.withColumn(
        "key", explode(filter_join_keys("countries", isnull("countries")))
    )
    keyed_series = series.withColumn("key", explode(value_join_keys("country")))
    return (
        keyed_views.join(broadcast_if_small(keyed_series), "key")
        .filter("sexes IS NULL OR array_contains(sexes, sex)")
        .filter(
            f"year BETWEEN coalesce(year_from, {FIRST_YEAR}) AND coalesce(year_to, {LAST_YEAR})"
        )
        .select("view_id", *series.columns)
    )
