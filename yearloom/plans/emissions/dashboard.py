"""Emissions dashboard queries over the country-year panel.

The KPIs, map and leaderboard are filtered by year and scope. Trends show full time series,
selected by country name from the unfiltered panel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from yearloom.functions.choices import optional_filter
from yearloom.functions.text import is_non_blank, label
from yearloom.operators.membership import KeySelection, filter_by_keys
from yearloom.operators.ordering import number_rows, number_rows_per_group
from yearloom.operators.ranking import top_k_rows, ranking_order, rank_by_total
from yearloom.operators.reshape import union_with_tag, conform_to_schema
from yearloom.operators.summaries import distinct_values
from yearloom.plans.emissions.metrics import (
    LAST_SETTLED_YEAR,
    METRICS,
    REPORTING_LAG,
    TOTAL,
    Metric,
)

# Number of countries in the leaderboard and in the default trend comparison.
LEADERBOARD_SIZE = 10
COMPARISON_SIZE = 5

_SECTION_SCHEMA = (
    "iso3 string, country string, year int, value double, reporting bigint"
)


@dataclass(frozen=True)
class Scope:
    """The sidebar's optional filters. An empty list disables that filter.

    Filtered scopes in the same report each need a unique ``title`` to distinguish their rows.
    """

    regions: Sequence[str] = ()
    income_groups: Sequence[str] = ()
    title: str | None = None

    @property
    def is_filtered(self) -> bool:
        """Whether any filter is set."""
        return bool(self.regions or self.income_groups)

    @property
    def name(self) -> str:
        """The display name used in headings."""
        return self.title or ("Filtered" if self.is_filtered else "Global")

    def contains(self) -> Column:
        """Return a predicate matching the panel rows in this scope."""
        in_regions = optional_filter("region", self.regions)
        return in_regions & optional_filter("income_group", self.income_groups)


def require_distinct_names(scopes: Sequence[Scope]) -> None:
    """Raise ``ValueError`` on duplicate scope names, which would make report rows ambiguous."""
    names = [scope.name for scope in scopes]
    if len(set(names)) < len(names):
        raise ValueError(f"several scopes have one name; give them titles: {names}")


def filter_by_year_and_scope(
    panel: DataFrame, year: int | None, scope: Scope = Scope()
) -> DataFrame:
    """Return the panel rows for the given year and scope."""
    return panel.filter(scope.contains() & (col("year") == year))


def get_filter_options(panel: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Return all regions and income groups and the in-scope countries, with sort positions.

    Year and metric columns are not read, so a table of the panel's economies also works as input.
    """
    dimensions = {
        "region": when(is_non_blank("region"), col("region")),
        "income_group": when(is_non_blank("income_group"), col("income_group")),
        "country": when(scope.contains(), col("country")),
    }
    options = distinct_values(panel, dimensions)
    return number_rows_per_group(options, ["dimension"], ["value"], "position")


def summarize_period(panel: DataFrame) -> DataFrame:
    """Return one row with the panel's row count and the year slider's range and default."""
    bounds = panel.selectExpr(
        "count(*) AS n_rows", "min(year) AS min_year", "max(year) AS max_year"
    )
    default_year_sql = (
        f"IF(max_year > {LAST_SETTLED_YEAR}, max_year - {REPORTING_LAG}, max_year)"
    )
    return bounds.withColumn("default_year", expr(default_year_sql))


def compute_kpis(
    panel: DataFrame,
    year: int | None,
    scope: Scope = Scope(),
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Return one row per metric with its KPI value, display text and non-null count.

    A scope with no data produces a null value and a count of 0.
    """
    kpi_structs = [
        struct(
            lit(metric.name).alias("metric"),
            metric.headline().alias("value"),
            metric.display(metric.headline()).alias("display"),
            count(metric.name).alias("reporting"),
        )
        for metric in metrics
    ]
    aggregated = filter_by_year_and_scope(panel, year, scope).agg(
        array(*kpi_structs).alias("figures")
    )
    return aggregated.select(inline("figures")).select(
        lit(scope.name).alias("scope"),
        "metric",
        label(f"{scope.name} Stats (", lit(year), ")").alias("heading"),
        "value",
        "display",
        "reporting",
    )


def select_metric(panel: DataFrame, metric: Metric) -> DataFrame:
    """Select the panel's keys and country name, with one metric aliased as ``value``."""
    return panel.selectExpr("iso3", "country", "year", f"{metric.name} AS value")


def get_map_values(
    panel: DataFrame, year: int | None, metric: Metric = TOTAL, scope: Scope = Scope()
) -> DataFrame:
    """Return each economy's code, name and value for the year and scope, excluding null values."""
    values = select_metric(filter_by_year_and_scope(panel, year, scope), metric)
    return values.filter("value IS NOT NULL").drop("year")


def build_leaderboard(
    panel: DataFrame,
    year: int | None,
    metric: Metric = TOTAL,
    scope: Scope = Scope(),
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top emitters with their ``rank`` and bar chart ``position`` from the bottom."""
    values = get_map_values(panel, year, metric, scope)
    ranked = top_k_rows(values, ranking_order("value", "iso3"), size, "rank")
    return rank_by_total(ranked, [], "country", "value", "position")


def get_default_countries(
    panel: DataFrame,
    year: int | None,
    metric: Metric = TOTAL,
    scope: Scope = Scope(),
    size: int = COMPARISON_SIZE,
) -> DataFrame:
    """Return the top ``size`` rows as the default selection. Null values are kept but sort last."""
    values = select_metric(filter_by_year_and_scope(panel, year, scope), metric)
    return values.orderBy(*ranking_order("value", "iso3")).limit(size)


def get_trends(
    panel: DataFrame, countries: KeySelection, metric: Metric = TOTAL
) -> DataFrame:
    """Return full time series, including nulls, for a list or DataFrame of country names."""
    return filter_by_keys(select_metric(panel, metric), "country", countries)


def get_default_trends(
    panel: DataFrame, year: int | None, metric: Metric = TOTAL, scope: Scope = Scope()
) -> DataFrame:
    """Return :func:`get_trends` for the countries from :func:`get_default_countries`.

    These few rows are collected first because a literal filter allows data skipping at scan time,
    while a join does not.
    """
    top_rows = get_default_countries(panel, year, metric, scope).collect()
    return get_trends(
        panel, [row.country for row in top_rows if row.country is not None], metric
    )


def build_dashboard_view(
    panel: DataFrame,
    year: int | None,
    metric: Metric = TOTAL,
    scope: Scope = Scope(),
    countries: KeySelection | None = None,
) -> DataFrame:
    """Union the dashboard's kpi, map, top and trend sections into one DataFrame.

    The kpi section always has one row and is the only one to populate the ``reporting`` count.
    Trends cover ``countries``, or the scope's top countries if it is ``None``.
    """
    year_column = lit(year).cast("int")
    map_values = get_map_values(panel, year, metric, scope).withColumn(
        "year", year_column
    )
    kpis = compute_kpis(panel, year, scope, [metric])
    if countries is None:
        trends = get_default_trends(panel, year, metric, scope)
    else:
        trends = get_trends(panel, countries, metric)
    sections = {
        "kpi": kpis.withColumns({"iso3": lit("ALL"), "year": year_column}),
        "map": map_values,
        "top": map_values.orderBy(*ranking_order("value", "iso3")).limit(
            LEADERBOARD_SIZE
        ),
        "trend": trends,
    }
    conformed = (
        (name, conform_to_schema(df, _SECTION_SCHEMA)) for name, df in sections.items()
    )
    return union_with_tag("section", conformed)


def build_raw_data_table(panel: DataFrame) -> DataFrame:
    """Add a ``position`` row number, ordered by country and year with null countries last."""
    return number_rows(panel, _raw_data_order(), "position").select(
        "position", *panel.columns
    )


def preview(panel: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows of :func:`build_raw_data_table` without a full sort."""
    return top_k_rows(panel, _raw_data_order(), n_rows, "position")


def _raw_data_order() -> list:
    return [asc_nulls_last("country"), "year", "iso3"]
