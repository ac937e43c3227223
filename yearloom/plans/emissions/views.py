"""Compute dashboard results for all saved views in one batch.

Views are never matched directly against panel rows. For the requested years and metrics, the panel
is pre-aggregated into *rollup cells*: one per region and income group, plus wildcard cells for
'any region' and 'any income group'. A cell holds either a sum and a count or its top-k rows. Each
distinct *setting* (year, metric and filters) is computed once, from the disjoint cells matched by
an equi-join, and a salted join attaches the result to all views that share the setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    md5,
    sort_array,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from yearloom.functions.arrays import array_length
from yearloom.functions.choices import (
    filter_join_keys,
    required_filter,
    value_join_keys,
)
from yearloom.operators.joins import salted_join
from yearloom.operators.ranking import (
    prefilter_top_k,
    top_k_rows_per_group,
    ranking_order,
)
from yearloom.plans.emissions.dashboard import COMPARISON_SIZE, LEADERBOARD_SIZE
from yearloom.plans.emissions.extract import ECONOMY_COLUMNS, IndicatorExtract
from yearloom.plans.emissions.metrics import METRICS, TOTAL, unpivot_metrics
from yearloom.sources.scratch import materialize, store

_ROW = [*ECONOMY_COLUMNS, "year"]
_FINEST_CELL = ["year", "metric", "region", "income_group"]
_CELL = ["year", "metric", "region_key", "income_key"]


def resolve_defaults(views: DataFrame, default_year: int | None) -> DataFrame:
    """Fill in each view's metric and year, and drop the views of unknown metrics."""
    with_defaults = views.withColumns(
        {
            "metric": coalesce("metric", lit(TOTAL.name)),
            "year": coalesce("year", lit(default_year)),
        }
    )
    return with_defaults.filter(
        required_filter("metric", [metric.name for metric in METRICS])
    )


def kpis(views: DataFrame, extract: IndicatorExtract) -> DataFrame:
    """Return each resolved view's KPI ``value`` and contributing row count (``reporting``)."""
    base_cells = (
        _get_requested_rows(views, extract)
        .groupBy(*_FINEST_CELL)
        .agg(F.sum("value").alias("total"), count("*").alias("reporting"))
    )
    sum_exprs = F.sum("total").alias("total"), F.sum("reporting").alias("reporting")
    cells = _expand_to_rollup_cells(base_cells).groupBy(*_CELL).agg(*sum_exprs)
    results = _join_selected_cells(views, cells).groupBy("setting").agg(*sum_exprs)
    is_additive = required_filter(
        "metric", [metric.name for metric in METRICS if metric.is_additive]
    )
    return _join_view_results(views, results, "left").select(
        "view_id",
        "year",
        when(is_additive, col("total"))
        .otherwise(try_divide("total", "reporting"))
        .alias("value"),
        expr("coalesce(reporting, 0) AS reporting"),
    )


def build_leaderboards(
    views: DataFrame, extract: IndicatorExtract, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top emitters for each resolved view, with their ``rank``."""
    top_rows = _get_top_rows(views, _get_requested_rows(views, extract), size)
    return _join_view_results(views, top_rows).select(
        "view_id", "rank", "iso3", "country", "value"
    )


def trends(
    views: DataFrame, extract: IndicatorExtract, size: int = COMPARISON_SIZE
) -> DataFrame:
    """Return the time series for each resolved view's countries, defaulting to its top emitters.

    The extract is read once, into one row per economy. Only economies selected by at least one view
    are joined to the views, and the years are unpivoted after the join.
    """
    all_histories = store(extract.histories(), "histories")
    explicit_countries = views.select(
        "view_id", "metric", explode(array_distinct("countries")).alias("country")
    )
    default_views = views.filter("countries IS NULL")
    values = unpivot_metrics(
        extract.unfold_years(all_histories, ECONOMY_COLUMNS), _ROW, keep_missing=True
    )
    is_requested, _ = _build_request_filter(default_views, extract)
    top_rows = _get_top_rows(default_views, values.filter(is_requested), size)
    top_countries = _join_view_results(
        default_views, top_rows.select("setting", "country").distinct()
    )
    # Both sides of the final join are read more than once, including for hot key detection.
    selected_countries = materialize(
        explicit_countries.union(
            top_countries.select(*explicit_countries.columns)
        ).filter("country IS NOT NULL")
    )
    selected_economies = extract.economies.join(
        selected_countries.select("country").distinct(), "country", "left_semi"
    )
    histories = materialize(
        all_histories.join(selected_economies.select("iso3"), "iso3", "left_semi")
    )
    view_histories = salted_join(
        selected_countries, histories, ["country"], "view_id", lookup_key="iso3"
    )
    value = coalesce(*(when(col("metric") == m.name, col(m.name)) for m in METRICS))
    return extract.unfold_years(view_histories, ["view_id", "metric", "iso3"]).select(
        "view_id", "iso3", "year", value.alias("value")
    )


def _build_request_filter(
    views: DataFrame, extract: IndicatorExtract
) -> tuple[Column, set[int]]:
    """Return a predicate matching the requested (year, metric) pairs, and the requested years.

    Collects at most one row per year column and metric to the driver.
    """
    pair_key = concat_ws(" ", "year", "metric")
    valid_views = views.filter(required_filter("year", extract.years))
    year_by_pair = dict(valid_views.select(pair_key, "year").distinct().collect())
    return pair_key.isin(*year_by_pair), set(year_by_pair.values())


def _get_requested_rows(views: DataFrame, extract: IndicatorExtract) -> DataFrame:
    """Return panel values for the requested years and metrics, without reading other years."""
    is_requested, years = _build_request_filter(views, extract)
    return unpivot_metrics(extract.only_years(years).panel(), _ROW).filter(is_requested)


def _get_top_rows(views: DataFrame, df: DataFrame, size: int) -> DataFrame:
    """Return the top rows per setting by re-ranking the top rows of the cells it selects."""
    order = ranking_order("value", "iso3")
    candidates = prefilter_top_k(df, _FINEST_CELL, "value", "iso3", size)
    base_cells = top_k_rows_per_group(candidates, _FINEST_CELL, order, size)
    cells = top_k_rows_per_group(
        _expand_to_rollup_cells(base_cells), _CELL, order, size
    )
    ranked = top_k_rows_per_group(
        _join_selected_cells(views, cells), ["setting"], order, size, "rank"
    )
    return ranked.select("setting", "rank", "iso3", "country", "value")


def _expand_to_rollup_cells(base_cells: DataFrame) -> DataFrame:
    """Explode each row into all combinations of its exact and wildcard region and income keys."""
    by_region = base_cells.withColumn("region_key", explode(value_join_keys("region")))
    return by_region.withColumn("income_key", explode(value_join_keys("income_group")))


def _filter_keys(labels: str) -> Column:
    return sort_array(
        filter_join_keys(labels, allows_all=array_length(labels) == 0)
    ).alias(labels)


def _with_setting_hash(views: DataFrame) -> DataFrame:
    """Convert view filters to cell join keys, and add a hash of the year, metric and filters."""
    filter_columns = ["regions", "income_groups"]
    keyed = views.select(
        "view_id", "year", "metric", *map(_filter_keys, filter_columns)
    )
    setting_json = to_json(struct("year", "metric", *filter_columns))
    return keyed.withColumn("setting", unhex(md5(setting_json)))


def _join_selected_cells(views: DataFrame, cells: DataFrame) -> DataFrame:
    requested_cells = (
        _with_setting_hash(views)
        .drop("view_id")
        .distinct()
        .withColumn("region_key", explode("regions"))
        .withColumn("income_key", explode("income_groups"))
    )
    return salted_join(
        requested_cells.select("setting", *_CELL), cells, _CELL, "setting"
    )


def _join_view_results(
    views: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    view_settings = _with_setting_hash(views).select(
        "view_id", "year", "metric", "setting"
    )
    return salted_join(view_settings, results, ["setting"], "view_id", how)
