"""Predefined emissions reports over a data directory. Jobs write to a new folder in shared storage.

Each report filters the extract to the metrics, years and economies it needs before building the
panel. Where a year is optional, ``None`` selects the dashboard's default year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, explode

from yearloom.operators.membership import KeySelection, filter_by_keys
from yearloom.operators.reshape import union_by_name, union_with_tag
from yearloom.operators.sampling import stratified_sample
from yearloom.plans.cases.returns import read_returns, yearly_totals
from yearloom.plans.emissions import (
    audit,
    dashboard,
    history,
    jobs,
    models,
    summaries,
    views,
)
from yearloom.plans.emissions.dashboard import Scope
from yearloom.plans.emissions.economies import label_economies
from yearloom.plans.emissions.extract import (
    IndicatorExtract,
    unpivot_extract,
    filter_by_metrics,
)
from yearloom.plans.emissions.metrics import METRICS, PER_CAPITA, TOTAL, Metric
from yearloom.sources import tables
from yearloom.sources.labels import load_labels
from yearloom.sources.outputs import store_table
from yearloom.sources.scratch import new_folder, store

# Default report parameters.
FOCUS_REGIONS = Scope(regions=("Northreach", "Vestmerrow"))
FOCUS_HIGH_INCOME = Scope(FOCUS_REGIONS.regions, income_groups=("High tier",))
UPPER_INCOMES = Scope(income_groups=("High tier", "Upper middle tier"))
POLAR_STATIONS = Scope(regions=("Polar Stations",))
COMPARED_COUNTRIES = ("Avelund", "Dovrék", "Fenn d'Oru", "Mirk Station", "borinthe")
SIDEBAR_SCOPE = Scope(("Northreach", "Sunder Coast"), UPPER_INCOMES.income_groups)
SIDEBAR_YEAR = 2015
SIDEBAR_COUNTRIES = ("Borinthe", "Elvarra", "Hathorin")


def _read_coded_extract(spark: SparkSession, data_dir: str) -> IndicatorExtract:
    return IndicatorExtract.read(spark, data_dir, labelled=False)


def _read_labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return IndicatorExtract.read(spark, data_dir).panel()


def _read_totals_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_coded_extract(spark, data_dir).only_metric(TOTAL).panel()


def _read_saved_views(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, IndicatorExtract]:
    extract = IndicatorExtract.read(spark, data_dir)
    saved_views = tables.read_table(spark, data_dir, "emission_views")
    return views.resolve_defaults(saved_views, extract.default_year()), extract


def indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled country-year panel, excluding aggregate economies."""
    return jobs.load_panel(spark, data_dir, new_folder(spark, "indicator-panel"))


def emissions_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel and publish the default view's KPI, map, leaderboard and trends."""
    sections = jobs.publish_dashboard(
        spark, data_dir, new_folder(spark, "emissions-dashboard")
    )
    return sections.filter("section <> 'kpi' OR reporting > 0").drop("reporting")


def emissions_sidebar_job(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = SIDEBAR_SCOPE,
    year: int | None = SIDEBAR_YEAR,
    metric: Metric = PER_CAPITA,
    countries: Sequence[str] | None = SIDEBAR_COUNTRIES,
) -> DataFrame:
    """Write the panel and publish the full dashboard with the given sidebar filters."""
    output_dir = new_folder(spark, "emissions-sidebar")
    return jobs.publish_dashboard(
        spark, data_dir, output_dir, year, metric, scope, countries
    )


def panel_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full panel as CSV files sorted by country and year."""
    return jobs.export_panel(
        _read_labelled_panel(spark, data_dir), new_folder(spark, "panel-export")
    )


def indicator_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the two CO2 series to long format, keeping null values."""
    return unpivot_extract(filter_by_metrics(tables.read_indicators(spark, data_dir)))


def all_series_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all series pivoted to one row per economy and year, and return the non-null cells."""
    wide_df = tables.read_indicators(spark, data_dir)
    pivot = jobs.publish_pivot(wide_df, new_folder(spark, "series-pivot"))
    return pivot.filled_cells().withColumnRenamed("code", "series")


def filter_options(
    spark: SparkSession, data_dir: str, scope: Scope = FOCUS_REGIONS
) -> DataFrame:
    """Return the dashboard's filter options: regions, income groups and in-scope countries."""
    economies = IndicatorExtract.read(spark, data_dir).reporting_economies()
    return dashboard.get_filter_options(economies, scope)


def default_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's row count and year range, and the dashboard's default year."""
    return dashboard.summarize_period(_read_coded_extract(spark, data_dir).panel())


def scope_kpis(
    spark: SparkSession,
    data_dir: str,
    scopes: Sequence[Scope] = (Scope(), FOCUS_HIGH_INCOME),
    year: int | None = None,
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Compute one year's KPIs for each scope and metric."""
    dashboard.require_distinct_names(scopes)
    panel, year = IndicatorExtract.read(spark, data_dir).panel_of_year(year)
    return union_by_name(
        dashboard.compute_kpis(panel, year, scope, metrics) for scope in scopes
    )


def map_snapshot(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UPPER_INCOMES,
    year: int | None = None,
    metric: Metric = PER_CAPITA,
) -> DataFrame:
    """Return each reporting economy's map value for the given year and scope."""
    panel, year = IndicatorExtract.read(spark, data_dir).panel_of_year(year)
    return dashboard.get_map_values(panel, year, metric, scope)


def country_leaderboard(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    year: int | None = None,
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Return the top ten emitters per metric for a year and scope, with bar chart positions."""
    extract = IndicatorExtract.read(spark, data_dir, labelled=scope.is_filtered)
    panel, year = extract.panel_of_year(year)
    leaderboards = (
        (m.name, dashboard.build_leaderboard(panel, year, m, scope)) for m in metrics
    )
    return union_with_tag("metric", leaderboards)


def country_trends(
    spark: SparkSession,
    data_dir: str,
    countries: KeySelection = COMPARED_COUNTRIES,
    metric: Metric = TOTAL,
) -> DataFrame:
    """Return the full time series for any number of selected countries."""
    extract = _read_coded_extract(spark, data_dir).narrowed_to(countries)
    histories = filter_by_keys(extract.histories(), "country", countries)
    return dashboard.select_metric(
        extract.unfold_years(histories, ["iso3", "country"]), metric
    )


def saved_country_trends(
    spark: SparkSession, data_dir: str, metric: Metric = TOTAL
) -> DataFrame:
    """Return the full time series for each distinct country listed in the saved views."""
    saved_views = tables.read_table(spark, data_dir, "emission_views")
    countries = store(
        saved_views.select(explode("countries")).distinct(), "saved-countries"
    )
    return country_trends(spark, data_dir, countries, metric)


def stored_country_trends(
    spark: SparkSession,
    data_dir: str,
    countries: KeySelection = COMPARED_COUNTRIES,
    metric: Metric = TOTAL,
) -> DataFrame:
    """Write the panel clustered by country name, then read the selected countries' time series."""
    panel = jobs.load_panel(
        spark, data_dir, new_folder(spark, "indicator-panel"), by_year=True
    )
    return dashboard.get_trends(panel, countries, metric)


def default_comparison(
    spark: SparkSession,
    data_dir: str,
    scopes: Sequence[Scope] = (Scope(), POLAR_STATIONS),
    year: int | None = None,
    metric: Metric = TOTAL,
) -> DataFrame:
    """Return the full time series for each scope's top five emitters in the given year."""
    dashboard.require_distinct_names(scopes)
    extract = IndicatorExtract.read(spark, data_dir)
    year_df, year = extract.panel_of_year(year)
    top_dfs = (
        (s.name, dashboard.get_default_countries(year_df, year, metric, s))
        for s in scopes
    )
    # Collect just five countries per scope so the second scan can skip all other economies.
    top_rows = set(
        union_with_tag("scope", top_dfs).select("scope", "country").collect()
    )
    top_df = tables.literal_table(
        spark, map(Row.asDict, top_rows), "scope string, country string"
    )
    trends = dashboard.select_metric(
        extract.narrowed_to({r.country for r in top_rows}).panel(), metric
    )
    return trends.join(broadcast(top_df), "country").select("scope", *trends.columns)


def view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI for each saved view."""
    return views.kpis(*_read_saved_views(spark, data_dir))


def view_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten emitters for each saved view."""
    return views.build_leaderboards(*_read_saved_views(spark, data_dir))


def view_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for each saved view."""
    return views.trends(*_read_saved_views(spark, data_dir))


def scope_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly KPIs aggregated globally and by region, income group and both."""
    cube = summaries.kpi_cube(_read_labelled_panel(spark, data_dir))
    return store_table(cube, new_folder(spark, "kpi-cube"), "kpi_cube")


def regional_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten emitters for each region, year and metric."""
    return summaries.regional_leaderboards(_read_labelled_panel(spark, data_dir))


def weighted_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted and unweighted mean per-capita emissions by region and year."""
    return summaries.weighted_per_capita(_read_labelled_panel(spark, data_dir))


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the economies reporting each metric in each year of the extract."""
    extract = _read_coded_extract(spark, data_dir)
    return summaries.reporting_coverage(extract.panel(), extract.years)


def approx_map_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per metric and year for the map's colour scale."""
    return summaries.compute_map_breaks(_read_coded_extract(spark, data_dir).panel())


def cases_with_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join case totals to emissions by country and year, and write the result."""
    extract = _read_coded_extract(spark, data_dir)
    cases = yearly_totals(read_returns(spark, data_dir), entity="iso3")
    joined = summaries.join_case_totals(extract.panel(), cases, extract.economies)
    return store_table(
        joined, new_folder(spark, "cases-with-emissions"), "cases_with_emissions"
    )


def emission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each economy's year-over-year change and five-year moving average."""
    return history.changes(_read_totals_panel(spark, data_dir))


def cumulative_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each economy's cumulative emissions and share of the global cumulative total."""
    return history.cumulative(_read_totals_panel(spark, data_dir))


def emission_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all economies by total emissions per year, with year-over-year rank changes."""
    return history.compute_rank_changes(_read_totals_panel(spark, data_dir))


def panel_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing totals between each economy's first and last reported years."""
    return history.interpolate_gaps(_read_totals_panel(spark, data_dir))


def emission_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each economy's total emissions."""
    return history.fit_trend_lines(_read_totals_panel(spark, data_dir))


def latest_reported_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each economy's latest values as of the default year, to fill gaps in the map."""
    extract = _read_coded_extract(spark, data_dir)
    return history.latest_values(extract.panel(), extract.default_year())


def panel_stratified_sample(
    spark: SparkSession, data_dir: str, one_in_n: int = 10
) -> DataFrame:
    """Return full time series for a deterministic 1-in-N sample of economies per region code."""
    extract = _read_coded_extract(spark, data_dir)
    stratum = "coalesce(region, '') AS stratum"
    economies = extract.reporting_economies().selectExpr(stratum, "iso3")
    sampled_economies = stratified_sample(economies, "stratum", "iso3", one_in_n)
    sampled_panel = extract.panel().join(sampled_economies, "iso3", "left_semi")
    return sampled_panel.selectExpr(
        stratum, "iso3", "year", *(metric.name for metric in METRICS)
    )


def similar_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each economy's five nearest neighbours by 2010-2019 per-capita emissions."""
    return models.similar_economies(_read_coded_extract(spark, data_dir))


def emission_trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group economies into five clusters by the shape of their per-capita emissions trajectory."""
    return models.cluster_trajectories(_read_coded_extract(spark, data_dir))


def emission_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly emissions index that controls for changes in which economies report."""
    return models.year_index(_read_coded_extract(spark, data_dir))


def emission_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted totals for the latest three years, along with any reported values."""
    return models.nowcast(_read_coded_extract(spark, data_dir))


def income_group_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each economy's income group from its per-capita emissions history."""
    return models.classify_income(_read_coded_extract(spark, data_dir))


def indicator_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find economies that the indicator load silently drops, averages or leaves unlabelled."""
    dimensions = (
        tables.read_table(spark, data_dir, name)
        for name in ("economies", "region_labels", "income_labels")
    )
    return audit.find_load_issues(tables.read_indicators(spark, data_dir), *dimensions)


def label_outage_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each economy's labels with the income label table present and with it missing."""
    economies = tables.read_table(spark, data_dir, "economies")
    region_path = tables.table_path(data_dir, "region_labels")
    income_paths = {
        "complete": tables.table_path(data_dir, "income_labels"),
        "income_missing": new_folder(spark, "absent-labels"),
    }
    results = (
        (
            scenario,
            label_economies(economies, load_labels(spark, region_path, income_path)),
        )
        for scenario, income_path in income_paths.items()
    )
    labelled = union_with_tag("scenario", results)
    return labelled.selectExpr("scenario", "iso3 AS id", "region", "income_group")


def extract_outage_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize an ``empty_if_missing`` load with the extract present and with it missing."""
    schema = tables.declared_schema(spark, data_dir, "indicator_wide")
    extract_paths = {
        "present": tables.table_path(data_dir, "indicator_wide"),
        "absent": new_folder(spark, "absent-extract"),
    }
    results = (
        (
            scenario,
            audit.summarize_load(
                tables.load(spark, path, schema, empty_if_missing=True)
            ),
        )
        for scenario, path in extract_paths.items()
    )
    return union_with_tag("scenario", results)
