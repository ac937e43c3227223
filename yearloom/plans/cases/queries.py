"""Predefined case reports over a data directory. Jobs write to a new folder in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearloom.operators.partitioning import spread
from yearloom.plans.cases import dashboard, jobs, profiles
from yearloom.plans.cases.dashboard import CaseFilter
from yearloom.plans.cases.returns import read_returns, sums_by_sex
from yearloom.plans.emissions.economies import read_labelled_economies
from yearloom.plans.emissions.extract import IndicatorExtract
from yearloom.plans.emissions.metrics import POPULATION
from yearloom.sources.scratch import materialize, new_folder
from yearloom.sources.tables import read_table


def case_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming CSV returns, write the top-country series and return the default view."""
    lines_df = read_table(spark, data_dir, "case_csv_lines")
    return jobs.publish_dashboard(lines_df, new_folder(spark, "case-dashboard"))


def case_dashboard_publish(
    spark: SparkSession, data_dir: str, case_filter: CaseFilter = CaseFilter()
) -> DataFrame:
    """Write the top-country series and publish its dashboard filter options, chart and preview."""
    return jobs.publish_view(
        read_returns(spark, data_dir), new_folder(spark, "case-view"), case_filter
    )


def case_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV returns, quarantine invalid records and report the status of every record."""
    lines_df = read_table(spark, data_dir, "case_csv_lines")
    return jobs.ingest_deliveries(lines_df, new_folder(spark, "case-ingest"))


def case_economy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each case return to an economy by code or name, and quarantine unmatched rows."""
    returns_df = read_returns(spark, data_dir)
    economies_df = read_table(spark, data_dir, "economies")
    return jobs.assign_economies(
        returns_df, economies_df, new_folder(spark, "case-matching")
    )


def case_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write totals for the historical returns, then incrementally load each incoming file once."""
    lines_df = read_table(spark, data_dir, "case_csv_lines")
    history_df = read_returns(spark, data_dir)
    return jobs.load_incrementally(
        history_df, lines_df, new_folder(spark, "case-totals")
    )


def tidy_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the case returns in long format: one row per count, with its type, sex and age."""
    return jobs.publish_tidy(
        read_returns(spark, data_dir), new_folder(spark, "tidy-cases")
    )


def top_country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases by year and sex for the top four countries by all-time cases."""
    return dashboard.top_series(sums_by_sex(read_returns(spark, data_dir)))


def _materialize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the top-country series before any filters are applied.

    The ranking and the series share one scan of the returns only while their plans are identical;
    predicate pushdown into one of them would make Spark scan the returns twice.
    """
    return materialize(top_country_series(spark, data_dir))


def filtered_case_series(
    spark: SparkSession, data_dir: str, case_filter: CaseFilter = CaseFilter()
) -> DataFrame:
    """Filter the top-country series by country, sex and year."""
    return case_filter.apply(_materialize_series(spark, data_dir))


def case_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries, sexes and year bounds available in the dashboard filters."""
    return dashboard.filter_options(_materialize_series(spark, data_dir))


def stacked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stacked area chart bands for the default view."""
    return dashboard.area_bands(filtered_case_series(spark, data_dir))


def case_series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the default view."""
    return dashboard.preview(filtered_case_series(spark, data_dir))


def view_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered top-country series for each saved view."""
    views_df = spread(read_table(spark, data_dir, "case_views"), "view_id")
    return dashboard.series_for_saved_views(
        views_df, _materialize_series(spark, data_dir)
    )


def regional_top_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default dashboard view for each region's top four countries."""
    totals_df = sums_by_sex(read_returns(spark, data_dir), entity="iso3")
    series_df = dashboard.regional_top_series(
        totals_df, read_labelled_economies(spark, data_dir)
    )
    return CaseFilter().apply(materialize(series_df))


def case_country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by all-time cases, with their share of the total and reporting years."""
    return profiles.country_ranking(read_returns(spark, data_dir))


def case_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly cases per 100,000 people where the extract has population data."""
    extract = IndicatorExtract.read(spark, data_dir, labelled=False).only_metric(
        POPULATION
    )
    return profiles.case_rates(read_returns(spark, data_dir), extract.panel())


def case_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases by country, type and age band, with one column per sex."""
    return profiles.age_profile(read_returns(spark, data_dir))


def case_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed name and value statistics for each count column."""
    return profiles.column_profile(read_returns(spark, data_dir))


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which country spellings are duplicates after trimming whitespace."""
    return profiles.country_spellings(read_returns(spark, data_dir))


def approx_reporting_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly and cumulative distinct counts of reporting countries."""
    return profiles.reporting_countries(read_returns(spark, data_dir))


def approx_heavy_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, return the countries that account for at least 1% of cases."""
    return profiles.heavy_hitter_countries(read_returns(spark, data_dir))
