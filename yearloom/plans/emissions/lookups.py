"""Simple indicator queries for tracing a dashboard figure back to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from yearloom.functions.columns import quote_identifier
from yearloom.functions.numbers import nan_to_null
from yearloom.functions.text import is_non_blank
from yearloom.operators.joins import exclude_flagged
from yearloom.operators.ordering import number_rows
from yearloom.operators.reshape import union_with_tag, drop_missing, unpivot
from yearloom.plans.emissions import dashboard, jobs
from yearloom.plans.emissions.dashboard import Scope
from yearloom.plans.emissions.economies import (
    read_coded_economies,
    read_labelled_economies,
)
from yearloom.plans.emissions.extract import (
    IndicatorExtract,
    get_latest_year,
    filter_by_metrics,
    get_year_columns,
)
from yearloom.plans.emissions.metrics import (
    METRICS,
    PER_CAPITA,
    TOTAL,
    default_year,
    get_metric,
)
from yearloom.plans.emissions.queries import FOCUS_REGIONS
from yearloom.sources.scratch import new_folder
from yearloom.sources.tables import read_indicators, read_table


def _read_coded_extract(spark: SparkSession, data_dir: str) -> IndicatorExtract:
    return IndicatorExtract.read(spark, data_dir, labelled=False)


def co2_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows for the two CO2 series, with NaN replaced by null."""
    wide_df = filter_by_metrics(read_indicators(spark, data_dir))
    return wide_df.withColumns(
        {
            c: nan_to_null(quote_identifier(c))
            for c in get_year_columns(wide_df).values()
        }
    )


def _count_rows_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = col("economy").alias("iso3"), "series"
    return (
        read_indicators(spark, data_dir).groupBy(*keys).agg(count("*").alias("n_rows"))
    )


def named_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extract rows per economy and series, adding the economy name where available."""
    names_df = read_coded_economies(spark, data_dir).select("iso3", "country")
    return _count_rows_per_series(spark, data_dir).join(names_df, "iso3", "left")


def series_without_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extract rows per economy and series, excluding only aggregate economies."""
    economies_df = read_coded_economies(spark, data_dir)
    return exclude_flagged(
        _count_rows_per_series(spark, data_dir), economies_df, "iso3", "is_aggregate"
    )


def economy_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw economies table with its declared schema."""
    return read_table(spark, data_dir, "economies")


def economy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the economies without their region and income codes."""
    return economy_list(spark, data_dir).drop("region_code", "income_code")


def coded_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the economies with the panel's column names, keeping classifications as codes."""
    return read_coded_economies(spark, data_dir)


def labelled_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the economies with codes mapped to labels. Unmapped codes are left unchanged."""
    return read_labelled_economies(spark, data_dir)


def economies_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the economies with a non-blank region, which the region filter can match."""
    return read_labelled_economies(spark, data_dir).filter(is_non_blank("region"))


def label_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every region and income label with the number of economies that use its code."""
    kinds = ["region", "income"]
    labels_df = union_with_tag(
        "kind", ((k, read_table(spark, data_dir, f"{k}_labels")) for k in kinds)
    )
    code_columns = [f"{kind}_code" for kind in kinds]
    codes_df = unpivot(
        economy_list(spark, data_dir), [], code_columns, "code", kind=kinds
    )
    usage_df = codes_df.groupBy("kind", "code").agg(count("*").alias("n_economies"))
    return labels_df.join(usage_df, ["kind", "code"], "left").fillna(0)


def panel_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the panel's row count, column count and ``is_empty`` flag."""
    panel_df = _read_coded_extract(spark, data_dir).panel()
    return panel_df.selectExpr(
        "count(*) AS n_rows",
        f"{len(panel_df.columns)} AS n_columns",
        "count(*) = 0 AS is_empty",
    )


def panel_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the minimum and maximum year for the year slider."""
    summary_df = dashboard.summarize_period(
        _read_coded_extract(spark, data_dir).panel()
    )
    return summary_df.select("min_year", "max_year")


def panel_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's distinct country names with their ``position`` in sort order."""
    economies_df = _read_coded_extract(spark, data_dir).reporting_economies()
    names_df = drop_missing(economies_df.select("country")).distinct()
    return number_rows(names_df, ["country"], "position")


def panel_in_scope(
    spark: SparkSession, data_dir: str, scope: Scope = FOCUS_REGIONS
) -> DataFrame:
    """Return the panel with the optional region and income filters applied."""
    return IndicatorExtract.read(spark, data_dir).panel().filter(scope.contains())


def sorted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw-data view: the panel with each row's ``position`` by country and year."""
    return dashboard.build_raw_data_table(
        IndicatorExtract.read(spark, data_dir).panel()
    )


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the raw-data view."""
    return dashboard.preview(IndicatorExtract.read(spark, data_dir).panel())


def formatted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's metrics formatted for display on the dashboard."""
    formatted_columns = (
        metric.display(col(metric.name)).alias(metric.name) for metric in METRICS
    )
    return (
        _read_coded_extract(spark, data_dir)
        .panel()
        .select("iso3", "year", *formatted_columns)
    )


def chosen_measure(
    spark: SparkSession, data_dir: str, metric_label: str = PER_CAPITA.label
) -> DataFrame:
    """Return the panel with the selected metric as ``value``."""
    return dashboard.select_metric(
        _read_coded_extract(spark, data_dir).panel(), get_metric(metric_label)
    )


def reported_measure(
    spark: SparkSession, data_dir: str, metric_label: str = TOTAL.label
) -> DataFrame:
    """Return the panel with the selected metric as ``value``, dropping rows where it is missing."""
    return drop_missing(chosen_measure(spark, data_dir, metric_label), ["value"])


def opening_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows for the dashboard's default year."""
    return dashboard.filter_by_year_and_scope(
        *IndicatorExtract.read(spark, data_dir).panel_of_year()
    )


def stored_opening_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel partitioned by year and read the default year using partition pruning."""
    panel_df = jobs.load_panel(
        spark, data_dir, new_folder(spark, "indicator-panel"), by_year=True
    )
    return dashboard.filter_by_year_and_scope(
        panel_df, default_year(get_latest_year(panel_df))
    )


def world_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the sum of all totals in the default year."""
    panel_df, _ = _read_coded_extract(spark, data_dir).panel_of_year()
    return panel_df.agg(TOTAL.headline().alias(TOTAL.name))


def world_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the unweighted mean of all per-capita values in the default year."""
    panel_df, _ = _read_coded_extract(spark, data_dir).panel_of_year()
    return panel_df.agg(PER_CAPITA.headline().alias(PER_CAPITA.name))


def compared_by_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default year's rows for the five countries preselected in the trend chart."""
    return dashboard.get_default_countries(
        *_read_coded_extract(spark, data_dir).panel_of_year()
    )


def largest_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten economies by total emissions in the default year."""
    return dashboard.build_leaderboard(
        *_read_coded_extract(spark, data_dir).panel_of_year()
    ).drop("position")


def ranking_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default year's leaderboard bars, with ``position`` counted from the shortest."""
    leaderboard_df = dashboard.build_leaderboard(
        *_read_coded_extract(spark, data_dir).panel_of_year()
    )
    grouped = leaderboard_df.filter("position IS NOT NULL").groupBy(
        "position", "country"
    )
    return grouped.agg(F.sum("value").alias("value"))
