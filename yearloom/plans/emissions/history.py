"""Time-series analysis of each economy's yearly emissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    max_by,
    try_divide,
)

from yearloom.operators import series
from yearloom.operators.ordering import number_rows_per_group
from yearloom.operators.ranking import ranking_order
from yearloom.plans.emissions.metrics import unpivot_metrics


def totals(panel_df: DataFrame) -> DataFrame:
    """Return (iso3, year, co2_total) for panel rows with a non-null total."""
    return panel_df.filter("co2_total IS NOT NULL").select("iso3", "year", "co2_total")


def changes(panel_df: DataFrame) -> DataFrame:
    """Compare each total with the previous year's and add a five-calendar-year rolling mean."""
    five_year_window = series.trailing_years_window("iso3", 5)
    previous_total = series.previous_year_value("iso3", "co2_total")
    return totals(panel_df).withColumns(
        {
            "previous_total": previous_total,
            "ratio": try_divide("co2_total", previous_total),
            "mean_5y": avg("co2_total").over(five_year_window),
            "n_5y": count("*").over(five_year_window).cast("int"),
        }
    )


def cumulative(panel_df: DataFrame) -> DataFrame:
    """Compute each economy's cumulative emissions and its share of the world cumulative total."""
    totals_df = totals(panel_df)
    # One row per year, and years have four digits: small enough for one task and a broadcast.
    world_df = totals_df.groupBy("year").agg(
        F.sum(F.sum("co2_total")).over(Window.orderBy("year")).alias("world_cumulative")
    )
    cumulative_df = totals_df.withColumn(
        "cumulative", series.running_total("iso3", "co2_total")
    )
    share = try_divide("cumulative", "world_cumulative").alias("cumulative_share")
    return cumulative_df.join(broadcast(world_df), "year", "left").select(
        *cumulative_df.columns, share
    )


def compute_rank_changes(panel_df: DataFrame) -> DataFrame:
    """Rank all economies by total within each year and add the year-over-year rank change."""
    order = ranking_order("co2_total", "iso3")
    ranked_df = number_rows_per_group(totals(panel_df), ["year"], order, "rank")
    lagged_df = ranked_df.withColumn(
        "previous_rank", series.previous_year_value("iso3", "rank")
    )
    return lagged_df.withColumn("places_gained", expr("previous_rank - rank"))


def latest_values(panel_df: DataFrame, year: int | None) -> DataFrame:
    """Return the latest value per economy and metric as of ``year``, with its age in years."""
    values_df = unpivot_metrics(panel_df.filter(col("year") <= year), ["iso3", "year"])
    return values_df.groupBy("iso3", "metric").agg(
        F.max("year").alias("value_year"),
        max_by("value", "year").alias("value"),
        (lit(year).cast("int") - F.max("year")).alias("years_old"),
    )


def interpolate_gaps(panel_df: DataFrame) -> DataFrame:
    """Fill interior gaps in each economy's totals by linear interpolation."""
    return series.fill_gaps(totals(panel_df), "iso3", "co2_total")


def fit_trend_lines(panel_df: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares line to each economy's totals."""
    return series.fit_trends(totals(panel_df), "iso3", "co2_total", min_years)
