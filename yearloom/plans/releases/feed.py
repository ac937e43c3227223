"""Derive latest values, point-in-time snapshots and version history from the release feed.

Releases are deduplicated per economy, series and year by the latest ``released_at``, with ties
broken by the largest ``obs_id``. Using a max aggregate makes the result independent of arrival
order and duplicates, and lets frequently revised values be partially aggregated before the
shuffle. A null value marks a withdrawal.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by

from yearloom.functions.numbers import nan_to_null
from yearloom.functions.periods import YEAR_PREFIX, parse_year
from yearloom.operators.ordering import value_intervals
from yearloom.operators.reshape import pivot_mean, unpivot
from yearloom.operators.summaries import any_starts_with
from yearloom.plans.emissions.extract import filter_by_metrics
from yearloom.plans.emissions.metrics import METRICS

VALUE_KEY = ("economy", "series", "year")

# Structs compare field by field, so the max of this struct is the latest release.
RELEASE_ORDER_STRUCT = "struct(released_at, obs_id, value)"


def with_year(feed: DataFrame) -> DataFrame:
    """Add a ``year`` column parsed from the period code, or null if it cannot be parsed."""
    return feed.withColumn("year", parse_year("period_code"))


def uses_year_prefix(feed: DataFrame) -> DataFrame:
    """Return a single row indicating whether any period code starts with the year prefix."""
    return feed.agg(
        any_starts_with(col("period_code"), YEAR_PREFIX).alias("any_prefixed")
    )


def build_period_report(feed: DataFrame) -> DataFrame:
    """Return each release's period code and year, with a feed-wide flag for year prefix usage."""
    any_prefixed = uses_year_prefix(feed).scalar()
    return with_year(feed).select(
        "obs_id", "period_code", "year", any_prefixed.alias("any_prefixed")
    )


def get_valid_releases(feed: DataFrame) -> DataFrame:
    """Return releases with a non-null economy, series and year, with NaN ``value`` set to null."""
    parsed = with_year(feed).withColumn("value", nan_to_null("obs_value"))
    valid = parsed.filter(" AND ".join(f"{key} IS NOT NULL" for key in VALUE_KEY))
    return valid.drop("period_code", "obs_value")


def get_latest_releases(releases: DataFrame) -> DataFrame:
    """Return the latest release per economy, series and year, including withdrawals."""
    latest = releases.groupBy(*VALUE_KEY).agg(
        expr(f"max({RELEASE_ORDER_STRUCT}) AS winner")
    )
    return latest.select(*VALUE_KEY, "winner.*")


def suspect_revisions(
    feed: DataFrame, panel: DataFrame, factor: float = 5
) -> DataFrame:
    """Return the latest releases that would change a positive panel value by ``factor`` or more.

    These are usually misplaced decimal points and should be reviewed before the feed is merged.
    Withdrawals are excluded.
    """
    metric_names, series_codes = zip(
        *((metric.name, metric.series) for metric in METRICS)
    )
    keyed = panel.withColumnRenamed("iso3", "economy")
    panel_values = unpivot(
        keyed, ["economy", "year"], metric_names, "panel_value", series=series_codes
    )
    latest = get_latest_releases(get_valid_releases(filter_by_metrics(feed))).hint(
        "merge"
    )
    joined = latest.join(panel_values.filter("panel_value > 0"), list(VALUE_KEY))
    return joined.filter(
        f"value >= panel_value * {factor}D OR value * {factor}D <= panel_value"
    )


def mean_by_period(feed: DataFrame) -> DataFrame:
    """Average all released values per economy and period code, with one column per metric."""
    series_by_metric = {metric.name: metric.series for metric in METRICS}
    return pivot_mean(
        feed, ["economy", "period_code"], "series", "obs_value", series_by_metric
    )


def get_values_as_of(feed: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Return the latest values received before the start of each date, excluding withdrawn ones.

    All dates are computed in a single aggregation, with one conditional max per date.
    """
    iso_dates = [date.isoformat() for date in dates]
    as_of_exprs = (
        expr(
            f"max(IF(received_at < TIMESTAMP_NTZ '{day}', {RELEASE_ORDER_STRUCT}, NULL))"
        ).alias(day)
        for day in iso_dates
    )
    received = get_valid_releases(feed).filter(
        f"received_at < TIMESTAMP_NTZ '{max(iso_dates)}'"
    )
    wide = received.groupBy(*VALUE_KEY).agg(*as_of_exprs)
    snapshots = unpivot(wide, VALUE_KEY, iso_dates, "winner", as_of=iso_dates).filter(
        "winner.value IS NOT NULL"
    )
    return snapshots.selectExpr(
        "date(as_of) AS as_of", *VALUE_KEY, "winner.obs_id", "winner.value"
    )


def versions(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history (``valid_from``, ``valid_to``), including withdrawals."""
    deduplicated = (
        get_valid_releases(feed)
        .groupBy(*VALUE_KEY, "released_at")
        .agg(max_by("value", "obs_id").alias("value"))
    )
    return value_intervals(
        deduplicated, VALUE_KEY, "released_at", "value", "valid_from", "valid_to"
    )
