"""Backfill queries that replay an input table through a streaming job to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearloom.sources.scratch import new_folder
from yearloom.sources.tables import declared_schema, table_path
from yearloom.streaming import jobs
from yearloom.streaming.arrivals import replay, watch_economies


def _replay(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay(
        spark, table_path(data_dir, name), declared_schema(spark, data_dir, name)
    )


def stream_top_country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time series of the top four countries from a stream of case reports."""
    job = jobs.TopCountrySeries(spark, new_folder(spark, "top-series"))
    return job.run(_replay(spark, data_dir, "cases_wide"))


def stream_indicator_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest indicator values, handling late, out-of-order and duplicate releases."""
    job = jobs.LatestValues(spark, new_folder(spark, "latest-values"))
    return job.run(_replay(spark, data_dir, "indicator_feed"))


def stream_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional emission totals, accounting for revisions and withdrawals."""
    economies = watch_economies(spark, data_dir)
    job = jobs.RegionTotals(spark, new_folder(spark, "region-totals"), economies)
    return job.run(_replay(spark, data_dir, "indicator_feed"))


def stream_release_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count releases, withdrawals and late arrivals by release date."""
    job = jobs.ReleaseActivity(spark, new_folder(spark, "release-activity"))
    return job.run(_replay(spark, data_dir, "indicator_feed"))
