"""Predefined reports on the release feed. Jobs write to a new directory in shared storage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yearloom.plans.emissions.extract import IndicatorExtract
from yearloom.plans.releases import feed, jobs
from yearloom.sources.scratch import new_folder
from yearloom.sources.tables import read_table

HALF_YEAR_STARTS = (dt.date(2025, 7, 1), dt.date(2026, 1, 1), dt.date(2026, 7, 1))


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_feed")


def release_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the feed to one column per metric, averaging values per economy and period code."""
    return feed.mean_by_period(_read_feed(spark, data_dir))


def release_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the year from each release's period code, and quarantine invalid codes."""
    return jobs.check_periods(
        _read_feed(spark, data_dir), new_folder(spark, "release-periods")
    )


def feed_uses_year_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether any period code in the feed has the year prefix, as in 'YR2019'."""
    return feed.uses_year_prefix(_read_feed(spark, data_dir))


def indicator_as_of(
    spark: SparkSession, data_dir: str, dates: Sequence[dt.date] = HALF_YEAR_STARTS
) -> DataFrame:
    """Return the released values as of each of the given dates."""
    return feed.get_values_as_of(_read_feed(spark, data_dir), dates)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the version history of every released value, with validity intervals."""
    return jobs.publish_versions(
        _read_feed(spark, data_dir), new_folder(spark, "revision-history")
    )


def suspect_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest releases that differ from the panel value by a factor of five or more."""
    panel = IndicatorExtract.read(spark, data_dir, labelled=False).panel()
    return feed.suspect_revisions(_read_feed(spark, data_dir), panel)


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel and merge the feed's revisions, additions and withdrawals into it."""
    extract = IndicatorExtract.read(spark, data_dir, labelled=False)
    return jobs.merge_releases(
        extract, _read_feed(spark, data_dir), new_folder(spark, "revised-panel")
    )
