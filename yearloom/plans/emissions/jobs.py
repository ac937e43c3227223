"""Emissions jobs. A failed or interrupted run leaves the previous output unchanged."""

from __future__ import annotations

import logging
import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from yearloom.operators.joins import deduplicate_dimension
from yearloom.operators.membership import KeySelection
from yearloom.operators.partitioning import repartition_with_salt
from yearloom.operators.pivots import Pivot, find_pivot_columns
from yearloom.plans.emissions import dashboard, downloads
from yearloom.plans.emissions.economies import Coverage, label_economies
from yearloom.plans.emissions.extract import IndicatorExtract, pivot_all_series
from yearloom.plans.emissions.metrics import TOTAL, Metric
from yearloom.sources.csv_files import write_csv
from yearloom.sources.labels import read_labels
from yearloom.sources.layouts import ClusteredLayout
from yearloom.sources.outputs import Edition, OutputFolder
from yearloom.sources.tables import (
    READ_ERRORS,
    error_summary,
    fingerprint,
    read_indicators,
)

log = logging.getLogger(__name__)

ROWS_PER_YEAR_FILE = 2_000_000

_PANEL_INPUTS = ("indicator_wide", "economies", "region_labels", "income_labels")


class PanelLoadError(RuntimeError):
    """The panel could not be built. Any previously published panel remains current."""


def load_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    by_year: bool = False,
    reuse: bool = False,
    economies_dir: str | None = None,
) -> DataFrame:
    """Publish the labelled ``panel`` table and return it as read back from storage.

    By default, the files contain all seven columns in order. With ``by_year``, the table is
    partitioned by year and clustered by country name and code, so queries for one year or a few
    countries skip most data. With ``reuse``, the build is skipped if an earlier ``reuse`` run
    stored a panel from identical input files. With ``economies_dir``, the economies are read from
    the latest import in that directory, as is the extract if the import includes one.

    The ``n_economies`` and ``n_unlisted`` notes record how many economies the panel has and how
    many are missing from the economies table. If all are missing, aggregates cannot be
    distinguished from countries and a warning is logged. Identical rows in the economies table
    are deduplicated; conflicting rows for one economy fail the load.
    """
    output = OutputFolder(spark, output_dir)
    try:
        imported = (
            OutputFolder(spark, economies_dir).current() if economies_dir else None
        )
        input_fingerprint = (
            _input_fingerprint(spark, data_dir, imported) if reuse else None
        )
        current = output.current()
        if reuse and current.notes.get("panel_inputs") == input_fingerprint:
            log.info("Reusing the panel in %s", current.path("panel"))
            return current.read("panel")
        extract = _read_extract(spark, data_dir, imported)
        coverage, layout = Coverage(), None
        economies_df = deduplicate_dimension(extract.economies, "iso3")
        panel_df = replace(extract, economies=economies_df).panel(coverage)
        if by_year:
            # The extract's row count, read from file footers, is an upper bound on rows per year.
            max_rows = extract.wide.count()
            panel_df = repartition_with_salt(
                panel_df, "year", "iso3", math.ceil(max_rows / ROWS_PER_YEAR_FILE)
            )
            layout = ClusteredLayout(
                ["country", "iso3"], partition_by=["year"], distinct_keys=max_rows
            )
        with output.publish(panel_inputs=input_fingerprint) as draft:
            stored_df = draft.replace("panel", panel_df, layout=layout)
            draft.notes.update(coverage.report())
            return stored_df
    except (*READ_ERRORS, ValueError) as error:
        message = f"could not load the indicators in {data_dir}: {error_summary(error)}"
        log.error(message)
        raise PanelLoadError(message) from error


def _input_fingerprint(
    spark: SparkSession, data_dir: str, imported: Edition | None
) -> str:
    """Fingerprint the panel inputs. Imported tables are immutable, so their paths identify them."""
    paths = [
        imported.path(name) for name in _PANEL_INPUTS if imported and imported.has(name)
    ]
    return ":".join([fingerprint(spark, data_dir, _PANEL_INPUTS), *paths])


def _read_extract(
    spark: SparkSession, data_dir: str, imported: Edition | None
) -> IndicatorExtract:
    if imported is None:
        return IndicatorExtract.read(spark, data_dir)
    economies_df = label_economies(
        imported.read(downloads.ECONOMIES_TABLE), read_labels(spark, data_dir)
    )
    if imported.has(downloads.EXTRACT_TABLE):
        return IndicatorExtract(imported.read(downloads.EXTRACT_TABLE), economies_df)
    return IndicatorExtract(read_indicators(spark, data_dir), economies_df)


def publish_pivot(wide: DataFrame, output_dir: str) -> Pivot:
    """Publish all series of an extract as the ``pivot`` table and list them in ``series``."""
    with OutputFolder(wide.sparkSession, output_dir).publish() as draft:
        pivot_df = draft.replace("pivot", pivot_all_series(wide))
        return Pivot(pivot_df, draft.replace("series", find_pivot_columns(pivot_df)))


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    year: int | None = None,
    metric: Metric = TOTAL,
    scope: dashboard.Scope = dashboard.Scope(),
    countries: KeySelection | None = None,
    economies_dir: str | None = None,
) -> DataFrame:
    """Publish one view as the ``dashboard`` table, partitioned by section, and return it.

    Also publishes ``menus`` (sidebar filter options) and ``period`` (year slider range). All are
    derived from the unfiltered ``panel``, which is stored once and reused for other selections.
    """
    panel_df = load_panel(
        spark,
        data_dir,
        output_dir,
        by_year=True,
        reuse=True,
        economies_dir=economies_dir,
    )
    with OutputFolder(spark, output_dir).publish(metric=metric.name) as draft:
        period_df = draft.replace("period", dashboard.summarize_period(panel_df))
        draft.replace("menus", dashboard.get_filter_options(panel_df, scope))
        selected_year = draft.notes["year"] = (
            period_df.first().default_year if year is None else year
        )
        sections_df = dashboard.build_dashboard_view(
            panel_df, selected_year, metric, scope, countries
        )
        return draft.replace("dashboard", sections_df, partition_by="section")


def export_panel(panel_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish the panel as ``panel_csv``, globally sorted when its files are read in name order."""
    sorted_df = dashboard.build_raw_data_table(panel_df)
    with OutputFolder(panel_df.sparkSession, output_dir).publish() as draft:
        write_csv(sorted_df, draft.folder("panel_csv"))
    return sorted_df
