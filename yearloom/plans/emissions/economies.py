"""The economies dimension table: names, roll-up flags, regions and income groups."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from yearloom.operators.joins import decode
from yearloom.operators.reshape import conform_to_schema
from yearloom.session import run_concurrently
from yearloom.sources import schemas
from yearloom.sources.labels import Labels, read_labels
from yearloom.sources.tables import read_present_columns, read_table

log = logging.getLogger(__name__)

PANEL_COLUMN_MAPPING = {
    "id": "iso3",
    "name": "country",
    "region_code": "region",
    "income_code": "income_group",
}


class Coverage:
    """Counts total and unlisted economies while the panel is written, without an extra pass."""

    def __init__(self):
        self._tally = Observation()

    def watch(self, economies: DataFrame) -> DataFrame:
        """Attach the count observation and drop ``is_listed``.

        Expects one row per economy, with ``is_listed`` either true or null.
        """
        counts = expr("count(*) AS n_economies"), expr("count(is_listed) AS n_listed")
        return economies.observe(self._tally, *counts).drop("is_listed")

    def report(self) -> dict[str, int]:
        """Return ``n_economies`` and ``n_unlisted`` after the write. Warn if all are unlisted."""
        try:
            n_total, n_listed = self._tally.get.values()
        except Py4JJavaError:
            # Spark prunes empty stages from the plan, along with their observed metrics.
            n_total = n_listed = 0
        if n_total and not n_listed:
            log.warning(
                "All %d economies are unlisted, so roll-ups count as countries", n_total
            )
        else:
            log.info("%d of %d economies are unlisted", n_total - n_listed, n_total)
        return {"n_economies": n_total, "n_unlisted": n_total - n_listed}


def label_economies(economies: DataFrame, labels: Labels) -> DataFrame:
    """Rename columns to match the panel and map region and income codes to labels.

    Missing region or income columns default to empty strings. Any other missing column raises
    an error.
    """
    schemas.require_columns("economies", economies.columns)
    defaults = {"region_code": "", "income_code": ""}
    conformed = conform_to_schema(
        economies, schemas.TABLE_SCHEMAS["economies"], defaults
    )
    with_regions = decode(
        conformed.withColumnsRenamed(PANEL_COLUMN_MAPPING), "region", labels.regions
    )
    return decode(with_regions, "income_group", labels.income_groups)


def read_labelled_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the economies and labels from ``data_dir`` and apply :func:`label_economies`."""
    economies, labels = run_concurrently(
        spark,
        lambda: read_present_columns(spark, data_dir, "economies"),
        lambda: read_labels(spark, data_dir),
    )
    return label_economies(economies, labels)


def read_coded_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the economies with the panel's column names, for reports that do not need labels."""
    return read_table(spark, data_dir, "economies").withColumnsRenamed(
        PANEL_COLUMN_MAPPING
    )
