"""Load the (code, label) lookup tables for regions and income groups."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from yearloom.operators.joins import CodeLabels
from yearloom.session import run_concurrently
from yearloom.sources import schemas
from yearloom.sources.tables import READ_ERRORS, error_summary, table_path

log = logging.getLogger(__name__)

# Tables with up to this many rows are inlined as literals in the plan; larger ones are joined.
MAX_INLINE_LABELS = 200


class Labels(NamedTuple):
    """Code-to-label lookups for regions and income groups."""

    regions: CodeLabels
    income_groups: CodeLabels


NO_LABELS = Labels({}, {})


def load_labels(
    spark: SparkSession, regions_path: str, income_groups_path: str
) -> Labels:
    """Load both label tables, or return ``NO_LABELS`` if either cannot be read.

    Reports then show codes throughout rather than a mixture of codes and labels.
    """
    readers = (
        partial(_read_labels_eagerly, spark, path)
        for path in (regions_path, income_groups_path)
    )
    try:
        return Labels(*run_concurrently(spark, *readers))
    except READ_ERRORS as error:
        log.warning(
            "Labels are unavailable, so codes are shown: %s", error_summary(error)
        )
        return NO_LABELS


def read_labels(spark: SparkSession, data_dir: str) -> Labels:
    """Load the label tables from ``data_dir``; see :func:`load_labels`."""
    paths = table_path(data_dir, "region_labels"), table_path(data_dir, "income_labels")
    return load_labels(spark, *paths)


def _read_labels_eagerly(spark: SparkSession, path: str) -> CodeLabels:
    """Read the full table so that a corrupt file fails here rather than in a downstream job."""
    labels_df = spark.read.schema(schemas.LABELS_SCHEMA).parquet(path)
    first_rows = labels_df.take(MAX_INLINE_LABELS + 1)
    if len(first_rows) <= MAX_INLINE_LABELS:
        return dict(first_rows)
    labels_df.write.format("noop").mode("append").save()
    return labels_df
