"""Predefined reports on the sample files. Models are saved to a new directory in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearloom.plans.samples import files, models
from yearloom.sources.scratch import new_folder
from yearloom.sources.tables import read_table


def _read_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_files")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all files in one table, regardless of their schemas."""
    return files.cells(_read_sample_files(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values."""
    return files.infer_column_types(_read_sample_files(spark, data_dir))


def purchase_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier, and return each ad visitor's purchase probability."""
    return models.score_visitors(
        _read_sample_files(spark, data_dir), new_folder(spark, "purchase-model")
    )


def earnings_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress firms' earnings on their three outlay categories."""
    return models.fit_earnings_regression(_read_sample_files(spark, data_dir))


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into five segments by income and loyalty."""
    return models.segment_shoppers(_read_sample_files(spark, data_dir))
