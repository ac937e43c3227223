"""Streaming Parquet file sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from yearloom.plans.emissions.economies import label_economies
from yearloom.session import WIDE_ROW_SETTINGS, temporary_default_settings
from yearloom.sources.labels import read_labels
from yearloom.sources.scratch import new_folder
from yearloom.sources.tables import read_present_columns, table_path


def watch_folder(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def watch_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the economies table with its labels, including any files added later."""
    schema = read_present_columns(spark, data_dir, "economies").schema.toDDL()
    # Spark can stream a single file only if its path is a glob pattern.
    economies_df = watch_folder(spark, table_path(data_dir, "{economies}"), schema)
    return label_economies(economies_df, read_labels(spark, data_dir))


def replay(spark: SparkSession, path: str, schema: str, batches: int = 3) -> DataFrame:
    """Replay a stored table in roughly ``batches`` micro-batches to backfill a streaming job.

    A table with enough files is read in place. Otherwise it is first copied into smaller files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < batches:
        path = new_folder(spark, "replay")
        rows_per_file = math.ceil(df.count() / batches)
        with temporary_default_settings(spark, WIDE_ROW_SETTINGS):
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return watch_folder(spark, path, schema, math.ceil(len(df.inputFiles()) / batches))
