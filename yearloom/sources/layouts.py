"""Bucketed and clustered Parquet layouts that let downstream jobs avoid shuffles or full scans.

Both layouts remain readable as plain Parquet folders.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yearloom.functions.columns import column, quote_identifier
from yearloom.session import temporary_default_settings
from yearloom.sources.filesystem import Folder

ROWS_PER_GROUP = 250_000
ROWS_PER_PAGE = 1_000

_BUCKETS_FILE = "_buckets.json"
BUCKET_SETTINGS = {
    "spark.sql.sources.bucketing.maxBuckets": str(2**31 - 1),
    # Allow bucketed joins when the join keys are a superset of the bucket keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


@dataclass(frozen=True)
class BucketedLayout:
    """A layout that hash-partitions rows by ``keys`` into ``count`` bucket files.

    :func:`read_bucketed` exposes the bucketing to Spark. Joins and aggregations on the keys then
    avoid shuffling the table, and two tables with equal bucket counts join without any shuffle.
    Each bucket is read by a single task, so the keys must not be heavily skewed.
    """

    keys: Sequence[str]
    count: int

    @classmethod
    def fitting(cls, source_df: DataFrame, *keys: str) -> BucketedLayout:
        """Create a layout with one bucket per input partition, and at least one per core."""
        parallelism = source_df.sparkSession.sparkContext.defaultParallelism
        return cls(keys, max(parallelism, source_df.rdd.getNumPartitions()))

    def write(self, df: DataFrame, path: str) -> None:
        """Write to a new folder. Input that already has this bucketing is not shuffled again."""
        spark = df.sparkSession
        partitioned_df = df.repartition(self.count, *map(column, self.keys))
        folder = Folder(spark, path)
        with _temporary_table_name(spark) as table_name:
            writer = partitioned_df.write.bucketBy(self.count, *self.keys)
            writer.saveAsTable(
                table_name, "parquet", path=folder.path, compression="zstd"
            )
        bucket_spec = {**asdict(self), "schema": df.schema.jsonValue()}
        folder.publish_text(_BUCKETS_FILE, json.dumps(bucket_spec))


def read_bucket_layout(spark: SparkSession, path: str) -> BucketedLayout:
    """Read the bucket layout from a folder's metadata file."""
    bucket_spec = json.loads(Folder(spark, path).read_text(_BUCKETS_FILE))
    return BucketedLayout(tuple(bucket_spec["keys"]), bucket_spec["count"])


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a bucketed table written by :meth:`BucketedLayout.write` in this or an earlier session."""
    folder = Folder(spark, path)
    bucket_spec = json.loads(folder.read_text(_BUCKETS_FILE))
    schema = StructType.fromJson(bucket_spec["schema"]).toNullable()
    escaped_path = folder.path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(map(quote_identifier, bucket_spec['keys']))}) "
            f"INTO {bucket_spec['count']} BUCKETS LOCATION '{escaped_path}'"
        )
        df = spark.table(table_name)
    for field in schema:
        if field.metadata:
            df = df.withMetadata(field.name, field.metadata)
    # Spark 4.1 plans a union of bucketed tables per bucket, but honors that only for row-based
    # input, so bare columnar scans are grouped incorrectly. This no-op filter forces row format.
    bucket_key = column(bucket_spec["keys"][0])
    return df.filter(bucket_key.isNull() | bucket_key.isNotNull())


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from a catalog, and the session catalog is sufficient.
    Dropping an external table keeps its files, and DataFrames created from it stay bucketed.
    """
    table_name = f"yearloom_{uuid.uuid4().hex}"
    try:
        with temporary_default_settings(spark, BUCKET_SETTINGS):
            yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class ClusteredLayout:
    """A layout that sorts files by ``keys`` and writes a Bloom filter per key and row group.

    A selective filter on any key skips non-matching row groups, and one on the first key also
    skips all but a page or two of the remaining ones. Sorting is within partitions, so no shuffle
    is needed. Bloom filters are sized for ``distinct_keys`` values per file.
    """

    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    distinct_keys: int = ROWS_PER_GROUP

    def write(self, df: DataFrame, path: str) -> None:
        """Write to a new folder."""
        options = {
            "parquet.block.row.count.limit": ROWS_PER_GROUP,
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
        }
        expected_ndv = max(1, min(self.distinct_keys, ROWS_PER_GROUP))
        for key in self.keys:
            options[f"parquet.bloom.filter.enabled#{key}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{key}"] = expected_ndv
        sorted_df = df.sortWithinPartitions(
            *map(column, [*self.partition_by, *self.keys])
        )
        sorted_df.write.options(**options).parquet(
            path, partitionBy=list(self.partition_by) or None
        )


Layout = BucketedLayout | ClusteredLayout
