"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from yearloom.functions.columns import column
from yearloom.session import temporary_default_settings
from yearloom.sources.layouts import BucketedLayout, read_bucketed

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, shuffle files remain after their query ends, until JVM garbage collection runs.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Let each task keep a few partition writers open to avoid sorting by the partition column.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_setup_lock = threading.Lock()
_workspace: ContextVar[Workspace | None] = ContextVar("workspace", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Only local-mode sessions may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or _temporary_folder())
    return configured_dir or sc.getCheckpointDir()


def _temporary_folder() -> str:
    """Create a local temporary directory that is deleted at process exit."""
    temp_dir = tempfile.mkdtemp(prefix="yearloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitioning and row order."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def store(
    table: DataFrame,
    prefix: str,
    layout: BucketedLayout | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage and clean up its shuffle files.

    Unlike a checkpoint, the result is compressed, supports column pruning and has size statistics
    for join planning. Row order is lost, and partitioning is preserved only by a bucketed
    ``layout``. The files remain until the enclosing :class:`Workspace`, if any, deletes them.

    As an alternative to bucketing, ``partition_by`` can name a low-cardinality column with no
    empty strings. This enables partition pruning for filters on that column.
    """
    spark = table.sparkSession
    workspace = _workspace.get()
    path = new_folder(spark, prefix)
    tables_by_path = workspace._tables if workspace else {}
    tables_by_path[path] = None
    with temporary_default_settings(spark, _RELEASE_SHUFFLES):
        if layout:
            layout.write(table, path)
            tables_by_path[path] = read_bucketed(spark, path)
        elif partition_by:
            with temporary_default_settings(spark, _WRITE_UNSORTED):
                table.write.parquet(path, partitionBy=partition_by, compression="zstd")
            stored_df = spark.read.schema(table.schema).parquet(path)
            tables_by_path[path] = stored_df.select(*map(column, table.columns))
        else:
            table.write.parquet(path, compression="zstd")
            tables_by_path[path] = spark.read.schema(table.schema).parquet(path)
    return tables_by_path[path]


class Workspace:
    """A context manager that deletes intermediate tables on exit, unless they are retained.

    It tracks only directories that :func:`store` creates inside the block on the same thread, so
    it cannot delete anything else. Ownership of retained tables passes to the enclosing
    workspace. If the block raises, no tables are retained.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: dict[str, DataFrame | None] = {}
        self._kept: tuple[DataFrame, ...] = ()

    def __enter__(self) -> Workspace:
        self._entered = _workspace.set(self)
        return self

    def __exit__(self, exc_type, *_) -> None:
        _workspace.reset(self._entered)
        self.keep_only(*(() if exc_type else self._kept))
        if parent := _workspace.get():
            parent._tables.update(self._tables)

    def keep_only(self, *tables: DataFrame) -> None:
        """Immediately delete all tables stored so far, except ``tables``.

        Tables are matched by identity, so pass the exact objects returned by :func:`store`.
        """
        if not {*map(id, tables)} <= {*map(id, self._tables.values())}:
            raise ValueError(
                "only a table that was stored in this workspace can be kept"
            )
        self._kept = tables
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        for path, table in list(self._tables.items()):
            if not any(table is retained_table for retained_table in tables):
                hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
                    path
                )
                hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)
                del self._tables[path]
