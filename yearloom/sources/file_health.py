"""Incrementally load a folder of Parquet files, some of which may be corrupt.

Spark either fails on a corrupt file or, with ``ignoreCorruptFiles``, silently keeps the rows read
before the corruption. It also reads missing columns as nulls. Each file is therefore validated by
reading it in full in a task, and only valid files are loaded. A ledger records the results so that
later loads validate and add only new or modified files.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from yearloom.session import ship_module_to_executors
from yearloom.sources.filesystem import Folder
from yearloom.sources.outputs import MergedTable, OutputFolder
from yearloom.sources.scratch import Workspace, store
from yearloom.sources.tables import empty_table

ship_module_to_executors(__name__)

log = logging.getLogger(__name__)

OK = "ok"
UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"

_FILE_VERSION_KEY = ["file", "size", "modified"]
_LEDGER_SCHEMA = "file string, size bigint, modified bigint, status string, reason string, n_rows bigint"
_BYTES_PER_TASK = 256 * 2**20

# Maps each declared type to the other on-disk types that Spark can read as that type.
_COMPATIBLE_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
    "timestamp": ("timestamp_ntz",),
}


class CorruptFilesError(ValueError):
    """Raised when input files fail validation and ``skip_damaged`` is not set."""


class FileLoadResult(NamedTuple):
    """Rows from all valid files, per-file validation results, and the count validated this run."""

    rows: DataFrame
    files: DataFrame
    n_examined: int


def load_files(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    output_dir: str,
    *,
    skip_damaged: bool = False,
) -> FileLoadResult:
    """Load files with ``schema`` and publish a ``rows`` table and a ``files`` validation report.

    A corrupt file raises :class:`CorruptFilesError` and leaves the output unchanged. With
    ``skip_damaged``, it is skipped instead and picked up by the first load after it is repaired.
    The table always matches the valid input files: it is appended to when possible, and rewritten
    if a loaded file was modified or deleted. Files are tracked by name, size and modification time.
    """
    output = OutputFolder(spark, output_dir)
    current = output.current()
    source = Folder(spark, input_dir)
    source_config = [source.path, schema]
    is_incremental = current.notes.get("loaded_from") == source_config
    ledger_df = (
        current.read("files") if is_incremental else empty_table(spark, _LEDGER_SCHEMA)
    )
    listing_df = list_files(spark, input_dir)
    with Workspace(spark):
        new_files_df = store(
            validate_files(
                listing_df.join(ledger_df, _FILE_VERSION_KEY, "anti"), input_dir, schema
            ),
            "verdicts",
        )
        files_df = store(
            ledger_df.join(listing_df, _FILE_VERSION_KEY, "semi").union(new_files_df),
            "verdicts",
        )
        _report_corrupt_files(
            files_df.where(col("status") != OK), input_dir, skip_damaged
        )
        is_valid = col("status") == OK
        is_append_only = (
            is_incremental
            and ledger_df.where(is_valid)
            .join(listing_df, _FILE_VERSION_KEY, "anti")
            .isEmpty()
        )
        # Collecting is safe: Spark needs the file list on the driver to plan the scan anyway.
        file_names = (
            (new_files_df if is_append_only else files_df)
            .where(is_valid)
            .select("file")
            .toArrow()["file"]
        )
        paths = [
            _escape_glob(f"{source.path}/{name}") for name in file_names.to_pylist()
        ]
        rows_df = (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(spark, schema)
        )
        with output.publish(loaded_from=source_config) as draft:
            if not is_append_only:
                draft.replace("rows", rows_df)
            elif paths:
                MergedTable("rows", merge=lambda df: df).upsert(draft, rows_df)
            return FileLoadResult(
                draft.read("rows"),
                draft.replace("files", files_df),
                new_files_df.count(),
            )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _report_corrupt_files(
    corrupt_df: DataFrame, input_dir: str, skip_damaged: bool
) -> None:
    if examples := corrupt_df.orderBy("file").take(3):
        details = "; ".join(f"{row.file} ({row.reason})" for row in examples)
        message = (
            f"{corrupt_df.count()} damaged files in {input_dir}, such as {details}"
        )
        if not skip_damaged:
            raise CorruptFilesError(message)
        log.warning("Going on without %s", message)


def list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List files recursively with their relative path (``file``), ``size`` and ``modified`` time.

    Unlike Spark's scans, this includes empty files. Like them, it skips names that start with
    '.' or '_'. Raises an error if the folder does not exist.
    """
    filesystem, root = FileSystem.from_uri(Folder(spark, input_dir).arrow_uri())
    entries = filesystem.get_file_info(FileSelector(root, recursive=True))
    file_metadata = [
        dict(zip(_FILE_VERSION_KEY, (name, entry.size, entry.mtime_ns or 0)))
        for entry in entries
        if entry.is_file
        and not re.search(r"(\A|/)[._]", name := entry.path[len(root) + 1 :])
    ]
    arrow_schema = pa.schema(
        zip(_FILE_VERSION_KEY, (pa.string(), pa.int64(), pa.int64()))
    )
    return spark.createDataFrame(pa.Table.from_pylist(file_metadata, arrow_schema))


def validate_files(files_df: DataFrame, input_dir: str, schema: str) -> DataFrame:
    """Validate files from :func:`list_files`, adding ``status``, ``reason`` and ``n_rows``.

    The status is 'unreadable' on a decoding error, checksum failure or incompatible column type,
    otherwise 'missing_column' if a declared column is absent, and otherwise 'ok'. Extra columns
    are allowed. Each task holds only one batch of rows in memory at a time.
    """
    spark = files_df.sparkSession
    uri = Folder(spark, input_dir).arrow_uri()
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    result_type = pa.struct(
        {"status": pa.string(), "reason": pa.string(), "n_rows": pa.int64()}
    )

    def validate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            results = []
            for name in batch["file"].to_pylist():
                # Failure to open a file is treated as an outage, not corruption, and fails the task.
                with filesystem.open_input_file(f"{root}/{name}") as input_file:
                    results.append(_validate_file_content(input_file, expected_types))
            columns = [*batch.columns, *pa.array(results, result_type).flatten()]
            yield pa.record_batch(
                columns, names=[*batch.schema.names, *result_type.names]
            )

    n_files, n_bytes = files_df.agg(count("*"), F.sum("size")).first()
    n_partitions = max(
        spark.sparkContext.defaultParallelism, (n_bytes or 0) // _BYTES_PER_TASK
    )
    return (
        files_df.select(*_FILE_VERSION_KEY)
        .repartition(min(n_partitions, n_files + 1))
        .mapInArrow(validate_partition, _LEDGER_SCHEMA)
    )


def _validate_file_content(
    input_file: pa.NativeFile, expected_types: Mapping[str, str]
) -> tuple[str, str | None, int]:
    try:
        parquet_file = pq.ParquetFile(
            input_file, page_checksum_verification=True, buffer_size=1 << 20
        )
        n_rows = sum(
            batch.num_rows
            for batch in parquet_file.iter_batches(8_192, use_threads=False)
        )
        actual_types = {
            field.name: from_arrow_type(
                field.type, prefer_timestamp_ntz=True
            ).simpleString()
            for field in parquet_file.schema_arrow
            if field.name in expected_types
        }
    except (OSError, ValueError, NotImplementedError, PySparkTypeError) as error:
        return UNREADABLE, str(error).strip().partition("\n")[0], 0
    if n_rows != parquet_file.metadata.num_rows:
        return (
            UNREADABLE,
            f"it holds {n_rows} of its {parquet_file.metadata.num_rows} rows",
            0,
        )
    for name, data_type in actual_types.items():
        if data_type not in (
            expected_types[name],
            *_COMPATIBLE_TYPES.get(expected_types[name], ()),
        ):
            return UNREADABLE, f"{name} is {data_type}, not {expected_types[name]}", 0
    if missing_cols := [name for name in expected_types if name not in actual_types]:
        return MISSING_COLUMN, f"it lacks {', '.join(missing_cols)}", 0
    return OK, None, n_rows
